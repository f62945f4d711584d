"""Token ids of whole texts, encoding every distinct word once."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable

from tokenizers import Tokenizer

#: A space between two characters that are not white space.
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Letters, plain punctuation and single line breaks: tokens never span two of these.
_PARTS = re.compile(r"[^\W\d_]+|[,.;:!?]+|\n(?=\S)")

_SHOWN = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
#: The printable character that stands for each byte in byte-level vocabularies: itself, or one from 256 on.
PRINTABLE_BYTES = {b: chr(b) for b in _SHOWN} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - _SHOWN))}


class PieceEncoder:
    """Encodes texts exactly as the tokenizers library does, without special tokens added.

    No token of a byte-level or word-level BPE vocabulary reaches from a word
    into the lone space behind it, or from letters into punctuation, so a text
    may be cut there and its pieces encoded alone.  Some letters are normalised to
    a letter and a mark, which joins the punctuation behind it; pieces with one of
    these are not cut further.  Pieces repeat, so their ids are kept; ``keep``
    bounds how many.  A vocabulary with an added token that such a cut could split
    has its texts encoded whole.  With ``plain``, added tokens inside texts are
    ordinary text.
    """

    def __init__(self, vocabulary: str, keep: int = 350_000, plain: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = plain
        added = [] if plain else tokenizer.get_added_tokens_decoder().values()
        self._cut = not any(
            t.lstrip or t.rstrip or t.single_word or re.search(r"\s", t.content) or len(_parts(t.content)) > 1
            for t in added
        )
        self._first = _Pieces(tokenizer, "", keep, None)
        self._first[""] = b""  # in front of a text's first space
        self._later = _Pieces(tokenizer, " ", keep, self._first)
        if self._later.mark is not None and self._later.mark == self._first.mark:
            self._later = self._first  # a space in front of a word changes nothing

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if not self._cut:
            return self._first.ids(text)
        try:
            first, *later = text.split(" ")
            return self._first[first] + b"".join(map(self._later.__getitem__, later))
        except _OddSpace:
            first, *later = _LONE_SPACE.split(text)
            return self._first.spaced(first) + b"".join(map(self._later.spaced, later))

    def encode_words(self, pieces: list[str]) -> bytes:
        """Ids of a text that has one space in front of every piece and no other."""
        try:
            return b"".join(map(self._later.__getitem__, pieces))
        except _OddSpace:
            return b"".join(map(self._later.spaced, pieces))


class _OddSpace(Exception):
    """A piece is empty or has white space at an end, so its text had other than lone spaces."""


def _parts(piece: str) -> list[str]:
    """The parts of ``piece`` if it has no others, else the piece itself."""
    parts = _PARTS.findall(piece)
    return parts if sum(map(len, parts)) == len(piece) else [piece]


def _printable(word: str) -> str:
    return word if word.isascii() else word.encode().decode("latin-1").translate(PRINTABLE_BYTES)


def letters_with_marks(normalise: Callable[[str], str]) -> re.Pattern:
    """Matches the letters that ``normalise`` doesn't turn into letters alone."""
    letters = [c for c in map(chr, range(128, 0x110000)) if c.isalpha()]
    found = [c for c, plain in zip(letters, normalise(" ".join(letters)).split(" "), strict=True) if not plain.isalpha()]
    return re.compile(f"[{''.join(found)}]" if found else r"(?!)")


class _Pieces(dict):
    """Ids by piece.  When it is full, pieces not used since it last was are forgotten."""

    def __init__(self, tokenizer: Tokenizer, before: str, keep: int, inner: _Pieces | None):
        super().__init__()
        self._tokenizer, self._before, self._keep = tokenizer, before, keep
        self._inner = self if inner is None else inner
        self._older: dict[str, bytes] = {}

        normalizer, cut = tokenizer.normalizer, tokenizer.pre_tokenizer
        self._normalise = normalizer.normalize_str if normalizer else str
        self._marked = inner._marked if inner else letters_with_marks(self._normalise)
        letters = string.ascii_letters
        # How letters of ASCII are normalised, where it is something that text can do itself.
        self._plain = {letters: str, letters.lower(): str.lower}.get(self._normalise(letters), self._normalise)
        self._tokenize = tokenizer.model.tokenize
        # What stands for the space in front of a word, if the model takes bytes as printable characters.
        word = cut.pre_tokenize_str(self._normalise(f"{before}\u00e9a"))[-1][0]
        self.mark = word.removesuffix(_printable("\u00e9a")) if word.endswith(_printable("\u00e9a")) else None

    def ids(self, piece: str) -> bytes:
        if self.mark is not None and piece.isalpha():
            word = self._plain(piece) if piece.isascii() else self._normalise(piece)
            if word.isalpha():
                # Letters are one word: the model alone gives their ids, without the steps around it.
                return array("I", [t.id for t in self._tokenize(self.mark + _printable(word))]).tobytes()
        ids = self._tokenizer.encode(self._before + piece, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def spaced(self, piece: str) -> bytes:
        return self[piece] if piece and piece == piece.strip() else self.ids(piece)

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.get(piece)
        if ids is None:
            if not piece or piece != piece.strip() and piece != "\n":
                raise _OddSpace
            if not piece.isascii() and self._marked.search(piece):
                ids = self.ids(piece)
            elif piece[-1] in ",." and piece[:-1].isalpha():
                ids = self[piece[:-1]] + self._inner[piece[-1]]
            else:
                first, *rest = [piece] if piece.isalpha() else _parts(piece)
                ids = self[first] + b"".join([self._inner[x] for x in rest]) if rest else self.ids(piece)
            if len(piece) > 24:
                return ids
        if len(self) >= self._keep:
            self._older = dict(self)
            self.clear()
        self[piece] = ids
        return ids


_encoders: dict[tuple[str, int], PieceEncoder] = {}


def encoder(vocabulary: str, keep: int = 350_000) -> PieceEncoder:
    """This process's encoder for a vocabulary file that keeps so many pieces, shared by the tasks it runs."""
    if (vocabulary, keep) not in _encoders:
        _encoders[vocabulary, keep] = PieceEncoder(vocabulary, keep)
    return _encoders[vocabulary, keep]
