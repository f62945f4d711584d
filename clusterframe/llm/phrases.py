"""Frequent phrases of a corpus, counted inside its distinct chunks.

Texts are parsed at words that a hash picks out, so equal passages fall into equal
chunks wherever they stand.  Every chunk goes on for a few words into the next one,
and an n-gram belongs to the chunk that it starts in: counting the n-grams of each
distinct chunk once, times how often it occurs, gives the counts of the whole corpus.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterframe.session import stage

#: Words of the longest phrase; a chunk ends before one word in this many, on average.
LONGEST, CHUNK = 4, 16
#: Bits of the filters that tell which phrases are frequent.
FILTER_BITS = 1 << 26
_BREAKS = re.compile(rb"[.,;:!?\x0a-\x0d]+")
_COUNTS = "lang string, phrase string, times bigint"


class _Starts(dict):
    """Whether a chunk starts at a word."""

    def __missing__(self, word: bytes) -> bool:
        if len(self) > 500_000:
            self.clear()
        self[word] = starts = zlib.crc32(word) % CHUNK == 0
        return starts


def chunks(text: str | None, starts: dict[bytes, bool]) -> Iterator[bytes]:
    """Parse a text, in lower case: each chunk's own words, a tab, and the first words behind it."""
    for piece in _BREAKS.split(text.encode().lower()) if text else ():
        words, start = piece.split(), 0
        for stop in [i for i, word in enumerate(words) if starts[word] and i] + [len(words)] if words else ():
            yield b" ".join(words[start:stop]) + b"\t" + b" ".join(words[stop : stop + LONGEST - 1])
            start = stop


def _batches(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    """Counts by language as record batches; ``counts`` is empty afterwards."""
    for lang, own in counts.items():
        phrases = pa.array(list(own), pa.binary()).cast(pa.string())
        columns = [pa.array([lang] * len(own), pa.string()), phrases, pa.array(list(own.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "times"])
    counts.clear()


def _parsed(docs: DataFrame) -> DataFrame:
    """The dictionary of chunks by language, with their frequency."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, counts = _Starts(), defaultdict(Counter)
        for batch in batches:
            for i in range(0, len(batch), 500):
                for lang, text in zip(*(batch.slice(i, 500)[c].to_pylist() for c in ("lang", "text"))):
                    counts[lang].update(chunks(text, starts))
                if sum(map(len, counts.values())) > 200_000:
                    yield from _batches(counts)
        yield from _batches(counts)

    found = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(parsed, _COUNTS)
    return found.groupBy("lang", "phrase").agg(F.sum("times").alias("times"))


def _filter(frequent: DataFrame) -> Callable[[bytes], int]:
    """A test that all of ``frequent`` (lang, phrase) pass, and few others: one bit for each hash, of a fixed number."""
    place = F.crc32(F.concat_ws(" ", "lang", "phrase").cast("binary")) % FILTER_BITS + 1
    bits = frequent.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    held = np.zeros(FILTER_BITS // 8 + 4096, np.uint8)
    for row in bits.collect():
        first = (row["part"] - 1) * 4096
        held[first : first + 4096] = np.frombuffer(row["bits"], np.uint8)
    data = held.tobytes()
    return lambda phrase: data[(at := zlib.crc32(phrase) % FILTER_BITS) >> 3] >> (at & 7) & 1


class _Frequent(dict):
    """Whether a word, or a pair of words, of one language may be frequent."""

    def __init__(self, lang: str, passes: Callable[[bytes], int]):
        super().__init__()
        self._front, self._passes = lang.encode() + b" ", passes

    def __missing__(self, phrase: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        self[phrase] = found = self._passes(self._front + phrase)
        return found


def _longer(dictionary: DataFrame, words_pass: Callable, pairs_pass: Callable | None = None) -> DataFrame:
    """Count pairs of words that both pass; with ``pairs_pass``, longer phrases whose pairs do too."""
    sizes = range(3, LONGEST + 1) if pairs_pass else (2,)
    least = b"\1" * sizes[0]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[_Frequent, _Frequent]] = {}
        counts = defaultdict(Counter)
        for batch in batches:
            for i in range(0, len(batch), 2000):
                rows = batch.slice(i, 2000)
                chunk = rows["phrase"].cast(pa.binary()).to_pylist()
                for lang, phrase, times in zip(rows["lang"].to_pylist(), chunk, rows["times"].to_pylist()):
                    if lang not in known:
                        known[lang] = _Frequent(lang, words_pass), _Frequent(lang, pairs_pass or words_pass)
                    words = phrase.split()
                    passed = bytes(map(known[lang][0].__getitem__, words))
                    if least not in passed:
                        continue
                    if pairs_pass:
                        pairs = known[lang][1]
                        both = [x and y and pairs[a + b" " + b] for x, y, a, b in zip(passed, passed[1:], words, words[1:])]
                        passed = bytes(both)
                    own, starts = counts[lang], phrase.count(b" ", 0, phrase.index(b"\t")) + 1
                    for size in sizes:
                        run = b"\1" * (size - 1 if pairs_pass else size)
                        at = passed.find(run, 0, starts + len(run) - 1)
                        while at >= 0:
                            own[b" ".join(words[at : at + size])] += times
                            at = passed.find(run, at + 1, starts + len(run) - 1)
                if sum(map(len, counts.values())) > 200_000:
                    yield from _batches(counts)
        yield from _batches(counts)

    found = dictionary.mapInArrow(counted, _COUNTS)
    return found.groupBy("lang", "phrase").agg(F.sum("times").alias("times"))


def frequent_phrases(docs: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``LONGEST`` words that ``docs`` (text, lang) have ``least`` times or more, and words by language.

    The first table has lang, phrase and times; the second lang and n, how many words
    there are.  A phrase can only be frequent if its parts are, so longer ones are
    counted where these pass a filter of fixed size; counts are exact all the same.
    """
    dictionary = stage(_parsed(docs), "chunks")
    own = F.explode(F.split(F.substring_index("phrase", "\t", 1), " ")).alias("phrase")
    words = dictionary.select("lang", own, "times").groupBy("lang", "phrase").agg(F.sum("times").alias("times"))
    words = stage(words, "words")
    sizes = words.groupBy("lang").agg(F.sum("times").alias("n"))
    words = words.where(F.col("times") >= least)
    words_pass = _filter(words)
    pairs = stage(_longer(dictionary, words_pass).where(F.col("times") >= least), "word-pairs")
    longer = _longer(dictionary, words_pass, _filter(pairs)).where(F.col("times") >= least)
    return stage(words.union(pairs).union(longer), "phrases"), sizes


def _exact(column: Column) -> Column:
    return column.cast("decimal(20,0)")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of 2 to ``LONGEST`` words of every language whose parts belong together most.

    ``docs`` has text and lang (null: ``und``).  Texts are in lower case (A-Z), cut at
    punctuation and line breaks; words stand between spaces and tabs.  A phrase that
    occurs ``a`` times, ``least`` or more, is cut in two where its score
    ``floor(2000000 * a / (l + r))`` is lowest, ``l`` and ``r`` being how often its
    parts occur; of equal cuts the first counts.  It is left out if a longer such
    phrase holds it and has at least ``covered`` percent of its occurrences.

    Returns lang, rank (from 1), phrase, a, l, r, n (words of the language) and score,
    ties by ``a`` and then by phrase.  Null and empty texts have no words.
    """
    counts, sizes = frequent_phrases(docs, least)
    words = F.split("phrase", " ")
    found = counts.select("lang", "phrase", F.col("times").alias("a"), F.size(words).alias("size")).where("size > 1")
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring_index(phrase, ' ', k - size)"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("times").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("times").alias("r")), ["lang", "right"])
    cuts = cuts.withColumn("dividend", _exact(F.col("a")) * F.lit(2_000_000).cast("decimal(7,0)"))
    cuts = cuts.withColumn("divisor", _exact(F.col("l")) + _exact(F.col("r"))).withColumn("score", F.expr("dividend div divisor"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    longer = found.where("size > 2").withColumn("n", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    longer = longer.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("n") + 1)))
    inside = longer.select("lang", F.array_join(F.slice(words, F.col("start"), F.col("n")), " ").alias("phrase"), F.col("a").alias("held"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("held").alias("held"))
    covers = _exact(F.col("held")) * F.lit(100) >= _exact(F.col("a")) * F.lit(covered)
    kept = scored.join(inside, ["lang", "phrase"], "left").where(~F.coalesce(covers, F.lit(False)))

    order = F.expr("row_number() over (partition by lang order by cut.score desc, a desc, phrase)")
    first = kept.select("lang", order.alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("cut.score").alias("score")).where(F.col("rank") <= top)
    return first.join(sizes, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
