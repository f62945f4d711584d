"""Text scores, phrases and aligned tokens against brute force."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clusterframe.llm import phrases, text_scores, token_alignment
from clusterframe.llm.encoding import PRINTABLE_BYTES
from clusterframe.llm.subword_lattice import SPACE, Lattices, read_vocabulary
from clusterframe.sources.tables import read_table


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# Made up for the tests: white space, letters and control strings in odd places.
ODD = [None, "", " ", "a  b", " lead", "trail ", "x ▁ y <|endoftext|> <s>", "tab\t\n\nnew 漢字 👩‍👩‍👧 é", "same same", "same same", "\x00 x"]


def test_lattice_sums_over_all_segmentations():
    words = read_vocabulary(vocabulary("piece_bpe_32k.model"))
    chances = np.stack([words.chances, words.chances**0.5 / (words.chances**0.5).sum()], 1)
    numbers = {p: i for i, p in enumerate(words.pieces) if p}

    def chance(text, column):
        if not text:
            return 1.0
        total = sum(chances[numbers[text[:i]], column] * chance(text[i:], column) for i in range(1, len(text) + 1) if text[:i] in numbers)
        if text[0] not in numbers:
            total += np.prod([chances[words.first_byte + b, column] for b in text[0].encode()]) * chance(text[1:], column)
        return total

    known = ["the", "hello", "żółć", "x", "漢字仮", "𝒳y", "é"]
    found = Lattices(words, chances).log_chances(known)
    assert np.allclose(found, [[math.log(chance(SPACE + w, column)) for column in (0, 1)] for w in known])
    # A piece is expected as often as the logarithm of the chances grows with that of its own.
    counts = Lattices(words, chances[:, :1]).expected(known, np.ones((len(known), 1)))
    moved = chances[:, :1].copy()
    moved[numbers["he"]] *= 1 + 1e-5
    assert counts[numbers["he"], 0] == pytest.approx((Lattices(words, moved).log_chances(known) - found[:, :1]).sum() / 1e-5, abs=1e-4)


@pytest.mark.parametrize("common", [100_000, 50])
def test_text_scores(spark, data_dir, common):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents").where("doc_id < 400").select("doc_id", "text", "lang")
    docs = docs.union(spark.createDataFrame([(1000 + i // 2, t, None) for i, t in enumerate(ODD)], docs.schema))
    docs = docs.withColumn("learn", F.col("doc_id") % 7 != 2).withColumn("word", F.lit("extra"))
    rows = docs.collect()
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")) for r in rows]
    seen = Counter(w for r, own in zip(rows, words) if r["learn"] for w in own)
    texts = sum(r["learn"] for r in rows)
    tokens, distinct = sum(seen.values()) + texts, len(seen) + 1
    base = lambda n: math.log10((n + 1) / (tokens + distinct + 1))
    expected = sorted(
        (r["doc_id"], len(own) + 1, 1 + sum(w in seen for w in own), tokens, round(base(texts) + sum(base(seen[w]) for w in own), 6))
        for r, own in zip(rows, words)
    )
    found = text_scores.score_texts(docs, vocabulary("piece_bpe_32k.model"), common=common).collect()
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in found) == expected
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in found)
    learned = {r["doc_id"] for r in rows if r["learn"]}
    assert sum(r["score"] - r["base_score"] for r in found if r["doc_id"] in learned) > 0


def test_text_scores_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "Some words", None, False), (1, None, None, None)], "doc_id bigint, text string, lang string, learn boolean")
    found = text_scores.score_texts(docs, vocabulary("piece_bpe_32k.model")).collect()
    assert [(r["n_known"], r["train_tokens"], r["base_score"]) for r in found] == [(0, 0, 0.0)] * 2 and all(r["score"] < 0 for r in found)
    assert text_scores.score_texts(docs.where("false"), vocabulary("piece_bpe_32k.model")).count() == 0


def test_collocations(spark):
    r = random.Random(3)
    words = [*"abcdefgh", "É", "New", "york", " x"]
    line = lambda: "".join(r.choice(words) + r.choice([" ", " ", " ", " \t", ", ", ".", "\n"]) for _ in range(r.randrange(60)))
    rows = [(r.choice(["en", "de", None]), line() + r.choice(["", "New York City is big "])) for _ in range(200)] + [("en", None), ("xx", ""), ("en", "z " * 400)]
    times, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(own)
            times[lang or "und"].update(tuple(own[i : i + n]) for n in range(1, 5) for i in range(len(own) - n + 1))
    expected = []
    for lang, counts in times.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= 10}
        held = {p[i : i + n] for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * counts[p[i : i + n]]}
        scored = []
        for p, a in frequent.items():
            score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        ranked = sorted(s for s in scored if tuple(s[2].decode().split(" ")) not in held)[:50]
        expected += [(lang, i, p.decode(), -a, left, right, sizes[lang], -s) for i, (s, a, p, left, right) in enumerate(ranked, 1)]
    docs = spark.createDataFrame([(*row, "extra") for row in rows], "lang string, text string, phrase string").repartition(5)
    assert sorted(map(tuple, phrases.collocations(docs, least=10, top=50).collect())) == sorted(expected)
    assert phrases.collocations(docs.where("false")).count() == 0


@pytest.mark.parametrize("common", [1_000_000, 300])
def test_aligned_tokens(spark, data_dir, common):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents").where("doc_id < 150").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(1000 + i // 2, t) for i, t in enumerate(ODD)] + [(None, "no id")], docs.schema))
    files = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    plain = {c: b for b, c in PRINTABLE_BYTES.items()}
    bytes_a = lambda i: bytes(map(plain.__getitem__, first.id_to_token(i)))
    bytes_b = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    counts, texts = Counter(), []
    for row in docs.collect():
        text = row["text"] or ""
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        whole = (" " + text).encode()
        if not text or b"".join(map(bytes_a, a)) != whole or b"".join(map(bytes_b, b)) != whole:
            a, b = [], []
        owner_a, owner_b = ([i for i, x in enumerate(ids) for _ in size(x)] for ids, size in ((a, bytes_a), (b, bytes_b)))
        links = [(a[i], b[j]) for i, j in dict.fromkeys(zip(owner_a, owner_b))]
        cuts = [n for n in range(1, len(owner_a) + 1) if n == len(owner_a) or owner_a[n] != owner_a[n - 1] and owner_b[n] != owner_b[n - 1]]
        groups = [
            "|".join(",".join(str(ids[i]) for i in dict.fromkeys(owner[x:y])) for ids, owner in ((a, owner_a), (b, owner_b)))
            for x, y in zip([0, *cuts], cuts)
        ]
        counts.update(links)
        texts.append((row["doc_id"], a, b, groups, links))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    expected = [
        (i, len(a), len(b), len(g), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
        for i, a, b, g, links in texts
    ]
    found = token_alignment.align_tokens(docs, *files, common=common)
    found = found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert token_alignment.align_tokens(docs.where("false"), *files).count() == 0


def test_runs_cover_both_sides():
    r = np.random.default_rng(4)
    for _ in range(300):
        n = int(r.integers(1, 60))
        a, b = (np.append(np.flatnonzero(r.random(n) < r.choice([0.3, 0.9])) + 1, n + 1) for _ in range(2))
        runs = list(token_alignment.aligned_runs(a, b))
        groups = []
        for single, i, j, i_stop, j_stop in runs:
            groups += [(x, y) for x, y in zip(a[i:i_stop], b[j:j_stop])] if single else [(a[i_stop - 1], b[j_stop - 1])]
        assert [x for x, _ in groups] == [y for _, y in groups] == sorted(set(a) & set(b))
