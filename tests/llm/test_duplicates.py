"""Copies, near copies and repeated passages against brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from clusterframe.llm import exact_dedup, ngram_join, repeats
from clusterframe.llm.components import connected_components
from clusterframe.llm.fm_index import repeated_windows
from clusterframe.llm.word_hashes import word_numbers

SCHEMA = "doc_id bigint, text string, kept string, row int"


def table(spark, rows):
    """Rows with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "extra", 7) for i, t in rows], SCHEMA).repartition(4)


def test_exact_copies(spark):
    texts = ["a b", "ab", " a\tb\n", None, "", " ", "a b", "c" * 5000, "c" * 5000 + " ", "A b"]
    rows = [(i, t) for i, t in enumerate(texts * 3)]
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    expected = {
        (i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(key.encode()).hexdigest()) for key, g in groups.items() for _, i in g
    }
    docs = table(spark, rows)
    assert {tuple(r) for r in exact_dedup.find_copies(docs).collect()} == expected
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {min(g)[1] for g in groups.values()}
    assert exact_dedup.find_copies(docs.where("false")).count() == 0


def test_dropping_copies_needs_no_unique_ids(spark):
    rows = [(None, "alone"), (None, "a  b"), (1, "ab"), (2, "c"), (2, "c"), (2, "d"), (None, "e"), (None, "e"), (3, "f"), (None, "f")]
    kept = exact_dedup.drop_copies(table(spark, rows)).collect()
    expected = [(None, "alone"), (None, "a  b"), (2, "c"), (2, "d"), (None, "e"), (3, "f")]
    assert sorted(map(str, kept)) == sorted(map(str, table(spark, expected).collect()))


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 102), (101, 102), (7, 7), (200, 200)]
    found = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {(i, 0) for i in range(41)} | {(i, 100) for i in (100, 101, 102)}


def near_copies():
    """Texts of invented words: groups with single words changed, and a passage that many share."""
    r = random.Random(4)
    word = lambda: "".join(r.choices("abcdefgh", k=5))
    passage, texts = [word() for _ in range(30)], []
    for size in (2, 3, 12):
        first = [word() for _ in range(90)]
        for _ in range(size):
            changed = list(first)
            for _ in range(r.randrange(4)):
                changed[r.randrange(90)] = word()
            texts.append(" ".join(changed))
    texts += [" ".join([word() for _ in range(40)] + passage + [word() for _ in range(20)]) for _ in range(25)]
    return texts + [texts[0], texts[0].upper(), "only two", "Only, two!", "", None, "...", "a b c d e f g h"]


@pytest.mark.parametrize("limits", [{}, {"small": 3, "block": 4}])
def test_similar_documents(spark, limits):
    rows = list(enumerate(near_copies()))
    sets = []
    for _, text in rows:
        words = re.findall(r"\w+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [{j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)]
    classes = list(range(len(rows)))
    for _ in rows:
        classes = [min([classes[i], *(classes[j] for j in links[i])]) for i in range(len(rows))]
    docs = table(spark, [*rows, (None, rows[0][1])])
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in ngram_join.similar_documents(docs, recall=0.99999, **limits).collect()}
    assert found.pop(None) == (None, 0)
    assert found == {i: (classes[i], len(links[i])) for i in range(len(rows))}


def test_texts_are_compared_once_however_often_they_meet(spark):
    members = {1: [10, 11], 2: [10, 11], 3: [10, 11, 12], 4: [12, 13], 5: [11, 10], 6: [14]}
    rows = [(mark, bucket) for bucket, marks in members.items() for mark in marks]
    found = ngram_join.distinct_buckets(spark.createDataFrame(rows, "mark bigint, bucket bigint"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 2), (3, 3), (4, 2)]


def test_runs_suffice_where_one_text_contains_the_other():
    """A contained set of similarity 0.8 shares 1.6 of 2 draws; 4 runs would miss 1% of such pairs."""
    apart = 0.0
    for _ in range(3):
        apart = np.exp(1.6 * (apart - 1))
    assert apart ** ngram_join.runs_for(0.995, 0.8) <= 0.005


def test_drop_similar_keeps_columns(spark):
    docs = table(spark, [(1, "a b c d e f"), (2, "a b c d e f"), (3, None)])
    kept = ngram_join.drop_similar(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {1, 3}
    assert ngram_join.similar_documents(docs.where("false")).count() == 0


def test_dropping_similar_needs_no_unique_ids(spark):
    rows = [(None, "a b c d e f"), (4, "A b c d e f"), (4, "other words stay here"), (None, "x y"), (None, "X y"), (None, "z")]
    kept = [(r["doc_id"], r["text"].lower()) for r in ngram_join.drop_similar(table(spark, rows)).collect()]
    assert sorted(kept, key=str) == sorted([(4, "a b c d e f"), (4, "other words stay here"), (None, "x y"), (None, "z")], key=str)


def test_repeated_windows():
    r = np.random.default_rng(0)
    for width in (2, 3, 5, 8):
        sequences = list({s.tobytes(): s for s in (r.integers(0, 3, r.integers(width, width + 20)) for _ in range(9))}.values())
        times, seen = r.integers(1, 3, len(sequences)), Counter()
        for s, n in zip(sequences, times):
            for i in range(len(s) - width + 1):
                seen[s[i : i + width].tobytes()] += n
        expected = [sum((seen[s[i : i + width].tobytes()] > 1) << i for i in range(len(s) - width + 1)) for s in sequences]
        assert repeated_windows(sequences, times, width).tolist() == expected


@pytest.mark.parametrize(("width", "crowd"), [(35, 20_000), (35, 5), (6, 20_000), (80, 3)])
def test_repeats_against_every_window(spark, width, crowd):
    r = random.Random(width)
    passage = [f"p{r.randrange(50)}" for _ in range(90)]
    texts = [None, "", " \n", "a b c", " ".join(["spam"] * 100), " ".join(f"u{i}" for i in range(200))]
    for i in range(14):
        start, stop = r.randrange(40), r.randrange(50, 90)
        texts.append("\n ".join([f"x{i}.{j}" for j in range(r.randrange(60))] + passage[start:stop] + [f"y{i}.{j}" for j in range(9)]))
    texts.append(texts[-1])
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + width]) for w in words for i in range(len(w) - width + 1))
    expected = {}
    for n, w in enumerate(words):
        gone = {j for i in range(len(w) - width + 1) if seen[tuple(w[i : i + width])] > 1 for j in range(i, i + width)}
        expected[n] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    docs = table(spark, enumerate(texts))
    spans = repeats.repeated_passages(docs, width, crowd=crowd, shard_words=500).collect()
    assert {s["doc_id"] for s in spans} == {n for n, (_, gone, _) in expected.items() if gone}
    for s in spans:
        assert repeats.covered(s["passages"], len(words[s["doc_id"]]), width).sum() == expected[s["doc_id"]][1]
    if crowd == 20_000:
        found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in repeats.remove_repeats(docs, width).collect()}
        assert found == expected


def test_strip_repeats_keeps_columns(spark):
    docs = table(spark, [(1, "x  y " + "a b c d " * 20), (2, "x  y"), (2, "x  y"), (None, None)])
    stripped = repeats.strip_repeats(docs, 10)
    assert stripped.columns == docs.columns
    assert sorted(map(str, stripped.collect())) == sorted(
        map(str, table(spark, [(1, "x y"), (2, "x  y"), (2, "x  y"), (None, None)]).collect())
    )
    assert repeats.remove_repeats(docs.where("false")).count() == 0


def test_numbers_of_words_tell_words_apart_and_not_places():
    text = " ab ba\tab\x0baab  été a b\nab " + "x" * 300_000
    numbers = word_numbers(text).tolist()
    found = repeats.words(text)
    assert len(numbers) == len(found)
    assert len(set(numbers)) == len(set(found)) == len(set(zip(numbers, found)))
    assert not len(word_numbers(None)) and not len(word_numbers(" \n"))


def test_lowest_places_takes_the_first_of_equal_values():
    values = np.random.default_rng(3).integers(0, 6, 200).astype(np.uint64)
    for width in (1, 2, 7, 28):
        expected = [i + int(np.argmin(values[i : i + width])) for i in range(len(values) - width + 1)]
        assert repeats.lowest_places(values, width).tolist() == expected
