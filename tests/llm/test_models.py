"""Nearest neighbours, language identification and toxicity: recall and held-out accuracy."""

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from clusterframe.llm import jobs, language_id, multi_index, toxicity
from clusterframe.sources.tables import read_table


def test_nearest_recall_and_ties(spark):
    vectors = np.random.default_rng(2).normal(size=(1500, 8)).astype(np.float32)
    vectors[7] = vectors[300] = vectors[20]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [None, [0.0] * 8, [1.0] * 7, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] + [1.0] * 7]
    rows += [(2000 + 20 * i, v) for i, v in enumerate(bad)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(3)
    asked = table.where("vec_id % 20 = 0")
    found = multi_index.nearest(table, asked, k=10, size=8, centroids=6, block=400).collect()
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    hits = 0
    for q in range(0, 1500, 20):
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r[0] for r in own] == list(range(1, 11))
        assert all(abs(s - scores[q, v]) < 1e-9 for _, v, s in own)
        assert own == sorted(own, key=lambda r: (-r[2], r[1]))
        hits += len({v for _, v, _ in own} & set(np.lexsort((np.arange(1500), -scores[q]))[:10]))
    assert hits >= 0.9 * 750 and len(found) == 750


def test_nearest_recall_on_embeddings(spark, data_dir):
    """Against every inner product, with the parameters of the job."""
    base = f"{data_dir}/sf0.1"
    table = multi_index.usable(read_table(spark, base, "embeddings"), 64).select("vec_id", "embedding").toPandas()
    ids, vectors = table["vec_id"].to_numpy(), np.array(table["embedding"].tolist(), float)
    found = {}
    for row in jobs.nearest_embeddings(spark, base).collect():
        found.setdefault(row["query_id"], set()).add(row["vec_id"])
    hits = total = 0
    for query in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = set(ids[np.lexsort((ids, -scores))[:20]].tolist())
        hits, total = hits + len(best & found[ids[query]]), total + 20
    assert hits >= 0.9 * total


def test_nearest_few_or_none(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 1.0]), (1, [2.0, 1.0])], "vec_id bigint, embedding array<float>")
    found = multi_index.nearest(table, table.where("vec_id = 0"), size=2).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2.0), (0, 2, 1, 2.0)]
    assert multi_index.nearest(table.where("false"), table, size=2).count() == 0


def test_language_held_out(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    found = jobs.document_languages(spark, base).where("held_out").join(read_table(spark, base, "documents"), "doc_id")
    right, total = found.agg(F.avg(F.expr("int(lang_pred = lang)")), F.count("*")).head()
    assert right >= 0.97 and total > 200


def test_language_odd_texts(spark):
    texts = ["der die das und nicht"] * 30 + ["the of and that is"] * 30
    model = language_id.train(texts, ["de"] * 30 + ["en"] * 30, steps=60)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "und die das"), (4, "und die das")], "doc_id int, text string")
    found = language_id.identify_languages(docs, model).collect()
    assert [(r["doc_id"], r["lang_pred"]) for r in found] == [(1, "und"), (2, "und"), (3, "und"), (4, "de"), (4, "de")]
    assert all(0 <= r["score"] <= 1 for r in found)
    untaught = language_id.train_language_id(docs.selectExpr("doc_id", "text", "string(null) lang"))
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, untaught).collect()} == {"und"}


def test_language_of_text_without_spaces():
    """Both languages are made up for the test; they differ after a long common beginning only."""
    r = random.Random(6)
    write = lambda letters: "一" * 60 + "".join(r.choices(letters, k=300))
    known = ["one", "two"] * 60
    letters = {"one": "天地人山川", "two": "かきくけこ"}
    model = language_id.train([write(letters[x]) for x in known], known, steps=100)
    found = language_id.subwords.WordLogits(model.subwords).of([write(letters[x]) for x in known])
    assert [model.predict(x)[0] for x in found] == known


def test_long_runs_count_in_full():
    run = "".join(chr(0x4E00 + i) for i in range(1001))
    for size in (40, 41, 48, 49, 1001):
        parts = [p.strip() for p in language_id.subwords.words(run[:size])]
        assert {p[i : i + 6] for p in parts for i in range(len(p) - 5)} == {run[i : i + 6] for i in range(size - 5)}
    assert language_id.subwords.words("one.two_" * 10 + " x.y") == ["one", "two"] * 10 + ["x.y"]


def made_up(r, toxic):
    words = ["".join(r.choices("aeiou", k=2) + r.choices("lmnrst", k=3)) for _ in range(r.randrange(20, 200))]
    if toxic:
        for _ in range(4):
            words[r.randrange(len(words))] = "grumpf" + r.choice(["", "y", "er", "ish", "s!", "ling"])
    return " ".join(words)


def test_toxicity_finds_unseen_spellings(spark):
    """The insult and all texts are made up for the test."""
    r = random.Random(1)
    labels = [int(r.random() < 0.2) for _ in range(900)]
    model = toxicity.train([made_up(r, y) for y in labels], labels)
    tests = [(0, made_up(r, 0)) for _ in range(60)] + [(1, made_up(r, 0) + " a grumpfful GRUMPFIEST grumpfle, grumpfo") for _ in range(60)]
    docs = spark.createDataFrame([*tests, (0, None), (0, ""), (0, "...")], "doc_id int, text string")
    found = toxicity.score_toxicity(docs, model).collect()
    assert sum((r["score"] >= 0.5) == bool(r["doc_id"]) for r in found) >= 0.95 * len(found)
    assert toxicity.score_toxicity(docs.where("false"), model).count() == 0


def test_toxicity_late_in_a_long_run():
    """The insult and all texts are made up for the test."""
    r = random.Random(3)
    labels = [int(r.random() < 0.2) for _ in range(900)]
    model = toxicity.train([made_up(r, y) for y in labels], labels)
    clean = [joint.join(made_up(r, 0).split()[:20]) for joint in ("", ".") for _ in range(20)]
    insulting = [text + "grumpfy.grumpfer_grumpfishgrumpfling" + text for text in clean]
    scores = model.scores(clean + insulting)
    assert sum(s < 0.5 for s in scores[:40]) >= 38 and sum(s >= 0.5 for s in scores[40:]) >= 38


def test_toxicity_of_held_out_and_of_long_clean_texts(spark, data_dir):
    """Labelled texts that the model has not seen, and clean ones of them put together to thousands of words."""
    known = jobs.labelled_documents(spark, f"{data_dir}/sf0.1").toPandas().dropna()
    held_out = known["doc_id"].map(lambda i: zlib.crc32(str(i).encode()) % 5 == 0)
    model = toxicity.train(known["text"][~held_out].tolist(), known["toxic"][~held_out].astype(int).tolist())
    toxic, clean = (known["text"][held_out & (known["toxic"] == y)].tolist() for y in (1, 0))
    assert np.mean(np.array(model.scores(toxic)) >= 0.5) >= 0.85
    assert np.mean(np.array(model.scores(clean)) >= 0.5) <= 0.01
    joined = [" ".join(clean[i : i + n]) for n in (20, 50) for i in range(0, len(clean), n)]
    assert max(map(len, joined)) > 50_000 and max(model.scores(joined)) < 0.5


def test_dropping_toxic_rows_needs_no_unique_ids(spark):
    """The insult and all texts are made up for the test."""
    model = toxicity.train(["mild words here", "grumpf grumpfy grumpfer"] * 40, [0, 1] * 40)
    rows = [(None, "mild words"), (None, "grumpf grumpfy"), (1, "words here"), (1, "grumpfer grumpf")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert [tuple(r) for r in toxicity.drop_toxic(docs, model).collect()] == [rows[0], rows[2]]


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b", None), (2, "c", 0)], "doc_id bigint, text string, toxic int")
    model = toxicity.train_toxicity(docs)
    assert all(r["score"] < 0.01 for r in toxicity.score_toxicity(docs, model).collect())
