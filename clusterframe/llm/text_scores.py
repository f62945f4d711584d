"""Chances of whole texts under a subword lattice with weights learned from a corpus."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterframe.llm.lookups import item_parts, item_schema, row_key, split_common, sum_over_items
from clusterframe.llm.subword_lattice import Lattices, Vocabulary, read_vocabulary
from clusterframe.session import stage

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Weight of the vocabulary's own scores, in words, when pieces are counted; share of the whole corpus in a language's unseen words.
PRIOR, SHARED = 300.0, 0.3


def word_list(text: str) -> Column:
    """Words between ASCII white space, with A-Z in lower case."""
    found = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), r"[\x20\x09-\x0D]+")
    return F.filter(found, lambda w: w != "")


@dataclass
class Totals:
    """What is counted over the training texts: the whole corpus first, then each language.

    Texts, tokens (words and one end per text), distinct words, and words seen once
    and twice.
    """

    texts: np.ndarray
    tokens: np.ndarray
    words: np.ndarray
    once: np.ndarray
    twice: np.ndarray

    @property
    def discount(self) -> np.ndarray:
        """What is taken off every word's count for words not seen."""
        return (self.once + 1) / (self.once + 2 * self.twice + 2)

    @property
    def unseen(self) -> np.ndarray:
        """Chance that a token is a word spelled out in pieces."""
        return np.where(self.words > 0, self.discount * self.words / np.maximum(self.tokens, 1), 0.5)

    @property
    def end(self) -> np.ndarray:
        """Chance that a token is the end of its text."""
        return np.where(self.texts > 0, self.texts / np.maximum(self.tokens, 1), 0.5)


def _word_counts(docs: DataFrame, languages: list[str]) -> DataFrame:
    """Every word of all texts, and how often training texts have it: in all, and by language."""
    words = docs.select("learn", "lang", F.explode(word_list("text")).alias("word"))
    sums = [F.count_if(F.col("learn") & c) for c in (F.lit(True), *[F.col("lang") == x for x in languages])]
    return words.groupBy("word").agg(F.array(*sums).alias("counts"), F.count(F.lit(1)).alias("seen"))


def _totals(counts: DataFrame, texts: list[int]) -> Totals:
    aggs = []
    for i in range(len(texts)):
        n = F.col("counts")[i]
        aggs.append(F.array(F.coalesce(F.sum(n), F.lit(0)), F.count_if(n > 0), F.count_if(n == 1), F.count_if(n == 2)))
    found = np.array(counts.agg(F.array(*aggs)).head()[0], np.int64)
    texts = np.array(texts, np.int64)
    return Totals(texts, found[:, 0] + texts, found[:, 1], found[:, 2], found[:, 3])


def _piece_chances(counts: DataFrame, vocabulary: Vocabulary, sets: int) -> np.ndarray:
    """Chances of all pieces for every set: the vocabulary's scores weight the ways to write each known word, whose pieces are counted."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = Lattices(vocabulary, vocabulary.chances[:, None])
        total = np.zeros((len(vocabulary.pieces), sets))
        for batch in batches:
            seen = np.array(batch["counts"].to_pylist()).reshape(-1, sets) > 0
            words = batch["word"].to_pylist()
            for i in range(0, len(words), 2000):
                total += lattices.expected(words[i : i + 2000], seen[i : i + 2000].astype(float))
        held = np.flatnonzero(total.any(1))
        expected = pa.array(total[held].tolist(), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(held), expected], ["piece", "expected"])

    pieces = counts.where("counts[0] > 0").mapInArrow(counted, "piece bigint, expected array<double>")
    pieces = pieces.groupBy("piece").agg(F.array(*[F.sum(F.col("expected")[i]) for i in range(sets)]).alias("expected"))
    total = PRIOR * np.repeat(vocabulary.chances[:, None], sets, 1)
    for row in pieces.collect():  # no more rows than the vocabulary has
        total[row["piece"]] += row["expected"]
    return total / total.sum(0)


def _word_scores(counts: DataFrame, vocabulary: Vocabulary, chances: np.ndarray, totals: Totals) -> DataFrame:
    """What one occurrence of every word adds: n_known, base_score, and its log10 chance in every set."""
    sets = len(totals.texts)
    log_unseen, size = np.log(totals.unseen), np.maximum(totals.tokens, 1)
    base_size = totals.tokens[0] + totals.words[0] + (totals.texts[0] > 0) + 1

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = Lattices(vocabulary, chances)
        for batch in batches:
            for i in range(0, len(batch), 2000):
                part = batch.slice(i, 2000)
                seen = np.array(part["counts"].to_pylist(), np.float64).reshape(-1, sets)
                spelled = log_unseen + lattices.log_chances(part["word"].to_pylist())
                with np.errstate(divide="ignore"):
                    found = np.log(np.maximum(seen - totals.discount, 0) / size)
                whole = np.logaddexp(found[:, :1], spelled[:, :1])
                other = np.logaddexp(np.log(1 - SHARED) + spelled[:, 1:], np.log(SHARED) + log_unseen[1:] + whole)
                logs = np.concatenate([whole, np.logaddexp(found[:, 1:], other)], 1) / math.log(10)
                known, base = (seen[:, 0] > 0).astype(np.int64), np.log10((seen[:, 0] + 1) / base_size)
                columns = [part["word"], part["seen"], pa.array(known), pa.array(base), *map(pa.array, logs.T)]
                yield pa.RecordBatch.from_arrays(columns, ["word", "seen", "n_known", "base_score", *_sets(sets)])

    schema = f"word string, seen bigint, n_known bigint, base_score double, {', '.join(f'{s} double' for s in _sets(sets))}"
    return counts.select("word", "seen", "counts").mapInArrow(scored, schema)


def _sets(count: int) -> list[str]:
    return [f"set{i}" for i in range(count)]


def _row_parts(docs: DataFrame, common: DataFrame, names: list[str]) -> DataFrame:
    """Every text's totals over common words, and its other words one by one."""
    table = common.select("word", *names).toArrow().combine_chunks()
    places = {w.encode(): i for i, w in enumerate(table["word"].to_pylist())}
    values = np.stack([np.append(table[n].to_numpy(), 0.0) for n in names], 1)  # the last row is for other words
    schema = item_schema("n_words bigint", "word string", ", ".join(f"{n} double" for n in names))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sizes, totals, rare = [], [], []
                for i, text in enumerate(part["text"].to_pylist()):
                    words = (text or "").encode().lower().split()
                    found = np.fromiter(map(places.get, words, repeat(-1)), np.int64, len(words))
                    sizes.append(len(words))
                    totals.append(values[found].sum(0).tolist())
                    if found.min(initial=0) < 0:
                        others = Counter(map(words.__getitem__, np.flatnonzero(found < 0).tolist()))
                        rare += [(i, word.decode(), times) for word, times in others.items()]
                own = [f" {x}" for x in part["text_hash"].to_pylist()]  # no word holds a space
                yield item_parts(part, {"n_words": pa.array(sizes, pa.int64())}, own, totals, rare, schema)

    return docs.select(*row_key(), "text").mapInArrow(looked_up, schema)


def score_texts(docs: DataFrame, piece_model: str, languages: int = 8, common: int = 100_000) -> DataFrame:
    """Log10 chance of every whole text of ``docs`` (doc_id, text, lang, learn), learned from the rows where ``learn`` is true.

    A text is its words (between ASCII white space, A-Z in lower case) and an end.
    A word comes whole, as often as training texts have it, or spelled in pieces of
    the vocabulary: its chance sums over all ways to do so.  Pieces never reach over
    a space, so a text's chance is the product of its words'.  This is done with
    weights of the whole corpus and with those of each of the ``languages`` most
    frequent languages; the score sums over these too.  ``lang`` only sorts training
    texts and may be null; it is no input of a score.

    One row per input row: doc_id; n_tokens; n_known, the tokens that training texts
    have; train_tokens, the tokens of all of them; base_score, the log10 chance under
    single-word counts, each plus one; and score.  A null text is an empty one, which
    is an end alone.  Without training texts only the vocabulary's own scores count.

    Chances of at most ``common`` frequent words are sent to all tasks; those of other
    words are joined.
    """
    docs = docs.select("doc_id", "text", "lang", F.coalesce("learn", F.lit(False)).alias("learn"))
    texts = docs.where("learn").groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages + 1).collect()
    n_texts = docs.where("learn").count()
    listed = [r for r in texts if r["lang"] is not None][:languages]
    counts = stage(_word_counts(docs, [r["lang"] for r in listed]), "word-counts")
    totals = _totals(counts, [n_texts, *[r["count"] for r in listed]])
    sets, vocabulary = len(totals.texts), read_vocabulary(piece_model)
    scores = _word_scores(counts, vocabulary, _piece_chances(counts, vocabulary, sets), totals)
    known, rest = split_common(stage(scores, "word-scores"), "seen", common)
    names = ["n_known", "base_score", *_sets(sets)]
    summed = sum_over_items(_row_parts(docs, known, names), rest, "word", names)

    # Every language is as likely beforehand as it is frequent; texts of none have the whole corpus's weights.
    others = n_texts - sum(r["count"] for r in listed)
    priors = np.array([others, *totals.texts[1:]], np.float64) + 1
    ends = np.log10(totals.end) + np.log10(priors / priors.sum())
    logs = [F.col(s) + F.lit(float(e)) for s, e in zip(_sets(sets), ends)]
    top = F.greatest(*logs) if sets > 1 else logs[0]
    chance = sum((F.pow(F.lit(10.0), x - F.col("_top")) for x in logs), F.lit(0.0))
    end_known = int(n_texts > 0)
    end_base = math.log10((n_texts + 1) / (int(totals.tokens[0] + totals.words[0]) + end_known + 1))
    return summed.withColumn("_top", top).select(
        "doc_id",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.round("n_known").cast("bigint") + end_known).alias("n_known"),
        F.lit(int(totals.tokens[0])).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + end_base).alias("base_score"),
        (F.col("_top") + F.log10(chance)).alias("score"),
    )
