"""Toxicity scores from subword-bag embeddings: what every word adds, averaged over the whole text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clusterframe.llm import subwords
from clusterframe.llm.sampling import sampled

#: In training, a text teaches by this many of its distinct words, those that look most toxic.
TELLING = 4
SIZES = (3, 4, 5, 6)
#: The most that one word adds, and the words without any that every text is taken to have besides its own.
MOST, QUIET = 8.0, 30


@dataclass
class ToxicityModel:
    """``scale`` and ``limit`` turn the average evidence of a text into a probability, 0.5 at the limit."""

    subwords: subwords.SubwordModel
    scale: float
    limit: float

    def scores(self, texts: list[str | None]) -> list[float]:
        """Probability that each whole text is toxic."""
        return self.chances([evidence(x, self.subwords.bias) for x in subwords.WordLogits(self.subwords).of(texts)]).tolist()

    def chances(self, found: list[float]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * (np.array(found) - self.limit), -60, 60)))


def evidence(logits: np.ndarray, bias: np.ndarray) -> float:
    """Average over all words of a text of how toxic each looks, from 0 to ``MOST``.

    Most words of a toxic text are harmless, and say nothing against it; the average
    is that of a share of words, so it doesn't rise with length.
    """
    margin = logits[:, 1] - logits[:, 0] + (bias[1] - bias[0])
    return float(np.clip(margin, 0, MOST).sum() / (len(margin) + QUIET))


def calibrate(found: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and limit of the logistic regression from evidence to labels, by Newton's method."""
    unit = max(float(found.max()), 1e-9)
    rows = np.stack([10 * found / unit, np.ones(len(found))], 1)
    weights, hold = np.zeros(2), np.array([0.01, 1e-6])
    for _ in range(50):
        chances = 1 / (1 + np.exp(-np.clip(rows @ weights, -60, 60)))
        slope = rows.T @ (chances - labels) + hold * weights
        weights -= np.linalg.solve((rows * (chances * (1 - chances))[:, None]).T @ rows + np.diag(hold), slope)
    scale = max(10 * weights[0] / unit, 1e-6)
    return float(scale), float(-weights[1] / scale)


def train(texts: list[str | None], labels: list[int], buckets: int = 1 << 17, rounds: int = 16) -> ToxicityModel:
    """Fit on whole texts that carry one label each (1 toxic, 0 clean).

    A toxic text is toxic in a few words, so every text teaches by the words that
    look most toxic so far.  In the first rounds these are the words whose n-grams
    occur most unevenly in toxic texts.  Every fifth text is kept back to find from
    which average evidence on texts are toxic.  Without both labels every score is
    about 0.
    """
    kept_back = np.arange(len(texts)) % 5 == 4
    for some in (~kept_back, np.ones(len(texts), bool)):
        model = _train_words([t for t, k in zip(texts, some) if k], np.array(labels, np.int64)[some], buckets, rounds)
        if model is not None:
            break
    else:
        return ToxicityModel(subwords.SubwordModel([0, 1], SIZES, np.zeros((1, 2)), np.zeros(2)), 1.0, 60.0)
    rest = kept_back if len(set(np.array(labels)[kept_back])) == 2 else np.ones(len(texts), bool)
    found = subwords.WordLogits(model).of([t for t, k in zip(texts, rest) if k])
    return ToxicityModel(model, *calibrate(np.array([evidence(x, model.bias) for x in found]), np.array(labels)[rest]))


def _train_words(texts: list[str | None], labels: np.ndarray, buckets: int, rounds: int) -> subwords.SubwordModel | None:
    """How toxic words look; None without texts of both labels."""
    corpus = subwords.Corpus(texts, SIZES, buckets, distinct=True)
    used = np.flatnonzero(corpus.counts)
    labels = labels[used]
    if len(np.unique(labels)) < 2:
        return None
    trainer = subwords.Trainer(corpus, [0, 1])
    random = np.random.default_rng(2)
    starts, counts = corpus.starts[used], corpus.counts[used]
    owner, sizes = np.repeat(np.arange(len(used)), counts), np.minimum(TELLING, counts)
    margin = _uneven(corpus, labels[owner])
    for n in range(rounds):
        if n >= rounds // 2:
            logits = trainer.word_logits()
            margin = logits[:, 1] - logits[:, 0]
        by_margin = np.lexsort((-margin[corpus.tokens], owner))
        tokens = corpus.tokens[by_margin[subwords.ranges(starts, sizes)]]
        first = np.cumsum(sizes) - sizes
        order = random.permutation(len(used))
        for i in range(0, len(order), 64):
            batch = order[i : i + 64]
            trainer.step(tokens[subwords.ranges(first[batch], sizes[batch])], sizes[batch], labels[batch], 1.0)
    return trainer.model()


def _uneven(corpus: subwords.Corpus, labels: np.ndarray) -> np.ndarray:
    """Mean log-odds by known word of how often its n-grams occur in toxic texts; labels: of each token."""
    n_words, share = len(corpus.gram_counts), labels.mean()
    toxic = corpus.bucket_sums(np.bincount(corpus.tokens, labels, n_words))
    seen = corpus.bucket_sums(np.bincount(corpus.tokens, minlength=n_words))
    return corpus.word_means(np.log((toxic + 8 * share) / (seen + 8) / share))


def train_toxicity(labelled: DataFrame, sample_rows: int = 8000) -> ToxicityModel:
    """Fit on ``labelled`` (doc_id, text, toxic 0/1); null labels teach nothing.

    The model is fitted on a fixed pseudo-random sample of about ``sample_rows``
    labelled rows, whole texts, which bounds what the Spark driver holds.
    """
    known = labelled.where("toxic in (0, 1)").select("doc_id", "text", "toxic")
    rows = sampled(known, "doc_id", sample_rows).select("text", "toxic").toArrow()
    return train(rows["text"].to_pylist(), rows["toxic"].to_pylist())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text): doc_id, score (0 to 1, higher is more toxic).

    A null text counts as empty.  Rows are kept as they come, repeats too.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logits, bias = subwords.WordLogits(model.subwords), model.subwords.bias
        for batch in batches:
            scores = model.chances([evidence(x, bias) for x in logits.of(batch["text"].to_pylist())])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; each row is judged by its own text."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logits, bias = subwords.WordLogits(model.subwords), model.subwords.bias
        for batch in batches:
            scores = model.chances([evidence(x, bias) for x in logits.of(batch["text"].to_pylist())])
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(clean, docs.schema)
