"""Language identification by averaged hashed subword embeddings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clusterframe.llm import subwords
from clusterframe.llm.sampling import sampled

UNKNOWN = "und"
#: Words of a training example, taken from anywhere in a text.
SPAN = 16
SIZES = (2, 3, 4)


@dataclass
class LanguageModel:
    """``scale`` makes probabilities match accuracy; texts below ``reject_below`` are rejected."""

    subwords: subwords.SubwordModel
    scale: float
    reject_below: float

    def predict(self, logits: np.ndarray) -> tuple[str, float, bool]:
        """Language, its probability and whether it is too uncertain, from the logits of a text's words."""
        if not len(logits) or not self.subwords.classes:
            return UNKNOWN, 0.0, True
        chances = subwords.softmax(self.scale * (logits.mean(0) + self.subwords.bias))
        best = int(chances.argmax())
        return self.subwords.classes[best], float(chances[best]), bool(chances[best] < self.reject_below)


def train(
    texts: list[str | None], languages: list[str], buckets: int = 1 << 16, steps: int = 500, precision: float = 0.99
) -> LanguageModel:
    """Fit on texts of known language.

    Every fifth text is kept back to calibrate: ``scale`` minimises its log loss,
    and ``reject_below`` is the lowest probability from which on at least
    ``precision`` of its predictions are right.
    """
    classes = sorted(set(languages))
    labels = np.array([classes.index(x) for x in languages], np.int64)
    kept_back = np.arange(len(texts)) % 5 == 4
    corpus = subwords.Corpus([t for t, k in zip(texts, kept_back) if not k], SIZES, buckets)
    used = np.flatnonzero(corpus.counts)
    if not len(used):
        return LanguageModel(subwords.SubwordModel([], SIZES, np.zeros((1, 0)), np.zeros(0)), 1.0, 0.0)
    trainer = subwords.Trainer(corpus, classes)
    random = np.random.default_rng(3)
    known = labels[~kept_back]
    for n in range(steps):
        batch = random.choice(used, 128)
        starts = random.integers(0, corpus.counts[batch])
        counts = np.minimum(SPAN, corpus.counts[batch] - starts)
        tokens = corpus.tokens[subwords.ranges(corpus.starts[batch] + starts, counts)]
        trainer.step(tokens, counts, known[batch], 2.0 * (1 - n / steps) + 0.1)
    model = trainer.model()
    rows = subwords.WordLogits(model).of([t for t, k in zip(texts, kept_back) if k])
    rows = list(zip(rows, labels[kept_back]))
    rows = [(x.mean(0) + model.bias, y) for x, y in rows if len(x)]
    if not rows:
        return LanguageModel(model, 1.0, 0.0)
    logits, truth = np.array([x for x, _ in rows]), np.array([y for _, y in rows])

    def loss(scale: float) -> float:
        return -np.log(subwords.softmax(scale * logits)[np.arange(len(truth)), truth] + 1e-12).mean()

    scale = min(2.0 ** np.arange(-3, 5.5, 0.5), key=loss)
    chances = subwords.softmax(scale * logits)
    order = np.argsort(-chances.max(1))
    right = np.cumsum((chances.argmax(1) == truth)[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= precision)
    lowest = float(chances.max(1)[order][good[-1]]) if len(good) else 1.0
    return LanguageModel(model, float(scale), lowest)


def train_language_id(labelled: DataFrame, sample_rows: int = 4000) -> LanguageModel:
    """Fit on ``labelled`` (doc_id, text, lang); rows of null language teach nothing.

    The model is fitted on a fixed pseudo-random sample of about ``sample_rows``
    rows, whole texts, which bounds what the Spark driver holds.
    """
    known = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    rows = sampled(known, "doc_id", sample_rows).select("text", "lang").toArrow()
    return train(rows["text"].to_pylist(), rows["lang"].to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text of ``docs`` (doc_id, text).

    Returns doc_id, lang_pred, score (its probability) and rejected, true where
    the prediction is less certain than calibration asks for.  A text that is
    null or has no letter gives ``und`` with score 0.  Repeated rows stay.
    """

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logits = subwords.WordLogits(model.subwords)
        for batch in batches:
            found = [model.predict(x) for x in logits.of(batch["text"].to_pylist())]
            columns = [pa.array([x[i] for x in found], k) for i, k in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "lang_pred", "score", "rejected"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, lang_pred string, score double, rejected boolean"
    return docs.select("doc_id", "text").mapInArrow(identified, schema)
