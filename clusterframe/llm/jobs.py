"""Corpus jobs over a folder of tables: each reads whole tables and digests what its operator returns."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterframe.llm import (
    chat,
    exact_dedup,
    language_id,
    multi_index,
    ngram_join,
    packing,
    phrases,
    repeats,
    text_scores,
    token_alignment,
    token_files,
    toxicity,
    word_bpe,
)
from clusterframe.session import scratch_path
from clusterframe.sources.tables import read_table


def vocabulary(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> F.Column:
    """Number from 0 of the part of the documents that a doc_id belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then read turns and learned text back from the result.

    Per conversation: conv_id, n_turns, turns_sha256 (of role, line break, text,
    line break per turn), loss_chars and loss_sha256 of the unescaped text under
    the loss mask, and formatted_chars.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["formatted"], batch["loss_spans"]):
                text = text.as_py()
                turns = chat.read_turns(text)
                lines = "".join(f"{role}\n{said}\n" for role, said in turns)
                learned = "".join(chat.unescape(text[s["start"] : s["end"]]) for s in spans.as_py())
                rows.append((len(turns), _sha256(lines), len(learned), _sha256(learned), len(text)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return chat.format_conversations(turns).mapInArrow(digested, schema)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def token_file_digests(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token files and read every document back: place, length and checksum of its ids."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, base, "documents"), vocabulary("byte_bpe_50k.json"), path, end_id=2)
    return token_files.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def word_bpe_digests(spark: SparkSession, base: str) -> DataFrame:
    """Encode all documents with a lexicon of frequent words and exact merges, and decode them again."""
    encoded = word_bpe.encode_texts(read_table(spark, base, "documents"), vocabulary("word_bpe_49k.json"))
    n_tokens = (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens")
    decoded = F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    return encoded.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), decoded)


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Classes of documents whose word 5-grams are alike by 0.8 or more, and each document's links."""
    return ngram_join.similar_documents(read_table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predict every document's language by a model that has not seen a third of them, the held-out ones."""
    docs = read_table(spark, base, "documents")
    model = language_id.train_language_id(docs.where(fold(3) != 1))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "rejected")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens: place and checksum of every piece."""
    packed = packing.pack_documents(read_table(spark, base, "documents"), vocabulary("word_bpe_49k.json"), end_id=0)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def repeated_text_digests(spark: SparkSession, base: str) -> DataFrame:
    """Remove passages of 35 words or more that repeat anywhere, and digest what is left of each document."""
    kept = F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    left = repeats.remove_repeats(read_table(spark, base, "documents"))
    return left.select("doc_id", "n_words", "n_removed", kept)


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which of each stays."""
    return exact_dedup.find_copies(read_table(spark, base, "documents"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    vectors = read_table(spark, base, "embeddings")
    return multi_index.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Score every document for toxicity by a model that has not seen a fifth of the labels, the held-out ones."""
    docs = read_table(spark, base, "documents")
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(labelled_documents(spark, base).where(fold(5) != 0)))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", predicted)


def text_scores_by_fold(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents by a language model that has not seen a seventh of them, the held-out ones."""
    docs = read_table(spark, base, "documents").withColumn("learn", fold(7) != 2)
    scored = text_scores.score_texts(docs, vocabulary("piece_bpe_32k.model"))
    counts = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scored.select("doc_id", (fold(7) == 2).alias("held_out"), *counts)


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Align the tokens of two tokenizers in all documents: groups, links and how common the linked ids are."""
    docs = read_table(spark, base, "documents")
    aligned = token_alignment.align_tokens(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 phrases of every language whose words belong together most."""
    return phrases.collocations(read_table(spark, base, "documents"))


def labelled_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents with their toxicity label: doc_id, text and toxic."""
    labels = read_table(spark, base, "labels").where("toxic is not null").select("doc_id", "toxic")
    return read_table(spark, base, "documents").select("doc_id", "text").join(labels, "doc_id")
