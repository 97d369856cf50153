"""The document operators applied to the tables of a dataset folder.

Each job takes ``(spark, tables_dir)``, reads whole tables and returns one row
per document unless it says otherwise.  Vocabulary files come from the folder
named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import (
    byte_bpe,
    exact_copies,
    fingerprints,
    language,
    near_copies,
    packing,
    quality,
    repeats,
    token_files,
    toxicity,
)
from wardflow.session import new_output_path
from wardflow.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _id_remainder(by: int) -> Column:
    """The CRC-32 of the doc_id's digits, modulo ``by``: a stable fold that no other column affects."""
    return F.crc32(F.col("doc_id").cast("string")) % by


def with_decision(scores: DataFrame, held_out: Column, at: float) -> DataFrame:
    """Adds ``held_out`` and ``predicted``, which is 1 from the score ``at`` on; a row without an id is not held out."""
    return scores.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= at).cast("int").alias("predicted"),
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary and decode it again.

    Digests of the ids and of the decoded bytes show that both directions hold.
    """
    coded = byte_bpe.encode(
        read_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"), decoded=True
    )
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with centroids learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _id_remainder(4) == 2
    found = language.identify(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with weights learned from three quarters of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _id_remainder(4) == 2
    weights = quality.fit(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return with_decision(quality.score(docs, weights), held_out, at=0.7)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity with a grammar fitted to four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _id_remainder(5) == 0
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return with_decision(toxicity.score(docs, model), held_out, at=0.5)


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and a half-replaced copy of it, and compare them."""
    return fingerprints.compare_with_edits(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too out of every document.

    ``removed`` tells where each stood, and the first document that has part of it.
    """
    return repeats.remove_repeats(read_table(spark, tables_dir, "documents")).select("doc_id", "text", "removed")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into sequences of 1,024 tokens; one row per piece, its tokens as a checksum."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def identical_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find groups of identical documents, of which the one with the largest doc_id stays."""
    return exact_copies.group_copies(read_table(spark, tables_dir, "documents"))


def near_identical_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose sets of five-word shingles are alike; the smallest doc_id of a group stays."""
    return near_copies.link_copies(read_table(spark, tables_dir, "documents"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids as indexed Parquet files and return what they hold.

    Token 2 ends each document.  The files stay under the session's shared folder.
    """
    path = new_output_path(spark, "token_files")
    token_files.write(read_table(spark, tables_dir, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.with_checksum(token_files.read(spark, path))
