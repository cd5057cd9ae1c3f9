"""Queries of this package: each applies one operator to its whole table under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilegrade.llm import exact, fingerprints, licenses, mixing, near, ngrams, packing, pages, passages, pii, quality
from tilegrade.llm.tables import read


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact.exact_duplicates(read(spark, root, "documents"))


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score from line labels, learnt from the labelled documents outside the held-out fifth."""
    docs = read(spark, root, "documents")
    model = quality.fit_quality(docs, read(spark, root, "labels"))
    scored = quality.with_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= quality.KEEP_SCORE).cast("int").alias("predicted"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements in every document."""
    return licenses.scan_licenses(read(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack(read(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near.near_duplicates(read(spark, root, "documents"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited version and with the next document."""
    return fingerprints.compare_with_edits(read(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return pii.span_report(pii.find_personal_data(read(spark, root, "documents")))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The documents in blocks that hold every source at its target weight."""
    return mixing.mix_sources(read(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log probability by a model learnt from all documents outside another held-out fifth."""
    docs = read(spark, root, "documents")
    scored = ngrams.score_texts(docs, docs.where(~quality.held_out(1)))
    return scored.withColumn("held_out", quality.held_out(1))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return pages.main_texts(read(spark, root, "pages"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 35 words or more that also stand elsewhere."""
    found = passages.drop_repeated_passages(read(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
