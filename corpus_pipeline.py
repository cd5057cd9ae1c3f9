"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept, with all their columns, and is written to
the shared folder before the next one starts, so a lost executor costs at most the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilegrade.llm import exact, mixing, near, packing, quality
from tilegrade.llm.tables import read, stored


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose lines score well enough, judged by a model learnt from the labels under ``root``."""
    model = quality.fit_quality(docs, read(spark, root, "labels"))
    return quality.with_quality(docs, model, least=quality.KEEP_SCORE)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document, those of small sources up to twice, so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token pieces, placed in as few sequences as possible."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_duplicates),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Take the documents under ``root`` through all stages."""
    docs = read(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
