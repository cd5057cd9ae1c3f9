"""Exact duplicates: equal texts, whatever their white space, found by content hash."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilegrade.llm.tables import keep_rows, stored, text_or_empty


def content_digest(text: Column) -> Column:
    """128-bit content hash as 16 bytes."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = content_digest) -> DataFrame:
    """Group documents whose texts are equal after removing spaces and ``\\t`` to ``\\r``.

    Returns one row per row of ``docs`` (only ``doc_id`` and ``text`` are read): ``doc_id``,
    ``keep_id`` (of the group's row with the most characters, then the smallest id),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Texts are grouped by ``digest``. The bytes behind each digest are compared too: a digest that
    stands for several texts is split by text. Only hashes and lengths are grouped and joined; in
    the comparison, copies collapse inside each task before the shuffle, so a text repeated in a
    third of all rows weighs no more than any other, and the join back to the rows is one that
    Spark can split by size.

    Null texts count as empty, and empty texts are equal to each other. A null doc_id ranks after
    all others. A row repeated with its doc_id counts as often as it occurs, and all its rows carry
    the same result. An empty table gives an empty result.
    """
    text = F.regexp_replace(text_or_empty(), "[ \\t-\\r]+", "")
    keyed = docs.select("doc_id", F.length(text_or_empty()).alias("n_chars"), text.alias("bare"))
    keyed = keyed.withColumn("digest", digest(F.col("bare")))
    rows = stored(keyed.select("doc_id", "n_chars", "digest", F.unhex(F.sha2("bare", 256)).alias("sha")))

    distinct_texts = keyed.select("digest", "bare").distinct()
    shared = stored(distinct_texts.groupBy("digest").count().where("count > 1").select("digest"))
    if shared.isEmpty():
        rows = rows.withColumn("variant", F.lit(None).cast("string"))
    else:
        variants = keyed.join(shared, "digest", "left_semi").select("doc_id", F.col("bare").alias("variant")).distinct()
        rows = rows.join(variants.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")

    best = F.min(F.struct((-F.col("n_chars")).alias("short"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
    groups = rows.groupBy("digest", F.coalesce("variant", F.lit("")).alias("variant")).agg(
        F.count(F.lit(1)).alias("group_size"), best.alias("best")
    )
    same = (rows["digest"] == groups["digest"]) & (F.coalesce(rows["variant"], F.lit("")) == groups["variant"])
    return rows.join(groups, same).select(
        rows["doc_id"],
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        rows["doc_id"].eqNullSafe(F.col("best.doc_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each group of equal texts, all columns as they were."""
    return keep_rows(docs, exact_duplicates(docs).where("kept"))
