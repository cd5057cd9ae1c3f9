"""Repeatable random draws and exact distributed ranks.

``uniform`` replaces seeded random generators with a pure function of
(seed, salt, key): the same rows get the same draw on every run, whatever the
partitioning, and the value can be recomputed in any SQL engine with md5.

``exact_rank`` numbers rows 0..n-1 in a total order without a window over a
whole stratum (which would put the stratum in one task). Rows are first
counted per (stratum, bucket), where the bucket is a coarse, monotone function
of the order; the small count table is prefix-summed, joined back, and a
``row_number`` inside each bucket finishes the rank. A stratum holding a third
of all rows is still spread over all of its buckets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilegrade.session import materialize

TWO_POW_52 = float(2**52)


def uniform(seed, salt, *keys) -> Column:
    """Uniform draw in [0, 1): first 13 hex digits of md5('seed:salt:key...') / 2^52."""
    parts = [F.lit(str(seed)), F.lit(str(salt))] + [
        k.cast("string") if isinstance(k, Column) else F.col(k).cast("string") for k in keys
    ]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(TWO_POW_52)


def uniform_value(seed, salt, *keys) -> float:
    """The draw of ``uniform`` for one row's keys, for use inside a task."""
    text = ":".join(map(str, (seed, salt, *keys)))
    return int(hashlib.md5(text.encode()).hexdigest()[:13], 16) / TWO_POW_52


def exact_rank(
    df: DataFrame,
    order: Sequence[Column],
    bucket: Column,
    by: Sequence[str] = (),
    name: str = "rank",
    total: str | None = None,
) -> DataFrame:
    """Add a 0-based rank of each row within ``by`` following ``order``.

    ``bucket`` must be non-decreasing along ``order`` (for instance
    ``floor(u * 4096)`` for a uniform draw ``u`` ordered ascending, or a
    leading substring for a string order). ``order`` must break all ties for
    the result to be repeatable. If ``total`` is given, the stratum size is
    added under that name.
    """
    by = list(by)
    staged = df.withColumn("_bucket", bucket)
    counts = staged.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(running), F.lit(0)))
    if total:
        offsets = offsets.withColumn(total, F.sum("_cnt").over(Window.partitionBy(*by)))
    offsets = offsets.drop("_cnt")
    within = Window.partitionBy(*by, "_bucket").orderBy(*order)
    ranked = (
        staged.join(offsets, on=by + ["_bucket"], how="inner")
        .withColumn(name, (F.col("_offset") + F.row_number().over(within) - 1).cast("long"))
        .drop("_bucket", "_offset")
    )
    return ranked


def uniform_rank(
    df: DataFrame,
    u: Column,
    tiebreak: Sequence[str],
    by: Sequence[str] = (),
    name: str = "rank",
    total: str | None = None,
    buckets: int = 4096,
) -> DataFrame:
    """Exact rank by a uniform draw ``u`` (ascending), ties broken by ``tiebreak``."""
    staged = df.withColumn("_u", u)
    out = exact_rank(
        staged,
        order=[F.col("_u")] + [F.col(c) for c in tiebreak],
        bucket=F.least(F.floor(F.col("_u") * buckets), F.lit(buckets - 1)),
        by=by,
        name=name,
        total=total,
    )
    return out.drop("_u")


def string_order_rank(
    df: DataFrame,
    key: str,
    by: Sequence[str] = (),
    name: str = "rank",
    total: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Exact 0-based rank by ``key`` in byte order (keys distinct within ``by``).

    Rows are range-partitioned on (by, key), so each partition holds one
    contiguous, sampled-to-balance slice of the order whatever the keys look
    like. The partition of every row is recorded once (a checkpoint), since
    range bounds come from a sample and must be the same for the counts and
    the rows. Per-partition counts, prefix-summed over the small count table,
    give each partition its offset, and a row number inside the partition
    finishes the rank.
    """
    by = list(by)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(n, *[F.col(c) for c in by], F.col(key)).withColumn("_part", F.spark_partition_id())
    )
    counts = ranged.groupBy("_part", *by).agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(running), F.lit(0)))
    if total:
        offsets = offsets.withColumn(total, F.sum("_cnt").over(Window.partitionBy(*by)))
    offsets = offsets.drop("_cnt")
    within = Window.partitionBy("_part", *by).orderBy(F.col(key))
    return (
        ranged.join(offsets, ["_part"] + by, "inner")
        .withColumn(name, (F.col("_offset") + F.row_number().over(within) - 1).cast("long"))
        .drop("_part", "_offset")
    )
