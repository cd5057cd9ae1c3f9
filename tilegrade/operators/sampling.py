"""Repeatable epoch sampling: label-balanced batches, ordered or shuffled batches,
weighted draws with replacement, and shard assignment.

Every draw is a hash of (seed, salt, key) and every position an exact rank
(``exact_rank``), so the same cohort gives the same batches on any cluster
shape, and no stratum or epoch is ever gathered into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilegrade.functions.hashing import exact_rank, string_order_rank, uniform, uniform_rank

DEFAULT_SEED = 42069


def stratified_batches(
    rows: DataFrame,
    label: str = "isup_grade",
    batch_size: int = 16,
    drop_last: bool = False,
    seed: int = DEFAULT_SEED,
    epoch: int = 0,
    key: str = "image_id",
) -> DataFrame:
    """(key, batch, position): label-balanced batches of exactly ``batch_size`` rows.

    n mod b rows, chosen by a draw, are set aside as batch B = floor(n / b)
    (absent with ``drop_last``). The rest are dealt round-robin into batches
    0..B-1 in (label, draw) order, so each label's count differs by at most one
    between batches and every row lands in exactly one batch.
    """
    b = int(batch_size)
    aside = uniform_rank(
        rows.select(key, label), uniform(seed, f"aside:{epoch}", key), [key], name="_ra", total="_n"
    ).withColumn("_B", F.floor(F.col("_n") / b))
    dealt = aside.where(F.col("_ra") < F.col("_B") * b).withColumn(
        "_u", uniform(seed, f"deal:{epoch}", key)
    )
    ranked = exact_rank(
        dealt,
        order=[F.col(label), F.col("_u"), F.col(key)],
        bucket=F.struct(F.col(label), F.floor(F.col("_u") * 1024)),
        name="_rd",
    )
    in_batches = ranked.select(
        key,
        F.pmod(F.col("_rd"), F.col("_B")).cast("int").alias("batch"),
        F.floor(F.col("_rd") / F.col("_B")).cast("int").alias("position"),
    )
    if drop_last:
        return in_batches
    rest = aside.where(F.col("_ra") >= F.col("_B") * b).select(
        key,
        F.col("_B").cast("int").alias("batch"),
        (F.col("_ra") - F.col("_B") * b).cast("int").alias("position"),
    )
    return in_batches.unionByName(rest)


def epoch_batches(
    rows: DataFrame,
    batch_size: int = 4,
    mode: str = "sequential",
    drop_last: bool = True,
    seed: int = DEFAULT_SEED,
    epoch: int = 0,
    key: str = "image_id",
) -> DataFrame:
    """(key, position, batch): an epoch in key order ('sequential') or shuffled ('random')."""
    ids = rows.select(key).where(F.col(key).isNotNull()).distinct()
    if mode == "sequential":
        ranked = string_order_rank(ids, key, name="position", total="_n")
    elif mode == "random":
        ranked = uniform_rank(ids, uniform(seed, f"epoch:{epoch}", key), [key], name="position", total="_n")
    else:
        raise ValueError(f"unknown sampling mode {mode!r}")
    b = int(batch_size)
    out = ranked.withColumn("batch", F.floor(F.col("position") / b))
    if drop_last:
        out = out.where(F.col("position") < F.floor(F.col("_n") / b) * b)
    return out.select(key, F.col("position").cast("int"), F.col("batch").cast("int"))


def shard_assignment(spark: SparkSession, batches: DataFrame, shards: int = 4) -> DataFrame:
    """(shard, shard_pos, batch): batches 0..B-1 dealt in order to ``shards`` workers.

    The list is padded by wrapping to shards * ceil(B / shards) entries; entry j
    goes to shard j mod W at position floor(j / W).
    """
    n_batches = batches.agg(F.max("batch")).first()[0]
    n_batches = 0 if n_batches is None else int(n_batches) + 1
    if n_batches == 0:
        return spark.createDataFrame([], "shard int, shard_pos int, batch int")
    length = shards * math.ceil(n_batches / shards)
    j = F.col("id")
    return spark.range(length).select(
        F.pmod(j, F.lit(shards)).cast("int").alias("shard"),
        F.floor(j / shards).cast("int").alias("shard_pos"),
        F.pmod(j, F.lit(n_batches)).cast("int").alias("batch"),
    )


# Grid cells that one array lists at most.
CELL_RUN = 4096


def weighted_draws(
    spark: SparkSession,
    rows: DataFrame,
    weight: str,
    n_draws: int | None = None,
    seed: int = DEFAULT_SEED,
    key: str = "image_id",
) -> DataFrame:
    """(draw, key): ``n_draws`` independent draws with replacement, P(row) proportional to ``weight``.

    Rows are laid end to end on [0, W) in a hashed order, with exact decimal
    running sums so neighbouring intervals share their end points. Draw d lands
    at u_d * W. Draws and intervals meet in an equi-join on a grid of as many
    cells as there are rows (an interval is repeated once per cell it spans),
    followed by the interval test: a cell holds about two intervals however
    many rows there are, and each draw matches exactly one row.
    """
    dec = "decimal(38,18)"
    staged = rows.select(key, F.col(weight).cast(dec).alias("_w")).where(F.col("_w") > 0)
    totals = staged.agg(F.count(F.lit(1)).alias("n"), F.sum("_w").alias("w")).first()
    if totals["n"] == 0:
        return spark.createDataFrame([], f"draw bigint, {key} string")
    n = int(totals["n"]) if n_draws is None else int(n_draws)
    total, grid = float(totals["w"]), int(totals["n"])
    staged = staged.withColumn("_u", uniform(seed, "order", key)).withColumn(
        "_bucket", F.least(F.floor(F.col("_u") * 1024), F.lit(1023))
    )
    sums = staged.groupBy("_bucket").agg(F.sum("_w").alias("_bw"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("_off", F.coalesce(F.sum("_bw").over(before), F.lit(0).cast(dec))).drop("_bw")
    within = Window.partitionBy("_bucket").orderBy("_u", key).rowsBetween(Window.unboundedPreceding, 0)
    spans = (
        staged.join(offsets, "_bucket")
        .withColumn("_hi", F.col("_off") + F.sum("_w").over(within))
        .withColumn("_lo", F.col("_hi") - F.col("_w"))
    )
    lo = F.col("_lo").cast("double")
    hi = F.col("_hi").cast("double")

    def cell(v):
        return F.least(F.floor(v / F.lit(total) * grid), F.lit(grid - 1))

    # Cells are listed in two steps, so a row with much of the weight makes no huge array.
    first, last, run = F.col("_first"), F.col("_last"), F.col("_run") * CELL_RUN
    intervals = (
        spans.select(key, lo.alias("lo"), hi.alias("hi"), cell(lo).alias("_first"), cell(hi).alias("_last"))
        .withColumn("_run", F.explode(F.sequence(F.floor(first / CELL_RUN), F.floor(last / CELL_RUN))))
        .withColumn("_cell", F.explode(F.sequence(F.greatest(first, run), F.least(last, run + (CELL_RUN - 1)))))
        .drop("_first", "_last", "_run")
    )
    draws = spark.range(n).select(
        F.col("id").alias("draw"), (uniform(seed, "draw", F.col("id")) * F.lit(total)).alias("_r")
    ).withColumn("_cell", cell(F.col("_r")))
    # Intervals tile [0, W) exactly; the last one also takes a draw rounded up to W.
    matched = draws.join(intervals, "_cell").where(
        (F.col("_r") >= F.col("lo")) & ((F.col("_r") < F.col("hi")) | (F.col("hi") >= F.lit(total)))
    )
    return matched.select("draw", key)
