"""Mixing sources by temperature: weights from token shares, realised as permuted blocks of documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilegrade.llm.tables import stored, text_or_empty

MAX_REPEATS = 2.0
BLOCK_TOKENS = 1 << 18
#: Slices of each source's permutation, so that no source is ordered in one task.
SLICES = 1 << 14
SECTIONS = 64


def temperature_exponent(shares: DataFrame, max_repeats: float = MAX_REPEATS, target_entropy: float | None = None) -> float:
    """The exponent that source token shares are raised to, as small (as even a mix) as the limits allow.

    ``shares`` has ``tokens`` per source. At the exponent found, no source is seen more than
    ``max_repeats`` times as often as the least repeated one and, if ``target_entropy`` is given,
    the weights' entropy in nats is down to it. Both only relax as the exponent grows to 1 (the
    natural mix), so the interval is narrowed section by section, one small aggregation each time.
    """
    low, high = 0.0, 1.0
    for _ in range(3):
        grid = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
        tried = shares.select(F.log("tokens").alias("l"), F.explode(F.array(*map(F.lit, grid))).alias("a"))
        tried = tried.select("a", "l", F.exp(F.col("a") * F.col("l")).alias("w")).groupBy("a").agg(
            ((1 - F.first("a")) * (F.max("l") - F.min("l"))).alias("repeats"),
            (F.log(F.sum("w")) - F.first("a") * F.sum(F.col("w") * F.col("l")) / F.sum("w")).alias("entropy"),
        )
        fits = F.col("repeats") <= math.log(max_repeats) + 1e-12
        if target_entropy is not None:
            fits &= F.col("entropy") <= target_entropy
        found = tried.where(fits).agg(F.min("a")).first()[0]
        if found is None:
            return 1.0
        low, high = max(low, found - (high - low) / SECTIONS), found
    return high


def _source() -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _text_id() -> Column:
    """Tells documents apart that share a doc_id or have none."""
    return F.xxhash64(F.col("text").cast("string"))


def mix_sources(
    docs: DataFrame,
    max_repeats: float = MAX_REPEATS,
    target_entropy: float | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Order documents into blocks that each hold the sources at their target weights.

    A source's weight is its share of tokens (words, plus one for each document's end) raised to
    the exponent of ``temperature_exponent``. The budget is the smallest with which every document
    appears: the least repeated source is seen once, the others up to ``max_repeats`` times, the
    last time in part. Each source runs through its own random permutation again and again until its
    budget is used; the position in that run decides the block, so each block gets each source's
    share to within a document.

    Returns one row per appearance: ``doc_id``, ``text_id`` (a hash of the text), ``source``, ``tokens``, ``copy`` (from 0), ``block``
    and ``place`` in the block (both from 0). The same input gives the same result.

    A null source is a source of its own, null texts count as empty, rows that repeat both
    doc_id and text are taken once, and an empty table gives an empty result. Texts never leave the first scan:
    later steps handle ids and token counts, and a source with a third of the rows is cut into
    slices whose token sums give every document its place.
    """
    tokens = F.regexp_count(text_or_empty(), F.lit("[^ \\t-\\r]+")) + 1
    order = F.xxhash64(F.lit(seed), "doc_id", "text_id")
    rows = docs.select("doc_id", _text_id().alias("text_id"), "source", _source().alias("from"), tokens.cast("long").alias("tokens"))
    rows = stored(rows.dropDuplicates(["doc_id", "text_id"]).withColumn("order", order).withColumn("slice", F.pmod("order", F.lit(SLICES))))

    shares = stored(rows.groupBy("from").agg(F.sum("tokens").alias("tokens")))
    exponent = temperature_exponent(shares, max_repeats, target_entropy)
    largest = shares.agg(F.max("tokens")).first()[0] or 1
    budget = F.ceil(F.col("tokens") * F.pow(F.lit(float(largest)) / F.col("tokens"), F.lit(1.0 - exponent)) - 1e-6)
    budgets = shares.select("from", F.col("tokens").alias("once"), F.greatest(budget, "tokens").alias("budget"))
    blocks = max(1, round((budgets.agg(F.sum("budget")).first()[0] or 0) / block_tokens))

    before = Window.partitionBy("from").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("from", "slice").agg(F.sum("tokens").alias("held"))
    slices = slices.select("from", "slice", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("from", "slice").orderBy("order", "doc_id", "text_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("tokens").over(within), F.lit(0)))
    placed = placed.join(slices, ["from", "slice"]).join(budgets, "from")

    start = F.col("ahead") + F.col("inside")
    copies = F.ceil((F.col("budget") - start) / F.col("once"))
    seen = placed.withColumn("start", start).withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)))
    part = (F.col("copy") * F.col("once") + F.col("start")) / F.col("budget")
    seen = seen.withColumn("block", F.least(F.floor(part * blocks), F.lit(blocks - 1)).cast("long"))
    shuffled = Window.partitionBy("block").orderBy(F.xxhash64("order", "copy"), "doc_id", "text_id", "copy")
    return seen.select("doc_id", "text_id", "source", "tokens", "copy", "block", (F.row_number().over(shuffled) - 1).alias("place"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with each document as often as ``mix_sources`` uses it, columns as they were."""
    uses = mix_sources(docs, **settings).select(F.col("doc_id").alias("_used_id"), F.col("text_id").alias("_used_text"))
    once = docs.withColumn("_text_id", _text_id()).dropDuplicates(["doc_id", "_text_id"])
    same = once["doc_id"].eqNullSafe(uses["_used_id"]) & (once["_text_id"] == uses["_used_text"])
    return once.join(uses, same).drop("_text_id", "_used_id", "_used_text")
