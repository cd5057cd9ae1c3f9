"""Tile feature pooling, slide-level summaries and tile slot layouts.

Feature vectors are fixed-width float arrays. Pooling is an ordinary grouped
aggregation with one ``max``/``avg`` per dimension, so Spark combines partial
results before the shuffle: a slide holding a tenth of all tile rows becomes
one partial row per map task instead of one hot reducer. Per-tile rankings use
row-number filters that Spark turns into a partial top-k before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilegrade.functions.hashing import uniform, uniform_rank

PRIMARY_ENCODER = "enc_r34_224"
SECONDARY_ENCODER = "enc_r50_300"
SLIDE_KEY = ["encoder", "image_id"]


def encoder_widths(tile_features: DataFrame) -> dict[str, int]:
    """Length of each encoder's feature vectors; an encoder with vectors of two lengths is an error."""
    sizes = tile_features.where(F.col("features").isNotNull()).select("encoder", F.size("features").alias("d"))
    rows = sizes.groupBy("encoder").agg(F.min("d").alias("low"), F.max("d").alias("high")).collect()
    mixed = sorted(r["encoder"] for r in rows if r["low"] != r["high"])
    if mixed:
        raise ValueError(f"feature vectors of different lengths under encoder {', '.join(mixed)}")
    return {r["encoder"]: int(r["high"]) for r in rows}


def resolved_tiles(tile_features: DataFrame) -> DataFrame:
    """One row per (encoder, image_id, tile_rank) with its features.

    Rows with null features are skipped; a key stored with two different
    feature arrays is dropped. One aggregation on the full key, so no slide
    concentrates in one task; the few copies of a key are gathered with
    ``collect_set`` in an object hash aggregate, so the plan has no sort step
    (past its in-memory limit Spark spills it sort-based, as any large
    aggregation).
    """
    rows = tile_features.where(F.col("features").isNotNull())
    per_key = rows.groupBy("encoder", "image_id", "tile_rank").agg(F.collect_set("features").alias("_v"))
    return per_key.where(F.size("_v") == 1).select(
        "encoder", "image_id", "tile_rank", F.get(F.col("_v"), 0).alias("features")
    )


def _dims(width: int) -> range:
    return range(width)


def concat_pool(tiles: DataFrame, width: int) -> DataFrame:
    """(encoder, image_id, n_tiles, pooled): per-dimension maxima followed by per-dimension means.

    ``width`` is the longest vector's length; each slide's result has its own vectors' length.
    """
    x = [F.get(F.col("features"), i).cast("double") for i in _dims(width)]
    agg = tiles.groupBy(*SLIDE_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("n_tiles"),
        F.max(F.size("features")).alias("_d"),
        *[F.max(v).alias(f"_mx{i}") for i, v in enumerate(x)],
        *[F.avg(v).alias(f"_mn{i}") for i, v in enumerate(x)],
    )
    sides = [F.slice(F.array(*[F.col(f"{side}{i}") for i in _dims(width)]), F.lit(1), F.col("_d")) for side in ("_mx", "_mn")]
    pooled = F.concat(*sides) if width else F.array().cast("array<double>")
    return agg.select(*SLIDE_KEY, "n_tiles", pooled.alias("pooled"))


def gem_pool(tiles: DataFrame, width: int, p: float = 3.0, eps: float = 1e-6) -> DataFrame:
    """(encoder, image_id, gem): (mean of max(x, eps)^p)^(1/p) per dimension of the slide's own vectors."""
    x = [F.get(F.col("features"), i).cast("double") for i in _dims(width)]
    floor = [F.when(F.size("features") > i, F.greatest(v, F.lit(eps))) for i, v in enumerate(x)]
    agg = tiles.groupBy(*SLIDE_KEY).agg(
        F.max(F.size("features")).alias("_d"),
        *[F.avg(F.pow(v, F.lit(p))).alias(f"_g{i}") for i, v in enumerate(floor)],
    )
    gem = F.array(*[F.pow(F.col(f"_g{i}"), F.lit(1.0 / p)) for i in _dims(width)])
    return agg.select(*SLIDE_KEY, F.slice(gem, F.lit(1), F.col("_d")).alias("gem"))


def dot(vec: Column, weights: Sequence[float]) -> Column:
    """Dot product of an array column with constant weights, inside code generation."""
    w = F.array(*[F.lit(float(v)) for v in weights])
    return F.aggregate(F.zip_with(vec, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def by_encoder(value: Mapping[str, Column]) -> Column:
    """The column given for a row's encoder; null for any other encoder."""
    return F.coalesce(*[F.when(F.col("encoder") == name, v) for name, v in value.items()], F.lit(None).cast("double"))


def linear_tile_scores(tiles: DataFrame, weights: Mapping[str, Sequence[float]], bias: float = 0.0) -> DataFrame:
    """Each tile's score w . x + b, with the weights of its encoder."""
    feats = F.transform(F.col("features"), lambda v: v.cast("double"))
    return tiles.withColumn("score", by_encoder({e: dot(feats, w) + F.lit(float(bias)) for e, w in weights.items()}))


def extremes(scored: DataFrame, r: int = 4) -> DataFrame:
    """(encoder, image_id, extremes): the R highest then the R lowest scores, both descending.

    Each tile is stacked as a candidate for the top side and for the bottom
    side, and one row-number filter per (slide, side) keeps R of each; Spark
    evaluates that filter as a partial top-k before the shuffle, so only 2R
    rows per slide and task move, however many tiles a slide has, and the
    features are read once. Slides with fewer than R tiles get null; the
    sides overlap below 2R tiles.
    """
    side = F.col("_side")
    score = F.col("score")
    stacked = scored.select(*SLIDE_KEY, "score", "tile_rank", F.explode(F.array(F.lit(0), F.lit(1))).alias("_side"))
    # Top side: score descending (NaN first), then rank ascending.
    # Bottom side: score ascending (NaN last), then rank descending.
    keyed = stacked.select(
        *SLIDE_KEY,
        "score",
        "_side",
        F.when(side == 0, F.when(F.isnan(score), 0).otherwise(1))
        .otherwise(F.when(F.isnan(score), 1).otherwise(0))
        .alias("_nan"),
        F.when(side == 0, score).otherwise(-score).alias("_k"),
        F.when(side == 0, F.col("tile_rank")).otherwise(-F.col("tile_rank")).alias("_t"),
    )
    order = Window.partitionBy(*SLIDE_KEY, "_side").orderBy(
        F.col("_nan").asc(), F.col("_k").desc(), F.col("_t").asc()
    )
    kept = keyed.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= r)
    both = kept.groupBy(*SLIDE_KEY).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_side"), F.col("_r"), F.col("score")))).alias("_s"),
        F.count(F.when(F.col("_side") == 0, 1)).alias("_n_top"),
    )
    # Top side in rank order (descending scores), then bottom side reversed so it also descends.
    top_scores = F.transform(F.filter("_s", lambda x: x["_side"] == 0), lambda x: x["score"])
    bottom_scores = F.reverse(F.transform(F.filter("_s", lambda x: x["_side"] == 1), lambda x: x["score"]))
    out = F.when(F.col("_n_top") >= r, F.concat(top_scores, bottom_scores))
    return both.select(*SLIDE_KEY, out.alias("extremes"))


def dense_head(
    vec: Column,
    hidden: Sequence[Sequence[float]],
    out: Sequence[float],
    batch_norm: tuple[Sequence[float], Sequence[float], Sequence[float], Sequence[float]] | None = None,
    eps: float = 1e-5,
) -> Column:
    """Bias-free two-layer head: sum_j bn(relu(v . W[:, j])) * u_j, with W given as rows W[i][j].

    ``batch_norm`` = (running mean, running variance, gamma, beta) per hidden
    unit applies the scoring-time batch norm after the ReLU:
    (h - mean) / sqrt(var + eps) * gamma + beta. Dropout is the identity when scoring.
    """
    n_hidden = len(out)
    h = [F.greatest(dot(vec, [row[j] for row in hidden]), F.lit(0.0)) for j in range(n_hidden)]
    if batch_norm is not None:
        mean, var, gamma, beta = batch_norm
        scale = [float(gamma[j]) / float(var[j] + eps) ** 0.5 for j in range(n_hidden)]
        h = [(h[j] - F.lit(float(mean[j]))) * F.lit(scale[j]) + F.lit(float(beta[j])) for j in range(n_hidden)]
    total = F.lit(0.0)
    for j in range(n_hidden):
        total = total + h[j] * F.lit(float(out[j]))
    return total


def _branch(encoder: str) -> Column:
    """The pooled vector of ``encoder`` in a slide's gathered (encoder, pooled) list, or null."""
    return F.get(F.filter("_b", lambda x: x["encoder"] == F.lit(encoder)), 0)["pooled"]


def align_branches(pooled: DataFrame, encoders: Sequence[str]) -> DataFrame:
    """(image_id, features): slides present in every branch, vectors concatenated in branch order.

    One grouping by slide gathers every branch's vector (at most one per
    encoder, so the gathered list is bounded), so the pooled table is computed
    once whatever the number of branches.
    """
    enc = list(encoders)
    gathered = (
        pooled.where(F.col("encoder").isin(enc))
        .groupBy("image_id")
        .agg(F.collect_list(F.struct("encoder", "pooled")).alias("_b"))
        .select("image_id", *[_branch(e).alias(f"_b{i}") for i, e in enumerate(enc)])
    )
    present = None
    for i in range(len(enc)):
        c = F.col(f"_b{i}").isNotNull()
        present = c if present is None else present & c
    return gathered.where(present).select(
        "image_id", F.concat(*[F.col(f"_b{i}") for i in range(len(enc))]).alias("features")
    )


def slot_layout(
    slides: DataFrame,
    num_tiles: int = 16,
    replace: bool = True,
    bags: int = 1,
    sample_random: bool = False,
    seed: int = 42069,
) -> DataFrame:
    """(image_id, bag, slot, tile_rank) for a square grid of g x g slots, g = floor(sqrt(num_tiles)).

    ``slides`` carries ``image_id`` and ``M`` (tiles available, ranks 0..M-1).
    By rank, slot i takes rank i; with ``replace`` short slides repeat ranks
    cyclically (i mod M), otherwise the extra slots are blank (null). With
    ``sample_random`` the ranks follow a repeatable permutation per (slide, bag);
    with ``replace``, a slide of fewer tiles than slots draws each slot's tile anew.
    """
    g = int(num_tiles**0.5)
    while (g + 1) * (g + 1) <= num_tiles:
        g += 1
    slots = g * g
    base = slides.where(F.col("M") >= 1).select(
        "image_id",
        "M",
        F.explode(F.sequence(F.lit(0), F.lit(bags - 1))).alias("bag"),
    )
    grid = base.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    pos = F.pmod(F.col("slot"), F.col("M")) if replace else F.when(F.col("slot") < F.col("M"), F.col("slot"))
    grid = grid.withColumn("_pos", pos)
    if not sample_random:
        return grid.select("image_id", F.col("bag").cast("int"), F.col("slot").cast("int"), F.col("_pos").cast("int").alias("tile_rank"))
    perm = base.withColumn("_rank", F.explode(F.sequence(F.lit(0), F.col("M") - 1)))
    perm = uniform_rank(
        perm, uniform(seed, "slots", F.col("bag"), "image_id", F.col("_rank")), ["_rank"], by=["image_id", "bag"], name="_pos"
    ).select("image_id", "bag", "_pos", "_rank")
    rank = F.col("_rank")
    if replace:
        redrawn = F.floor(uniform(seed, "redraw", F.col("bag"), "image_id", F.col("slot")) * F.col("M"))
        rank = F.when(F.col("M") < slots, redrawn).otherwise(rank)
    return grid.join(perm, ["image_id", "bag", "_pos"], "left").select(
        "image_id", F.col("bag").cast("int"), F.col("slot").cast("int"), rank.cast("int").alias("tile_rank")
    )


def tile_requests(requests: DataFrame, tile_features: DataFrame, encoder: str = PRIMARY_ENCODER) -> DataFrame:
    """Requested (image_id, tile_rank) rows with stored features; repeated requests are kept.

    A key stored more than once with equal features counts once; differing
    copies (a null copy included) give null features, as do unmatched requests.
    """
    store = (
        tile_features.where(F.col("encoder") == encoder)
        .groupBy("image_id", "tile_rank")
        .agg(F.collect_set(F.struct("features")).alias("_v"))
        .select("image_id", "tile_rank", F.when(F.size("_v") == 1, F.get(F.col("_v"), 0)["features"]).alias("features"))
    )
    return requests.join(store, ["image_id", "tile_rank"], "left")
