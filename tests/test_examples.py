"""Exact values on small hand-made inputs for the metric, grading, pooling and history functions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tilegrade.functions import losses as L
from tilegrade.functions.grading import DEFAULT_CUTS, grade_with_cuts, rounded_prediction
from tilegrade.functions.kappa import quadratic_kappa
from tilegrade.operators import checkpoints as CK
from tilegrade.operators import features as FT
from tilegrade.operators import history as H
from tilegrade.operators import splits as S


def kappa_of(spark, truth, pred):
    df = spark.createDataFrame([(1, t, p) for t, p in zip(truth, pred)], "g int, isup_grade int, prediction int")
    return quadratic_kappa(df, ["g"]).collect()[0].kappa


def test_kappa_uses_positions_among_the_labels_seen(spark):
    assert kappa_of(spark, [0, 1, 2, 3, 4, 5], [0, 2, 2, 3, 5, 4]) == pytest.approx(10 / 11)
    assert kappa_of(spark, [0, 1, 5, 5], [0, 5, 5, 1]) == pytest.approx(7 / 11)
    assert kappa_of(spark, [2, 2], [2, 2]) is None


def test_grading_with_cuts_and_rounding(spark):
    scores = [-0.2, 0.5, 1.49, 2.5, 4.5, 7.0, None, float("nan")]
    df = spark.createDataFrame([(s,) for s in scores], "score double")
    got = [r.g for r in df.select(grade_with_cuts(F.col("score"), DEFAULT_CUTS).alias("g")).collect()]
    assert got == [0, 1, 1, 3, 5, 5, None, None]
    unsorted = [r.g for r in df.select(grade_with_cuts(F.col("score"), F.array(*[F.lit(c) for c in [2.5, 0.5]])).alias("g")).collect()]
    assert unsorted[:3] == [0, 0, 0]
    rounded = spark.createDataFrame([(0.5,), (2.5,), (7.0,), (-0.2,)], "score double").select(
        rounded_prediction(F.col("score"), F.lit(None).cast("array<double>")).alias("g")
    )
    assert [r.g for r in rounded.collect()] == [0, 2, 7, 0]


def test_losses_on_single_rows(spark):
    rows = spark.createDataFrame([(2.5, 2), (4.0, 2)], "score double, label int")
    vals = rows.select(
        L.smooth_l1(F.col("score"), F.col("label")).alias("s"), L.cauchy(F.col("score"), F.col("label")).alias("c")
    ).collect()
    assert vals[0].s == pytest.approx(0.125) and vals[1].s == pytest.approx(1.5)
    assert vals[1].c == pytest.approx(1.098612, abs=1e-6)


def test_ignored_labels_have_no_loss(spark):
    rows = spark.createDataFrame([(1.0, 3.0), (1.0, -1.0)], "score double, label double")
    score, label = F.col("score"), F.col("label")
    losses = [L.cauchy(score, label, ignored=-1), L.clipped_squared_error(score, label, ignored=-1)]
    kept, left_out = rows.select(*losses).collect()
    assert list(kept) == pytest.approx([math.log(3), 4.0])
    assert list(left_out) == [None, None]


def test_clipped_squared_error(spark):
    rows = spark.createDataFrame([(-1.0, 0), (4.5, 4), (5.5, 5)], "score double, label int")
    got = [r.v for r in rows.select(L.clipped_squared_error(F.col("score"), F.col("label")).alias("v")).collect()]
    assert got == pytest.approx([0.0, 0.0, 0.25])


def test_cross_entropy_with_and_without_smoothing(spark):
    rows = spark.createDataFrame([([2.0, 0.0, 0.0], 0)], "logits array<double>, label int")
    r = rows.select(
        L.cross_entropy(F.col("logits"), F.col("label")).alias("x"),
        L.smoothed_cross_entropy(F.col("logits"), F.col("label"), 0.1).alias("xs"),
    ).collect()[0]
    assert r.x == pytest.approx(0.239545, abs=1e-6)
    assert r.xs == pytest.approx(0.439545, abs=1e-6)
    bce = spark.createDataFrame([([0.0], 0)], "logits array<double>, label int").select(
        L.bce_with_logits_sum(F.col("logits"), F.col("label")).alias("b")
    )
    assert bce.collect()[0].b == pytest.approx(0.693147, abs=1e-6)


def tiles_frame(spark, values_by_slide):
    rows = []
    for slide, values in values_by_slide.items():
        for rank, v in enumerate(values):
            rows.append(("enc", slide, rank, [float(v)]))
    return spark.createDataFrame(rows, "encoder string, image_id string, tile_rank int, features array<float>")


def test_pooling_examples(spark):
    tiles = tiles_frame(spark, {"a": [1, 2, 3, 4]})
    pooled = FT.concat_pool(tiles, 1).collect()[0]
    assert pooled.pooled == pytest.approx([4.0, 2.5]) and pooled.n_tiles == 4
    gem = FT.gem_pool(tiles, 1, p=3.0, eps=1e-6).collect()[0]
    assert gem.gem[0] == pytest.approx(2.924018, abs=1e-6)


def test_extremes_keep_top_and_bottom(spark):
    scored = spark.createDataFrame(
        [("enc", "a", i, float(i + 1)) for i in range(5)] + [("enc", "b", 0, 1.0)],
        "encoder string, image_id string, tile_rank int, score double",
    )
    got = {r.image_id: r.extremes for r in FT.extremes(scored, r=2).collect()}
    assert got["a"] == [5.0, 4.0, 2.0, 1.0]
    assert got["b"] is None


def test_improvement_flags_example(spark):
    rows = [("r", 0, s, 1.0, 0.5, vl, vk, 10, 0.1, None) for s, vl, vk in
            [(1, 0.9, 0.5), (2, 0.8, 0.5), (3, 0.8, 0.7), (4, 0.85, 0.7)]]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(H.HISTORY_COLUMNS, [
        "string", "int", "int", "double", "double", "double", "double", "int", "double", "timestamp"])))
    saves = {r.step: r.saves for r in H.improvement_flags(df).collect()}
    assert saves == {1: True, 2: True, 3: True, 4: False}


def test_retention_of_short_and_long_folds(spark):
    paths = ["models/e/r/train_history.log"]
    paths += [f"models/e/r/fold_0/ckpt_{s:04d}_0.500000_0.600000.pt" for s in range(1, 8)]
    paths += [f"models/e/r/fold_1/ckpt_{s:04d}_0.500000_0.600000.pt" for s in range(1, 5)]
    paths += ["models/e/r/fold_1/coef_0009.npy"]
    listing = spark.createDataFrame([(p,) for p in paths], "path string")
    plan = {r.path: r.action for r in CK.retention_plan(listing).collect()}
    for s in range(1, 8):
        assert plan[f"models/e/r/fold_0/ckpt_{s:04d}_0.500000_0.600000.pt"] == ("keep" if s >= 3 else "drop")
    for s in range(1, 5):
        assert plan[f"models/e/r/fold_1/ckpt_{s:04d}_0.500000_0.600000.pt"] == "drop"
    assert plan["models/e/r/fold_1/coef_0009.npy"] == "drop"


def test_strata_join_per_column_maxima(spark):
    cohort = spark.createDataFrame(
        [("s1", 7, 1, "lakeside", 0), ("s2", 7, 4, "northfield", 0)],
        "image_id string, patient_id bigint, isup_grade int, data_provider string, marker int",
    )
    assert S.group_strata(cohort, ["isup_grade", "data_provider"]).collect()[0].stratum == "4_northfield"
