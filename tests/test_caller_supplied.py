"""Jobs that run a model, an objective or column names of the caller's choice, on hand-made rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tilegrade.operators import calibrate as CB
from tilegrade.operators.samples import fold_statistics
from tilegrade.operators.scoring import block_encoder
from tilegrade.plans import models, samples, tiling


def test_block_encoder_on_ones_and_alone():
    encode = block_encoder()
    batch = np.random.default_rng(5).normal(size=(3, 64, 64, 3))
    assert 2 * encode(np.ones((1, 64, 64, 3))).sum() == pytest.approx(6)
    assert (encode(batch)[1] == encode(batch[1:2])[0]).all()


def test_any_model_scores_mosaics(spark, tiny_root):
    def make_model():
        return lambda batch: batch.sum(axis=(1, 2))

    scored = samples.score_mosaics_job(spark, tiny_root, make_model, head=lambda sums: sums[1]).collect()
    sums = {r.image_id: r.zsum for r in samples.build_mosaics(spark, tiny_root).collect()}
    assert {r.image_id for r in scored} == set(sums)
    for r in scored:
        assert r.embedding == pytest.approx(sums[r.image_id])
        assert r.prediction_raw == r.embedding[1]


def test_any_encoder_embeds_the_tiles_of_the_tiling_job(spark, tiny_root):
    def make_encoder():
        return lambda batch: batch.mean(axis=(1, 2))

    found = tiling.embed_tiles_job(spark, tiny_root, make_encoder, "means").collect()
    tiles = tiling.tile_slides_job(spark, tiny_root).select("image_id", "tile_rank", "mean")
    staged = tiling.with_slide_stats(spark, tiles, spark.read.parquet(f"{tiny_root}/slides.parquet")).collect()
    expected = {(r.image_id, r.tile_rank): (np.array(r.mean) - r.norm_mean) / r.norm_std for r in staged}
    assert len(found) == len(expected)
    for r in found:
        assert r.encoder == "means"
        assert r.features == pytest.approx(expected[r.image_id, r.tile_rank], abs=1e-5)


def test_cuts_for_accuracy(spark):
    # Made up: with the default cuts only the first two of five scores are graded right.
    rows = [("m", 0, 0, 0.2), ("m", 0, 1, 1.0), ("m", 0, 2, 2.7), ("m", 0, 3, 3.8), ("m", 0, 4, float("inf"))]
    df = spark.createDataFrame(rows, "model string, fold int, isup_grade int, score double")
    hist = CB.cut_histogram(df, ["model", "fold"], "isup_grade", "score")
    r = CB.fit_cuts(hist, ["model", "fold"], objective=CB.accuracy_of_grid, name="score").first()
    assert (r.score_default, r.score_fitted) == (0.4, 1.0)
    assert r.cuts == sorted(set(r.cuts)) and len(r.cuts) == 5


def test_kappa_as_objective_gives_the_fitted_cuts(spark, small_root):
    given = models.fit_cuts_for_objective(spark, small_root, CB.kappa_of_grid).collect()
    own = models.fit_ordinal_cuts(spark, small_root).collect()
    assert sorted((r.model, r.fold, r.cuts) for r in given) == sorted((r.model, r.fold, r.cuts) for r in own)


def test_statistics_of_any_columns_stay_apart(spark):
    moments = spark.createDataFrame(
        [("a", 1, 1, [0.1], [1.0]), ("b", 1, None, [0.3], [4.0]), ("c", 2, 1, [0.8], [9.0])],
        "image_id string, grade int, marker int, mean array<double>, var array<double>",
    )
    roles = spark.createDataFrame([(0, x, "train") for x in "abc"] + [(1, "a", "train"), (1, "b", "val")],
                                  "fold int, image_id string, split string")
    found = {(r.fold, r.stratum_col, r.stratum): (r.mean[0], r.std[0])
             for r in fold_statistics(moments, roles, 1, ["grade", "marker"]).collect()}
    assert set(found) == {
        (0, None, None), (0, "grade", "1"), (0, "grade", "2"), (0, "marker", "1"), (0, "marker", None),
        (1, None, None), (1, "grade", "1"), (1, "marker", "1"),
    }
    assert found[0, "grade", "1"] == pytest.approx((0.2, math.sqrt(2.5)))
    assert found[0, "marker", "1"] == pytest.approx((0.45, math.sqrt(5)))
    assert found[0, "marker", None] == pytest.approx((0.3, 2.0))
    only_global = fold_statistics(moments.select("image_id", "mean", "var"), roles, 1, [])
    assert only_global.where(F.col("stratum_col").isNotNull()).count() == 0 and only_global.count() == 2
