"""Laws of the learned outputs: heads, train-and-score and blend jobs, and fitted cuts."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tilegrade.functions.grading import DEFAULT_CUTS, grade_with_cuts
from tilegrade.functions.kappa import quadratic_kappa
from tilegrade.operators import predictions as PR
from tilegrade.operators import splits as S
from tilegrade.plans import models
from tilegrade.plans.cohort import cohort_of
from tilegrade.sources.tables import Tables


@pytest.fixture(scope="module")
def mid_root(data_dir):
    return os.path.join(data_dir, "sf0.1")


def pooled_kappa(rows, pred="prediction"):
    out = quadratic_kappa(rows.withColumn("_g", F.lit(1)), ["_g"], pred=pred).collect()
    return out[0].kappa


def test_fold_heads(spark, mid_root):
    t = Tables(spark, mid_root)
    cohort = cohort_of(t)
    assert cohort.count() >= 300
    truth = cohort.select("image_id", "isup_grade")
    roles = S.split_by_fold(S.fold_column(cohort, S.stand_in_folds(cohort)))
    single = models.fold_head_fit(spark, mid_root).cache()
    blend = models.blend_head_fit(spark, mid_root).cache()
    for scores in (single, blend):
        train = scores.join(roles.where(F.col("split") == "train"), ["fold", "image_id"], "left_semi")
        assert train.count() == 0
        assert scores.where(F.col("score").isNull() | F.isnan("score")).count() == 0
        val = scores.where(F.col("split") == "val").join(truth, "image_id").withColumn(
            "prediction", grade_with_cuts(F.col("score"), DEFAULT_CUTS)
        )
        assert pooled_kappa(val) >= 0.5
    single_keys = {(r.fold, r.image_id) for r in single.collect()}
    blend_keys = {(r.fold, r.image_id) for r in blend.collect()}
    assert blend_keys <= single_keys


def test_train_and_blend_jobs(spark, mid_root):
    single = models.train_score_job(spark, mid_root).cache()
    blend = models.blend_job(spark, mid_root).cache()
    cohort = {r.image_id: r for r in cohort_of(Tables(spark, mid_root)).collect()}
    for job in (single, blend):
        rows = job.collect()
        assert all(0 <= r.prediction <= 5 for r in rows)
        assert all(r.isup_grade == cohort[r.image_id].isup_grade for r in rows)
        assert all(r.data_provider == cohort[r.image_id].data_provider for r in rows)
        val_folds = defaultdict(set)
        test_folds = defaultdict(set)
        for r in rows:
            (val_folds if r.split == "val" else test_folds)[r.image_id].add(r.fold)
        assert all(len(f) == 1 for f in val_folds.values())
        assert all(f == set(range(5)) for f in test_folds.values())
    k_single = pooled_kappa(single.where(F.col("split") == "val"))
    k_blend = pooled_kappa(blend.where(F.col("split") == "val"))
    assert k_single >= 0.6
    assert k_blend >= k_single - 0.05


def test_fitted_cuts_on_saved_predictions(spark, small_root):
    t = Tables(spark, small_root)
    rows = PR.validation_rows(t.predictions, t.slides).where(~F.col("is_classifier") & F.col("prediction").isNotNull())
    data = defaultdict(list)
    for r in rows.collect():
        data[(r.model, r.fold)].append((r.isup_grade, r.score))
    fitted = models.fit_ordinal_cuts(spark, small_root).collect()
    assert {(r.model, r.fold) for r in fitted} == set(data)

    def kappa(pairs, cuts):
        truth = [t for t, _ in pairs]
        pred = [sum(1 for c in cuts if s >= c) for _, s in pairs]
        seen = sorted(set(truth) | set(pred))
        a = [seen.index(v) for v in truth]
        b = [seen.index(v) for v in pred]
        n = len(a)
        den = n * sum(x * x for x in a) + n * sum(x * x for x in b) - 2 * sum(a) * sum(b)
        return None if den == 0 else 1 - n * sum((x - y) ** 2 for x, y in zip(a, b)) / den

    def rank(k):
        """Undefined kappa (a zero denominator) counts as the lowest value."""
        return float("-inf") if k is None else k

    for r in fitted:
        pairs = data[(r.model, r.fold)]
        assert rank(r.kappa_fitted) >= rank(r.kappa_default) - 1e-12
        recomputed = kappa(pairs, r.cuts)
        assert (recomputed is None and r.kappa_fitted is None) or abs(recomputed - r.kappa_fitted) < 1e-9
        assert all(a < b for a, b in zip(r.cuts, r.cuts[1:]))
        for j in range(5):
            lo = round(r.cuts[j - 1] * 100) if j > 0 else round(min(s for _, s in pairs) * 100) - 2
            hi = round(r.cuts[j + 1] * 100) if j < 4 else round(max(s for _, s in pairs) * 100) + 2
            for k in range(lo + 1, hi):
                trial = list(r.cuts)
                trial[j] = k / 100
                assert rank(kappa(pairs, trial)) <= rank(r.kappa_fitted) + 1e-9


def test_unlabelled_slides_are_graded_by_every_fold(spark, small_root):
    t = Tables(spark, small_root)
    labelled = {r.image_id for r in t.slides.select("image_id").collect()}
    with_features = {
        r.image_id
        for r in t.tile_features.where((F.col("encoder") == "enc_r34_224") & F.col("features").isNotNull())
        .select("image_id").distinct().collect()
    }
    rows = models.score_unlabelled_job(spark, small_root).collect()
    assert {r.image_id for r in rows} == with_features - labelled
    assert all(r.n_folds == 5 and 0 <= r.prediction <= 5 for r in rows)
    assert all(r.prediction_raw == r.prediction_raw for r in rows)
