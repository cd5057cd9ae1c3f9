"""Cut fitting: improvement, consistency and local optimality against brute-force grid moves."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tilegrade.functions.grading import DEFAULT_CUTS, grade_with_cuts
from tilegrade.functions.kappa import quadratic_kappa
from tilegrade.operators import calibrate as CB


def kappa_python(truth, pred):
    seen = sorted(set(truth) | set(pred))
    a = [seen.index(t) for t in truth]
    b = [seen.index(p) for p in pred]
    n = len(a)
    den = n * sum(x * x for x in a) + n * sum(x * x for x in b) - 2 * sum(a) * sum(b)
    if den == 0:
        return None
    return 1 - n * sum((x - y) ** 2 for x, y in zip(a, b)) / den


def grade(score, cuts):
    for i, c in enumerate(cuts):
        if score < c:
            return i
    return len(cuts)


def made_up_scores(seed, n=120):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.randint(0, 5)
        rows.append(("m", seed, i, g, g * 0.8 + rnd.gauss(0.4, 0.7)))
    rows.append(("m", seed, n, 2, 2.5))  # a score exactly on a default cut
    rows.append(("m", seed, n + 1, 3, float("nan")))  # not a number: left out
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_fitted_cuts_are_a_local_optimum(spark, seed):
    rows = made_up_scores(seed)
    df = spark.createDataFrame(rows, "model string, fold int, id int, isup_grade int, score double")
    fitted = CB.fit_cuts(CB.cut_histogram(df, ["model", "fold"], "isup_grade", "score"), ["model", "fold"]).collect()
    assert len(fitted) == 1
    r = fitted[0]
    valid = [(t, s) for _, _, _, t, s in rows if s == s]
    truth = [t for t, _ in valid]
    assert r.kappa_default == pytest.approx(kappa_python(truth, [grade(s, DEFAULT_CUTS) for _, s in valid]), abs=1e-12)
    best = kappa_python(truth, [grade(s, r.cuts) for _, s in valid])
    assert r.kappa_fitted == pytest.approx(best, abs=1e-12)
    assert r.kappa_fitted >= r.kappa_default
    assert all(a < b for a, b in zip(r.cuts, r.cuts[1:]))
    lo_all = int(np.floor(min(s for _, s in valid) * 100)) - 3
    hi_all = int(np.ceil(max(s for _, s in valid) * 100)) + 3
    for j in range(len(r.cuts)):
        lo = round(r.cuts[j - 1] * 100) if j > 0 else lo_all
        hi = round(r.cuts[j + 1] * 100) if j + 1 < len(r.cuts) else hi_all
        for k in range(lo + 1, hi):
            trial = list(r.cuts)
            trial[j] = k / 100
            k_trial = kappa_python(truth, [grade(s, trial) for _, s in valid])
            assert k_trial is None or k_trial <= best + 1e-9


def test_grid_bin_matches_cut_comparison(spark):
    scores = [0.29, 0.3, -0.01, -0.015, 2.5, 1e-12, 4.4999999999, 0.57]
    df = spark.createDataFrame([(s,) for s in scores], "score double")
    for r in df.select("score", CB.grid_bin(F.col("score")).alias("b")).collect():
        assert r.b / 100 <= r.score < (r.b + 1) / 100


def test_spark_kappa_agrees_with_fitted_value(spark):
    rows = made_up_scores(5)
    df = spark.createDataFrame(rows, "model string, fold int, id int, isup_grade int, score double")
    fitted = CB.fit_cuts(CB.cut_histogram(df, ["model"], "isup_grade", "score"), ["model"]).collect()[0]
    graded = df.withColumn("prediction", grade_with_cuts(F.col("score"), fitted.cuts))
    k = quadratic_kappa(graded, ["model"]).collect()[0]
    assert k.kappa == pytest.approx(fitted.kappa_fitted, abs=1e-12)
