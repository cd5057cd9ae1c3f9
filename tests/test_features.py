"""Feature heads against NumPy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tilegrade.operators.features import dense_head


def test_dense_head_with_batch_norm_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(6, 5))
    w = rng.normal(size=(5, 4))
    u = rng.normal(size=4)
    mean, var = rng.normal(size=4), rng.uniform(0.5, 2.0, size=4)
    gamma, beta = rng.normal(size=4), rng.normal(size=4)
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "i int, v array<double>")
    plain = dense_head(F.col("v"), w.tolist(), u.tolist())
    normed = dense_head(F.col("v"), w.tolist(), u.tolist(), (mean, var, gamma, beta), eps=1e-5)
    got = {r.i: (r.a, r.b) for r in df.select("i", plain.alias("a"), normed.alias("b")).collect()}
    h = np.maximum(x @ w, 0)
    want_plain = h @ u
    want_bn = ((h - mean) / np.sqrt(var + 1e-5) * gamma + beta) @ u
    for i in range(6):
        assert abs(got[i][0] - want_plain[i]) < 1e-9
        assert abs(got[i][1] - want_bn[i]) < 1e-9
