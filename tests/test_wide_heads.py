"""Heads on vectors wider than one pass of normal equations can take."""

from __future__ import annotations

import numpy as np
from pyspark.ml.linalg import Vectors

from tilegrade.operators.heads import score_folds


def test_head_on_5000_features(spark):
    # Made up: every feature follows the grade loosely, as pooled tile features do.
    noise = np.random.default_rng(4).normal(scale=2.0, size=(40, 5000))
    rows = [
        (0, "train" if i < 30 else "val", str(i), i % 6, Vectors.dense(i % 6 + noise[i])) for i in range(40)
    ]
    frame = spark.createDataFrame(rows, ["fold", "split", "image_id", "isup_grade", "vec"])
    scored = score_folds(frame, [0]).collect()
    assert len(scored) == 10
    assert np.corrcoef([r.score for r in scored], [r.isup_grade for r in scored])[0, 1] > 0.95
