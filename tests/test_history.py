"""History windows give the same answer whatever the step bucket size."""

from __future__ import annotations

from tilegrade.operators import history as H
from tilegrade.sources.tables import read_table


def test_bucketed_windows_do_not_depend_on_bucket_size(spark, small_root):
    merged = H.merge_history(read_table(spark, small_root, "train_history"))
    for fn in (H.running_epoch_metrics, H.improvement_flags):
        wide = sorted(fn(merged, bucket=1024).collect())
        for bucket in (1, 3, 7):
            narrow = sorted(fn(merged, bucket=bucket).collect())
            assert len(narrow) == len(wide)
            for a, b in zip(narrow, wide):
                for x, y in zip(a, b):
                    if isinstance(x, float) and isinstance(y, float):
                        assert abs(x - y) <= 1e-9 * max(1.0, abs(y))
                    else:
                        assert x == y


def test_moving_average_restarts(spark):
    rows = [
        ("r", 0, 1, 1.0), ("r", 0, 2, 2.0), ("r", 0, 3, None), ("r", 0, 4, 4.0),
        ("r", 0, 5, 0.0), ("r", 0, 6, 3.0), ("r", 0, 7, 5.0),
    ]
    df = spark.createDataFrame(rows, "run string, fold int, step int, val_loss double")
    got = {r.step: r.ma_val_loss for r in H.moving_average(df).collect()}
    assert got[1] == 1.0
    assert abs(got[2] - (0.1 * 2.0 + 0.9 * 1.0)) < 1e-12
    assert got[3] is None
    assert got[4] == 4.0
    assert abs(got[5] - 0.9 * 4.0) < 1e-12
    assert abs(got[6] - (0.1 * 3.0 + 0.9 * 3.6)) < 1e-12
