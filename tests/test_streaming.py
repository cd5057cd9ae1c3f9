"""Streaming jobs equal their batch counterparts whatever the batching, and survive a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tilegrade.functions.kappa import quadratic_kappa
from tilegrade.operators import history as H
from tilegrade.operators import predictions as PR
from tilegrade.sources.tables import read_table
from tilegrade.streaming.incremental import history_best_step, validation_kappa


def split_into_files(df, folder, parts, seed):
    """Write the rows, shuffled, as ``parts`` separate files in ``folder`` (one write per file)."""
    shuffled = df.withColumn("_k", F.pmod(F.xxhash64(*df.columns, F.lit(seed)), F.lit(parts)))
    for k in range(parts):
        shuffled.where(F.col("_k") == k).drop("_k").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part{k}")
        )
    return [os.path.join(folder, f"part{k}") for k in range(parts)]


def feed(parts, source):
    """Move written part files into the watched folder, as new files arriving."""
    os.makedirs(source, exist_ok=True)
    for p in parts:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(source, f"{os.path.basename(p)}-{name}"))


def test_history_stream_matches_batch_across_a_restart(spark, small_root, scratch_dir):
    history = read_table(spark, small_root, "train_history")
    # repeat some rows so re-delivered log lines are part of the stream
    noisy = history.unionByName(history.where(F.col("step") % 3 == 0))
    parts = split_into_files(noisy, os.path.join(scratch_dir, "parts"), 4, seed=7)
    source = os.path.join(scratch_dir, "source")
    folder = os.path.join(scratch_dir, "job")
    feed(parts[:2], source)
    history_best_step(spark, source, folder)
    feed(parts[2:], source)
    got = history_best_step(spark, source, folder)
    want = H.best_step(H.merge_history(history)).select("run", "fold", "best_step", "best_kappa")
    assert sorted(got.collect()) == sorted(want.collect())
    again = history_best_step(spark, source, folder)
    assert sorted(again.collect()) == sorted(want.collect())


def test_validation_kappa_stream_counts_repeats_once(spark, small_root, scratch_dir):
    preds = read_table(spark, small_root, "predictions")
    slides = read_table(spark, small_root, "slides")
    noisy = preds.unionByName(preds.where(F.col("bag") == 0))
    parts = split_into_files(noisy, os.path.join(scratch_dir, "parts"), 3, seed=11)
    source = os.path.join(scratch_dir, "source")
    feed(parts, source)
    got = validation_kappa(spark, source, slides, os.path.join(scratch_dir, "job"))
    want = quadratic_kappa(PR.validation_rows(preds.where(F.col("split") == "val"), slides), ["model"])
    g = {r.model: (r.n, r.kappa) for r in got.collect()}
    w = {r.model: (r.n, r.kappa) for r in want.collect()}
    assert g.keys() == w.keys()
    for m in w:
        assert g[m][0] == w[m][0]
        assert (g[m][1] is None and w[m][1] is None) or abs(g[m][1] - w[m][1]) < 1e-12


def test_replayed_and_half_written_batches(spark, scratch_dir):
    from tilegrade.streaming.incremental import append_batch, stored_rows

    store = os.path.join(scratch_dir, "store")
    schema = "k int"
    append_batch(spark, spark.createDataFrame([(1,), (2,)], schema), store, "000000001")
    append_batch(spark, spark.createDataFrame([(9,)], schema), store, "000000001")
    # a stop in the middle of batch 2: its folder exists but never committed
    os.makedirs(os.path.join(store, "batch=000000002"))
    with open(os.path.join(store, "batch=000000002", "part-0.parquet"), "wb") as fh:
        fh.write(b"not a finished file")  # made up for the test: a torn write
    assert sorted(r.k for r in stored_rows(spark, store, spark.createDataFrame([], schema).schema).collect()) == [1, 2]
    append_batch(spark, spark.createDataFrame([(3,)], schema), store, "000000002")
    assert sorted(r.k for r in stored_rows(spark, store, spark.createDataFrame([], schema).schema).collect()) == [1, 2, 3]
