"""Results follow their inputs: vectors of any width, new log lines, changed labels, extreme scores."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tilegrade.operators import calibrate as CB
from tilegrade.plans import evaluation, features, history, models
from tilegrade.session import inputs_tag, qualified, store_dir
from tilegrade.sources.tables import read_table, table_path


def write_features(spark, folder, rows):
    data = spark.createDataFrame(rows, "encoder string, image_id string, tile_rank int, features array<float>")
    data.write.mode("overwrite").parquet(os.path.join(folder, "tile_features.parquet"))


def test_each_encoder_is_pooled_at_its_own_width(spark, scratch_dir):
    narrow, wide = "enc_r34_224", "enc_r50_300"
    write_features(spark, scratch_dir, [(narrow, "s", 0, [1.0, 2.0]), (wide, "s", 0, [1.0, 2.0, 3.0, 4.0]), (wide, "s", 1, [3.0, 2.0, 1.0, 0.0])])
    pooled = {r.encoder: r.pooled for r in features.concat_pool_slides(spark, scratch_dir).collect()}
    assert pooled == {narrow: [1, 2, 1, 2], wide: [3, 2, 3, 4, 2, 2, 2, 2]}
    gem = {r.encoder: r.gem for r in features.gem_pool_slides(spark, scratch_dir).collect()}
    assert gem[narrow] == pytest.approx([1, 2]) and len(gem[wide]) == 4
    best = {r.encoder: r.extremes for r in features.chowder_extremes(spark, scratch_dir, r=1).collect()}
    assert best == {narrow: [1.5, 1.5], wide: [2.5, 1.5]}
    assert features.branch_alignment(spark, scratch_dir).first().features == pooled[narrow] + pooled[wide]
    assert all(r.score is not None for r in features.dense_head_scores(spark, scratch_dir).collect())


def test_vectors_of_two_lengths_under_one_encoder_are_an_error(spark, scratch_dir):
    write_features(spark, scratch_dir, [("enc_r34_224", "s", 0, [1.0]), ("enc_r34_224", "s", 1, [1.0, 2.0])])
    with pytest.raises(ValueError, match="different lengths"):
        features.concat_pool_slides(spark, scratch_dir)


def test_new_log_lines_are_merged(spark, tiny_root, scratch_dir):
    logged = spark.read.parquet(os.path.join(tiny_root, "train_history.parquet"))
    path = os.path.join(scratch_dir, "train_history.parquet")
    logged.where("step <= 3").write.parquet(path)
    assert history.ingest_training_history(spark, scratch_dir).agg(F.max("step")).first()[0] == 3
    logged.where("step > 3").write.mode("append").parquet(path)
    expected = logged.select("run", "fold", "step").distinct().count()
    assert history.ingest_training_history(spark, scratch_dir).count() == expected
    assert history.ingest_training_history(spark, scratch_dir).count() == expected


def test_changed_labels_start_a_new_training_store(spark, tiny_root, scratch_dir):
    for name in models.TRAINING_INPUTS:
        source, target = (os.path.join(root, f"{name}.parquet") for root in (tiny_root, scratch_dir))
        (shutil.copytree if os.path.isdir(source) else shutil.copy)(source, target)
    before = models.training_store(spark, scratch_dir, "train_score_job")
    assert models.training_store(spark, scratch_dir, "train_score_job") == before
    labels = spark.read.parquet(os.path.join(tiny_root, "slides.parquet")).limit(5)
    target = os.path.join(scratch_dir, "patients.parquet", "more") if os.path.isdir(os.path.join(scratch_dir, "patients.parquet")) else os.path.join(scratch_dir, "slides.csv")
    labels.write.csv(target)
    assert models.training_store(spark, scratch_dir, "train_score_job") != before
    assert inputs_tag(spark, scratch_dir, ["slides"]) == inputs_tag(spark, scratch_dir, ["slides"])


def test_stores_of_remote_tables_do_not_depend_on_the_working_directory(spark, monkeypatch, scratch_dir):
    here = qualified(spark, "file:///data/tables")
    monkeypatch.chdir(scratch_dir)
    assert qualified(spark, "file:///data/tables") == here == "file:/data/tables"


def test_cuts_are_fitted_on_extreme_scores_too(spark):
    rows = [(0, g, float(g)) for g in range(6)] + [(0, 5, float("inf")), (0, 0, -1e300), (0, 0, 1e16)]
    scores = spark.createDataFrame(rows, "fold int, truth int, score double")
    hist = CB.cut_histogram(scores, ["fold"], "truth", "score")
    assert hist.agg(F.sum("n")).first()[0] == len(rows)
    labels = [g for _, g, _ in rows]
    grades = [0, 1, 2, 3, 4, 5, 5, 0, 5]
    apart = sum((a - b) ** 2 for a, b in zip(labels, grades, strict=True))
    chance = sum((a - b) ** 2 for a in labels for b in grades) / len(rows)
    assert CB.fit_cuts(hist, ["fold"]).first().kappa_default == pytest.approx(1 - apart / chance)


def test_repeated_predictions_without_label_count_once(spark, tiny_root, scratch_dir):
    rows = read_table(spark, tiny_root, "predictions")
    rows.union(rows).write.parquet(table_path(spark, scratch_dir, "predictions"))
    read_table(spark, tiny_root, "slides").limit(0).write.parquet(table_path(spark, scratch_dir, "slides"))
    evaluation.rescore_saved_predictions_job(spark, scratch_dir)
    unmatched = spark.read.parquet(f"{store_dir(spark, scratch_dir, 'rescore')}/unmatched")
    assert unmatched.agg(F.sum("unmatched_rows")).first()[0] == rows.distinct().count()
