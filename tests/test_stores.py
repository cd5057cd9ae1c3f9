"""Stores: saved splits are reused, partitions are replaced one at a time, finished work is skipped."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from tilegrade.plans import evaluation, samples, tiling
from tilegrade.session import store_dir
from tilegrade.sources.tables import SCHEMAS, Tables, read_table, table_path


def snapshot(folder):
    out = {}
    for base, _, files in os.walk(folder):
        for f in files:
            p = os.path.join(base, f)
            out[os.path.relpath(p, folder)] = os.stat(p).st_mtime_ns
    return out


def copy_tables(spark, src, dst, image_files=3):
    """Copy the sample tables to ``dst``, with slide images split into several files."""
    for name in SCHEMAS:
        df = read_table(spark, src, name)
        if name == "slide_images":
            df = df.repartition(image_files, "image_id")
        else:
            df = df.coalesce(1)
        df.write.mode("overwrite").parquet(table_path(spark, dst, name))


def test_saved_split_is_reused(spark, tiny_root):
    first = sorted(samples.fold_store(spark, tiny_root).collect())
    again = sorted(samples.fold_store(spark, tiny_root).collect())
    assert first == again
    other = sorted(samples.fold_store(spark, tiny_root, session="another").collect())
    assert [r[1:] for r in other] == [r[1:] for r in first]
    assert {r.session for r in other} == {"another"}


def test_result_sink_replaces_only_written_partitions(spark, tiny_root, scratch_dir):
    store = os.path.join(scratch_dir, "results")
    rows = evaluation.prediction_table(spark, tiny_root)
    evaluation.write_results(rows, store)
    before = sorted(evaluation.read_results(spark, store).collect())
    assert len(before) == rows.count()
    one = rows.where((F.col("model") == "reg_r34_224") & (F.col("fold") == 0) & (F.col("split") == "val"))
    evaluation.write_results(one.withColumn("prediction", F.lit(9)), store)
    after = evaluation.read_results(spark, store).collect()
    assert len(after) == len(before)
    for r in after:
        if (r.model, r.fold, r.split) == ("reg_r34_224", 0, "val"):
            assert r.prediction == 9
    untouched = sorted(r for r in after if (r.model, r.fold, r.split) != ("reg_r34_224", 0, "val"))
    assert untouched == sorted(r for r in before if (r.model, r.fold, r.split) != ("reg_r34_224", 0, "val"))


def test_existing_tile_version_is_left_untouched(spark, tiny_root, scratch_dir):
    store = os.path.join(scratch_dir, "tiles")
    tiles = tiling.kept_tiles(Tables(spark, tiny_root), pixels=False)
    assert tiling.write_tile_version(spark, tiles, store, "train_tiles_16_0_1_0")
    marks = snapshot(store)
    assert not tiling.write_tile_version(spark, tiles.limit(1), store, "train_tiles_16_0_1_0")
    assert snapshot(store) == marks
    assert tiling.write_tile_version(spark, tiles, store, "train_tiles_8_0_1_0")
    stored = tiling.read_tile_store(spark, store)
    assert {r.tile_version for r in stored.select("tile_version").distinct().collect()} == {
        "train_tiles_16_0_1_0",
        "train_tiles_8_0_1_0",
    }


def test_tiling_job_resumes_only_missing_chunks(spark, tiny_root, scratch_dir):
    root = os.path.join(scratch_dir, "tables")
    copy_tables(spark, tiny_root, root)
    first = sorted(tiling.tile_slides_job(spark, root, chunks=3).collect())
    base = store_dir(spark, root, "tile_slides_job")
    tiles_dir = os.path.join(base, "tiles", "tile_version=train_tiles_16_0_1_0")
    chunks = sorted(d for d in os.listdir(tiles_dir) if d.startswith("chunk="))
    assert len(chunks) == 3
    # simulate a stop before the last chunk committed: its marker never got written
    os.remove(os.path.join(tiles_dir, chunks[-1], "_SUCCESS"))
    kept = {c: snapshot(os.path.join(tiles_dir, c)) for c in chunks[:-1]}
    second = sorted(tiling.tile_slides_job(spark, root, chunks=3).collect())
    assert second == first
    for c, marks in kept.items():
        assert snapshot(os.path.join(tiles_dir, c)) == marks
    assert os.path.exists(os.path.join(tiles_dir, chunks[-1], "_SUCCESS"))
    counts = spark.read.parquet(os.path.join(base, "counts", "tile_version=train_tiles_16_0_1_0"))
    per_slide = {r.image_id: r.num_tiles for r in counts.collect()}
    assert sum(per_slide.values()) == len(first)


def test_tiling_job_follows_changed_inputs_and_settings(spark, tiny_root, scratch_dir):
    root, fresh = os.path.join(scratch_dir, "tables"), iter(range(9))
    copy_tables(spark, tiny_root, root)
    images = table_path(spark, root, "slide_images")
    rows = read_table(spark, tiny_root, "slide_images")
    some = sorted(r.image_id for r in rows.select("image_id").distinct().collect())[::2]
    rows.where(F.col("image_id").isin(some)).repartition(2).write.mode("overwrite").parquet(images)

    def same_as_fresh(**settings):
        copy = os.path.join(scratch_dir, f"copy{next(fresh)}")
        shutil.copytree(root, copy)
        got = sorted(tiling.tile_slides_job(spark, root, **settings).collect())
        assert got == sorted(tiling.tile_slides_job(spark, copy, **settings).collect())
        return got

    before = same_as_fresh(chunks=3)
    rows.where(~F.col("image_id").isin(some)).write.mode("append").parquet(images)
    added = same_as_fresh(chunks=3)
    assert {r.image_id for r in before} < {r.image_id for r in added}
    assert same_as_fresh(chunks=1) == added
    assert len(same_as_fresh(chunks=1, threshold=0.5)) != len(added)
    gone = added[0].image_id
    spark.createDataFrame([(gone,)], "image_id string").write.mode("append").parquet(table_path(spark, root, "excluded_slides"))
    assert {r.image_id for r in same_as_fresh()} == {r.image_id for r in added} - {gone}
    rows.write.partitionBy("level").mode("overwrite").parquet(images)
    assert {r.image_id for r in same_as_fresh()} == {r.image_id for r in added} - {gone}


def test_training_job_resumes_at_the_first_unfinished_fold(spark, small_root, scratch_dir):
    from tilegrade.plans import models

    root = os.path.join(scratch_dir, "tables")
    copy_tables(spark, small_root, root)
    first = sorted(models.train_score_job(spark, root).collect())
    base = models.training_store(spark, root, "train_score_job")
    folds = [os.path.join(base, "predictions", "model=reg_r34_224", f"fold={f}") for f in range(5)]
    done = {f: snapshot(p) for f, p in enumerate(folds)}
    # simulate a stop before fold 4 finished: its last output never committed
    os.remove(os.path.join(base, "history", "model=reg_r34_224", "fold=4", "_SUCCESS"))
    second = sorted(models.train_score_job(spark, root).collect())
    assert second == first
    for f in range(4):
        assert snapshot(folds[f]) == done[f]
    assert snapshot(folds[4]) != done[4]
    assert {r.fold for r in first} == set(range(5))
    assert all(0 <= r.prediction <= 5 for r in first)


def test_tiling_job_equals_its_parts(spark, small_root):
    from tilegrade.operators import tiling as TL

    t = Tables(spark, small_root)
    job = {(r.image_id, r.tile_rank): r for r in tiling.tile_slides_job(spark, small_root).collect()}
    excluded = {r.image_id for r in t.excluded_slides.collect()}
    marked = {r.image_id for r in t.marked_slides.collect()}
    images = tiling.slides_at_level(t)
    clean = TL.remove_pen_marks(images.where(images.image_id.isin(list(marked) or [""])), **tiling.SMALL_SLIDE_PEN)
    parts = images.where(~images.image_id.isin(list(marked) or [""])).select("image_id", "image", "mask").unionByName(
        clean.select("image_id", "image", "mask")
    )
    tiles = TL.with_checksum(TL.with_channel_stats(TL.cut_tiles(parts, masks=True)), col="tile", name="image_checksum")
    tiles = TL.with_mask_summary(tiles)
    want = {(r.image_id, r.tile_rank): r for r in tiles.collect() if r.image_id not in excluded}
    assert job.keys() == want.keys()
    assert any(k[0] in marked for k in job)
    for key, r in job.items():
        w = want[key]
        assert (r.grid_idx, r.image_checksum, r.mask_checksum) == (w.grid_idx, w.image_checksum, w.mask_checksum)
        assert abs(r.tissue - w.tissue) < 1e-12
        assert all(abs(a - b) < 1e-12 for a, b in zip(r.mean + r.std, w.mean + w.std))


def test_fold_job_reuses_its_split_and_matches_the_stats(spark, small_root):
    from tilegrade.plans import samples
    from tilegrade.plans.cohort import cohort_of

    first = sorted(samples.cohort_folds_stats_job(spark, small_root).collect(), key=repr)
    again = sorted(samples.cohort_folds_stats_job(spark, small_root).collect(), key=repr)
    assert first == again
    base = store_dir(spark, small_root, "cohort_folds_stats_job")
    folds = spark.read.parquet(os.path.join(base, "folds", "session=cv_folds_marker"))
    t = Tables(spark, small_root)
    want = sorted(samples.stats_for(t, cohort_of(t), folds).collect(), key=lambda r: repr(r[:3]))
    got = sorted(first, key=lambda r: repr(r[:3]))
    assert len(want) == len(got)
    for a, b in zip(want, got):
        assert tuple(a[:3]) == tuple(b[:3])
        assert all(abs(x - y) < 1e-12 for x, y in zip(a.mean + a.std, b.mean + b.std))
    assert {r.fold for r in first} == set(range(10))
    labelled = spark.read.parquet(os.path.join(base, "cohort", "session=cv_folds_marker"))
    per_patient = labelled.where("patient_id is not null").select("patient_id", "fold", "is_test").distinct()
    assert per_patient.count() == per_patient.select("patient_id").distinct().count()
