"""Plan-level properties: answers do not depend on input partitioning, tabular queries stay in the JVM."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from tilegrade.plans import cohort, evaluation, features, history, models, sampling, splits, tiling
from tilegrade.sources.tables import SCHEMAS, read_table, table_path

DETERMINISTIC = {
    "build_cohort": cohort.build_cohort,
    "exact_subsample": cohort.exact_subsample,
    "patient_folds": splits.patient_folds,
    "batch_stratified": sampling.batch_stratified,
    "epoch_batches": sampling.epoch_batches,
    "weighted_draws": sampling.weighted_draws,
    "select_tiles": tiling.select_tiles,
    "concat_pool_slides": features.concat_pool_slides,
    "chowder_extremes": features.chowder_extremes,
    "quadratic_kappa": evaluation.quadratic_kappa,
    "fit_ordinal_cuts": models.fit_ordinal_cuts,
    "checkpoint_retention_plan": history.checkpoint_retention_plan,
    "improvement_flags": history.improvement_flags,
}


def rounded(rows):
    def norm(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v

    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def scattered_root(spark, data_dir, tmp_path_factory):
    """The sf0.01 tables rewritten with every table scattered over seven files in hashed order."""
    src = os.path.join(data_dir, "sf0.01")
    dst = str(tmp_path_factory.mktemp("scattered"))
    for name in SCHEMAS:
        df = read_table(spark, src, name)
        df.repartition(7, F.xxhash64(*[F.col(c) for c in df.columns if c not in ("image", "mask")])).write.parquet(
            table_path(spark, dst, name)
        )
    return src, dst


@pytest.mark.parametrize("name", sorted(DETERMINISTIC))
def test_same_answer_whatever_the_input_partitioning(spark, scattered_root, name):
    src, dst = scattered_root
    fn = DETERMINISTIC[name]
    assert rounded(fn(spark, src).collect()) == rounded(fn(spark, dst).collect())


TABULAR = [
    cohort.build_cohort, splits.patient_folds, sampling.batch_stratified, sampling.weighted_draws,
    features.concat_pool_slides, features.chowder_extremes, evaluation.split_report, evaluation.quadratic_kappa,
    evaluation.confusion_matrix, history.running_epoch_metrics, history.improvement_flags,
    history.checkpoint_retention_plan, history.best_and_latest_step,
]
PYTHON_NODES = r"ArrowEvalPython|BatchEvalPython|MapInArrow|MapInPandas|FlatMapGroupsInPandas|PythonUDF"


@pytest.mark.parametrize("fn", TABULAR, ids=lambda f: f.__name__)
def test_tabular_queries_run_no_python(spark, small_root, fn):
    plan = fn(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(PYTHON_NODES, plan)


@pytest.mark.parametrize("fn", [tiling.select_tiles, tiling.orient_pad_grid, tiling.tile_channel_stats,
                                tiling.invert_scale_tiles, tiling.mask_tiles], ids=lambda f: f.__name__)
def test_tiling_reads_images_without_a_shuffle(spark, small_root, fn):
    plan = fn(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize("fn", [features.concat_pool_slides, features.gem_pool_slides, features.branch_alignment,
                                features.load_tile_requests, features.tile_feature_quality], ids=lambda f: f.__name__)
def test_tile_feature_queries_have_no_sort_step(spark, small_root, fn):
    plan = fn(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
    assert "Sort [" not in plan


def image_side_shuffles(plan: str) -> list[str]:
    """Shuffle exchanges under the Arrow kernel that are not inside a broadcast branch."""
    lines = plan.splitlines()
    start = next(i for i, line in enumerate(lines) if "MapInArrow" in line)
    def depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :+-*"))

    kernel_depth = depth(lines[start])
    found, broadcast_depths = [], []
    for line in lines[start + 1 :]:
        d = depth(line)
        if d <= kernel_depth:
            break
        broadcast_depths = [b for b in broadcast_depths if b < d]
        if "BroadcastExchange" in line:
            broadcast_depths.append(d)
        elif "Exchange" in line and not broadcast_depths:
            found.append(line.strip())
    return found


@pytest.mark.parametrize("fn", [tiling.normalise_tiles, tiling.select_tiles, tiling.unlabelled_slide_tiles],
                         ids=lambda f: f.__name__)
def test_images_are_never_shuffled(spark, small_root, fn):
    plan = fn(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert image_side_shuffles(plan) == []


def test_mosaic_images_are_never_shuffled(spark, small_root):
    from tilegrade.plans import samples

    plan = samples.build_mosaics(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert image_side_shuffles(plan) == []


def test_shuffle_detector_sees_a_shuffled_image_side(spark, small_root):
    from tilegrade.operators import tiling as TL
    from tilegrade.sources.tables import Tables

    images = Tables(spark, small_root).slide_images.where("level = 1").repartition(4, "image_id")
    plan = TL.cut_tiles(images, pixels=False)._jdf.queryExecution().executedPlan().toString()
    assert image_side_shuffles(plan)
