"""Heads trained under named criteria: their history follows from the weights, and no other weights do better."""

from __future__ import annotations

import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tilegrade.functions import losses as L
from tilegrade.functions.grading import DEFAULT_CUTS
from tilegrade.operators import criteria as CR
from tilegrade.operators.calibrate import kappa_of_grid
from tilegrade.plans import models
from tilegrade.plans.models import training_store

COLUMNS = {
    "mse": L.squared_error,
    "l1": L.absolute_error,
    "l1_smth": L.smooth_l1,
    "cauchy": L.cauchy,
    "mse_clip": L.clipped_squared_error,
    "xent": L.cross_entropy,
}


@pytest.fixture(scope="module")
def made_up():
    """400 made-up slides with four features that tell something of the grade, in two folds, the last one without validation."""
    draw = np.random.default_rng(5)
    grades = draw.integers(0, 6, 400)
    x = np.stack([grades + draw.normal(0, 1.5, 400), grades**2 / 5 + draw.normal(0, 2, 400), *draw.normal(0, 1, (2, 400))], 1)
    x[:8] *= 30  # slides that stand apart
    roles = [[str(draw.choice(["train", "val", "test"], p=[0.8, 0.1, 0.1])), "train"] for _ in grades]
    return x, grades, roles


@pytest.fixture(scope="module")
def slides(spark, made_up):
    rows = [(f"s{i}", x.tolist(), int(grade), role) for i, (x, grade, role) in enumerate(zip(*made_up, strict=True))]
    return spark.createDataFrame(rows, "image_id string, features array<double>, isup_grade int, roles array<string>").repartition(3).cache()


@pytest.fixture(scope="module")
def history(slides):
    return CR.train_heads(slides, 2)


def test_losses_equal_the_column_versions(spark):
    draw = np.random.default_rng(1)
    labels, logits = draw.integers(0, 6, 60), draw.normal(2, 3, (60, 6))
    frame = spark.createDataFrame([(row.tolist(), int(label)) for row, label in zip(logits, labels, strict=True)], "logits array<double>, label int")
    for name, criterion in CR.CRITERIA.items():
        wanted = [row[0] for row in frame.select(COLUMNS[name](F.col("logits") if name == "xent" else F.col("logits")[0], F.col("label"))).collect()]
        assert criterion.measure(logits[:, : criterion.outputs], labels.astype(float))[0] == pytest.approx(wanted)


def test_history_follows_from_weights(made_up, history):
    x, grades, roles = made_up
    x = np.append(x, np.ones((len(x), 1)), axis=1)
    assert {(h["criterion"], h["fold"]) for h in history} == {(name, fold) for name in CR.CRITERIA for fold in (0, 1)}
    for h in history:
        for role, prefix in (("train", ""), ("val", "val_")):
            rows = np.array([role_of[h["fold"]] == role for role_of in roles])
            if not rows.any():
                assert h["val_loss"] is None and h["val_kappa_score"] is None
                continue
            outputs = x[rows] @ np.array(h["weights"]).T
            loss = CR.CRITERIA[h["criterion"]].measure(outputs, grades[rows].astype(float))[0].mean()
            given = np.digitize(outputs[:, 0], DEFAULT_CUTS) if outputs.shape[1] == 1 else outputs.argmax(1)
            assert (h[f"{prefix}loss"], h[f"{prefix}kappa_score"]) == pytest.approx((loss, kappa_of_grid(grades[rows], given, np.ones(rows.sum()))))


def test_no_other_weights_do_better(made_up, history):
    x, grades, roles = made_up
    x, draw = np.append(x, np.ones((len(x), 1)), axis=1), np.random.default_rng(3)
    last = {(h["criterion"], h["fold"]): h for h in history}
    for name, criterion in CR.CRITERIA.items():
        losses = [h["loss"] for h in history if (h["criterion"], h["fold"]) == (name, 1)]
        assert losses == sorted(losses, reverse=True)

        def loss_of(weights):
            return criterion.measure(x @ weights.T, grades.astype(float))[0].mean()

        found, others = np.array(last[name, 1]["weights"]), [np.array(last[other, 1]["weights"]) for other in CR.CRITERIA]
        others = [w for w in others if w.shape == found.shape]
        others += [found + draw.normal(0, scale, found.shape) / np.abs(x).mean(axis=0) for scale in (0.003, 0.01, 0.03, 0.1, 0.3) for _ in range(100)]
        assert min(map(loss_of, others)) > losses[-1] - 2e-3


def test_a_criterion_from_outside(slides):
    quantile = CR.of_residual(lambda d, _: (np.where(d > 0, 0.2 * d, -0.8 * d), np.where(d > 0, 0.2, -0.8), 0.5 / np.maximum(np.abs(d), 1e-3)))
    steps = CR.train_heads(slides, 1, ["high"], {"high": quantile})
    assert steps[-1]["loss"] < steps[0]["loss"] and {h["criterion"] for h in steps} == {"high"}


def test_no_slides(slides):
    assert CR.train_heads(slides.limit(0), 2) == []


def test_job_writes_history_weights_and_predictions(spark, small_root):
    rows = models.train_criteria_job(spark, small_root, ["l1_smth", "xent"]).collect()
    assert {row.criterion for row in rows} == {"l1_smth", "xent"} and {len(row.weights[0]) for row in rows} == {33}
    base = training_store(spark, small_root, "train_criteria_job")
    assert spark.read.parquet(f"{base}/weights").count() == sum(row.saves for row in rows) > 0
    found = spark.read.parquet(f"{base}/predictions")
    assert found.where("prediction is null or split = 'train'").count() == 0
    assert len(glob.glob(os.path.join(base, "predictions", "criterion=*", "fold=*"))) == len({(row.criterion, row.fold) for row in rows})
