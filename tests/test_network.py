"""Networks that blend two encoders: reported values follow from the weights, and they beat any weighted sum."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tilegrade.functions.grading import DEFAULT_CUTS
from tilegrade.operators import network as NW
from tilegrade.operators.calibrate import kappa_of_grid
from tilegrade.plans import models


def smooth_l1(d: np.ndarray) -> float:
    return float(np.where(np.abs(d) < 1, d * d / 2, np.abs(d) - 0.5).mean())


def best_weighted_sum(x: np.ndarray, labels: np.ndarray) -> float:
    """The lowest loss of a plain weighted sum, by reweighted least squares."""
    weights = np.linalg.lstsq(x, labels, rcond=None)[0]
    for _ in range(200):
        near = 1 / np.sqrt(np.maximum(np.abs(x @ weights - labels), 1))
        weights = np.linalg.lstsq(x * near[:, None], labels * near, rcond=None)[0]
    return smooth_l1(x @ weights - labels)


def test_slopes_are_those_of_the_loss():
    draw = np.random.default_rng(4)
    x, labels = draw.normal(size=(30, 3)), draw.integers(0, 6, 30).astype(float)
    layers = draw.normal(size=(3, 4)), draw.normal(size=4)
    first, last, *_ = NW.slopes(x, labels, layers)
    for layer, slope in ((0, first), (1, last)):
        for place in np.ndindex(slope.shape):
            sums = []
            for shift in (1e-6, -1e-6):
                moved = [part.copy() for part in layers]
                moved[layer][place] += shift
                sums.append(30 * smooth_l1(np.maximum(x @ moved[0], 0) @ moved[1] - labels))
            assert slope[place] == pytest.approx((sums[0] - sums[1]) / 2e-6, abs=1e-4)


def test_learns_what_no_weighted_sum_can(spark):
    # Made up: the grade is the distance between two features. The last fold has no training rows.
    draw = np.random.default_rng(6)
    x = draw.uniform(0, 5, (1200, 3))
    grades = np.rint(np.abs(x[:, 0] - x[:, 1])).astype(int)
    roles = [["train" if i % 5 else "val", "test"] for i in range(1200)]
    slides = spark.createDataFrame(list(zip(map(str, range(1200)), x.tolist(), grades.tolist(), roles)), "image_id string, features array<double>, isup_grade int, roles array<string>")
    networks, history = NW.train_networks(slides.repartition(3), 2, hidden=32)
    losses = [step["train_loss"] for step in history if step["fold"] == 0]
    assert losses == sorted(losses, reverse=True) and len(losses) > 3
    last = [step for step in history if step["fold"] == 0][-1]
    assert last["val_loss"] < 0.1 < best_weighted_sum(x, grades) / 2 and last["val_kappa"] > 0.85
    assert not networks[1][1].any() and [step["train_loss"] for step in history if step["fold"] == 1] == [None]
    assert NW.train_networks(slides.limit(0), 2) == ({}, [])


def test_job_values_follow_from_the_weights(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    found = models.blend_network_job(spark, root).collect()
    t = models.Tables(spark, root)
    slides = models.slides_with_roles(t, models.cohort_of(t), [models.FT.PRIMARY_ENCODER, models.FT.SECONDARY_ENCODER]).collect()
    x, labels = np.array([s.features for s in slides]), np.array([s.isup_grade for s in slides])
    stored = spark.read.parquet(os.path.join(models.training_store(spark, root, "blend_network_job"), "predictions")).collect()
    scores = {(r.fold, r.image_id): r.prediction_raw for r in stored}
    assert sorted(r.fold for r in found) == [0, 1, 2, 3, 4]
    for r in found:
        own, roles = np.maximum(x @ np.array(r.w1), 0) @ np.array(r.w2), np.array([s.roles[r.fold] for s in slides])
        assert (len(r.w1), len(r.w1[0]), len(r.w2)) == (64, 256, 256)
        for role, loss, kappa in (("train", r.train_loss, None), ("val", r.val_loss, r.val_kappa), ("test", None, r.test_kappa)):
            rows = roles == role
            if loss is not None:
                assert loss == pytest.approx(smooth_l1(own[rows] - labels[rows]))
            if kappa is not None:
                pairs, counts = np.unique(np.stack([labels[rows], np.searchsorted(DEFAULT_CUTS, own[rows], "right")]), axis=1, return_counts=True)
                assert kappa == pytest.approx(float(kappa_of_grid(*pairs, counts)))
        train = roles == "train"
        assert train.sum() < 300 or r.train_loss <= 0.95 * best_weighted_sum(x[train], labels[train])
        assert r.val_kappa > 0.8
        for i in np.flatnonzero(~train):
            assert scores[r.fold, slides[i].image_id] == pytest.approx(own[i])
    assert len(scores) == sum(role != "train" for s in slides for role in s.roles)
