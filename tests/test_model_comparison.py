"""Blending, intervals, suspect slides and ignored labels on hand-made predictions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import types as T

from tests.test_calibrate import grade, kappa_python
from tilegrade.functions.grading import DEFAULT_CUTS
from tilegrade.operators import resampling
from tilegrade.plans import evaluation
from tilegrade.sources.tables import SCHEMAS


def write(spark, root, **tables):
    for name in ("slides", "patients", "excluded_slides", "slide_images", "predictions"):
        fields = SCHEMAS[name].fields
        rows = [tuple(row.get(f.name) for f in fields) for row in tables.get(name, [])]
        spark.createDataFrame(rows, T.StructType(fields)).write.parquet(f"{root}/{name}.parquet")


def label(image_id, isup_grade):
    score = {0: "0+0", 1: "3+3", 2: "3+4", 3: "4+3", 4: "4+4", 5: "5+5"}[isup_grade]
    return {"image_id": image_id, "data_provider": "lakeside", "isup_grade": isup_grade, "gleason_score": score}


def output(model, image_id, score, split="val", fold=0, logits=None):
    return {"model": model, "fold": fold, "split": split, "bag": 0, "image_id": image_id,
            "prediction_raw": score, "logits": logits}


def test_weight_mixes():
    mixes = evaluation.weight_mixes(3)
    assert len(mixes) == len({tuple(m) for m in mixes}) == 66
    assert all(sum(m) == pytest.approx(1) and min(m) >= 0 for m in mixes)


def test_best_mix_against_every_mix(spark, scratch_dir):
    rnd = random.Random(3)
    truth = {f"{s}{i}": rnd.randint(0, 5) for s in ("val", "test") for i in range(40)}
    scores = {m: {i: g + rnd.gauss(0, 1.2) for i, g in truth.items()} for m in ("a", "b")}
    rows = [output(m, i, s, split=i.rstrip("0123456789")) for m, found in scores.items() for i, s in found.items()]
    rows.append(output("a", "unlabelled", 1.0))
    write(spark, scratch_dir, slides=[label(i, g) for i, g in truth.items() if i != "val7"], predictions=rows * 2)
    found = {r.model: r for r in evaluation.blend_scores_job(spark, scratch_dir).collect()}

    def kappa(weight, split):
        ids = [i for i in truth if i.startswith(split) and i != "val7"]
        mixed = [weight * scores["a"][i] + (1 - weight) * scores["b"][i] for i in ids]
        return kappa_python([truth[i] for i in ids], [grade(s, DEFAULT_CUTS) for s in mixed])

    assert found["a"].weight + found["b"].weight == pytest.approx(1)
    assert found["a"].mix_val_kappa == pytest.approx(max(kappa(k / 10, "val") for k in range(11)))
    assert found["a"].mix_test_kappa == pytest.approx(kappa(found["a"].weight, "test"))
    assert found["a"].val_kappa == pytest.approx(kappa(1, "val"))
    assert found["b"].val_kappa == pytest.approx(kappa(0, "val"))


def test_intervals_follow_a_plain_bootstrap_of_patients(spark):
    rnd = random.Random(8)
    rows = []
    for i in range(600):  # 200 patients with three slides each
        g = rnd.randint(0, 5)
        for model, spread in (("a", 0.8), ("b", 1.4)):
            rows.append((model, i % 5, str(i), str(i // 3), g, min(5, max(0, round(g + rnd.gauss(0, spread))))))
    df = spark.createDataFrame(
        rows, "model string, fold int, image_id string, unit string, isup_grade int, prediction int"
    ).repartition(7)
    found = {(r.model, r.other): r for r in resampling.intervals(resampling.kappa_redraws(resampling.graded_pairs(df))).collect()}
    assert set(found) == {("a", None), ("b", None), ("a", "b")}
    graded = {m: np.array([(r[4], r[5]) for r in rows if r[0] == m]).reshape(200, 3, 2) for m in "ab"}
    draws = np.random.default_rng(1).integers(0, 200, (1500, 200))
    kappas = {m: np.array([kappa_python(*graded[m][d].reshape(-1, 2).T.tolist()) for d in draws]) for m in "ab"}
    for key, values in {("a", None): kappas["a"], ("b", None): kappas["b"], ("a", "b"): kappas["a"] - kappas["b"]}.items():
        r, (low, high) = found[key], np.quantile(values, [0.025, 0.975])
        assert r.n == 600
        assert r.low < r.estimate < r.high
        assert max(abs(r.low - low), abs(r.high - high)) < (high - low) / 8
    whole = {m: kappa_python(*graded[m].reshape(-1, 2).T.tolist()) for m in "ab"}
    assert found["a", "b"].estimate == pytest.approx(whole["a"] - whole["b"])


def test_suspect_slides(spark, scratch_dir):
    def image(image_id, value, level=1):
        pixels = {"height": 2, "width": 2, "channels": 3, "dtype": "uint8", "data": bytearray([255] * 11 + [value])}
        return {"image_id": image_id, "level": level, "source_path": image_id, "image": pixels}

    slides = [label("white", 0), label("fine", 2), label("fine", 2), label("regraded", 1), label("regraded", 4),
              label("off", 1), label("one model", 0), label("excluded", 1)]
    rows = [output(m, i, s) for m in "ab" for i, s in (("off", 2.6), ("fine", 2.0), ("excluded", 5.0))]
    write(spark, scratch_dir, slides=slides, predictions=[*rows, output("a", "one model", 4.0)],
          excluded_slides=[{"image_id": "excluded"}] * 2,
          slide_images=[image("white", 255), image("white", 255), image("fine", 254), image("off", 255, level=2)])
    found = {r.image_id: (r.reasons, r.n_models, r.mean_gap)
             for r in evaluation.suspect_slides_job(spark, scratch_dir).collect()}
    assert found == {"white": (["blank"], 0, None), "regraded": (["label"], 0, None), "off": (["disagreement"], 2, 2.0)}


def test_ignored_label(spark, scratch_dir, small_root):
    write(spark, scratch_dir, slides=[label("x", 5), label("y", 4), label("z", 5)],
          predictions=[output("m", "x", 1.0), output("m", "y", 3.0), output("m", "z", 5.0, fold=1)])
    found = {r.fold: r for r in evaluation.losses_with_ignored_label(spark, scratch_dir).collect()}
    assert (found[0].n, found[0].clipped_mean, found[0].cauchy_sum) == (1, 1.0, pytest.approx(np.log(1.5)))
    assert tuple(found[1])[2:] == (0, 0.0, 0.0, 0.0, 0.0)
    every = {(r.model, r.fold): r for r in evaluation.losses_with_ignored_label(spark, small_root, None).collect()}
    for r in evaluation.cauchy_loss(spark, small_root).collect():
        assert every[r.model, r.fold].cauchy_mean == pytest.approx(r.mean_loss)
