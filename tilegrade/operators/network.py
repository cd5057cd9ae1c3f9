"""A small network that grades slides from pooled features, trained for all folds at once.

The network has one hidden layer and no intercepts: ``hidden = max(0, x w1)``, ``score = hidden w2``. One
pass over the slides adds up, for every fold, all that a step needs: the slopes of both layers' weights
and the curvature of the last one's. The driver then moves the last layer to the bottom of that bowl and
the hidden layer down its slope. What it receives depends on the size of the network alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilegrade.functions.grading import grade_with_cuts
from tilegrade.functions.sizing import ship_package
from tilegrade.operators.criteria import CRITERIA, GRADES, HOLDOUT, TRAIN, VALIDATION, grade_kappa, grades_of
from tilegrade.operators.tiling import with_kernel_columns

Layers = tuple[np.ndarray, np.ndarray]
LOSS = CRITERIA["l1_smth"].measure
ROLES = (TRAIN, VALIDATION, HOLDOUT)


def outputs(x: np.ndarray, layers: Layers) -> np.ndarray:
    """The network's score of each row."""
    return np.maximum(x @ layers[0], 0) @ layers[1]


def slopes(x: np.ndarray, labels: np.ndarray, layers: Layers) -> list[np.ndarray]:
    """Sums over the rows: slope of the loss in both layers' weights, curvature in the last layer's, squares of the features."""
    hidden = np.maximum(x @ layers[0], 0)
    _, slope, curvature = LOSS((hidden @ layers[1])[:, None], labels)
    back = slope * layers[1] * (hidden > 0)
    return [x.T @ back, hidden.T @ slope[:, 0], hidden.T @ (hidden * curvature[:, 0]), (x * x).sum(axis=0)]


def _sums(slides: DataFrame, networks: dict[int, Layers]) -> dict[int, dict]:
    """Per fold: ``loss``, ``rows`` and ``cells`` (counts of label and grade) by role, and the ``slopes`` over train rows."""
    ship_package()
    shared = slides.sparkSession.sparkContext.broadcast(networks)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            x, labels = np.array(batch.column("features").to_pylist(), float), batch.column("isup_grade").to_numpy().astype(float)
            roles = np.array(batch.column("roles").to_pylist())
            for fold, layers in shared.value.items():
                parts = []
                for role in ROLES:
                    rows = roles[:, fold] == role
                    scores = outputs(x[rows], layers)[:, None]
                    cells = np.bincount((labels[rows] * GRADES + grades_of(scores)).astype(int), minlength=GRADES**2)
                    parts += [[LOSS(scores, labels[rows])[0].sum(), rows.sum()], cells]
                rows = roles[:, fold] == TRAIN
                parts += [part.ravel() for part in slopes(x[rows], labels[rows], layers)]
                total[fold] = total.get(fold, 0) + np.concatenate(parts)
        for fold, sums in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([fold], pa.int32()), pa.array([sums.tobytes()], pa.binary())], ["fold", "sums"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, fold = 0, None
        for batch in batches:
            fold = batch.column("fold").slice(0, 1)
            for part in batch.column("sums"):
                total = total + np.frombuffer(part.as_buffer())
        yield pa.RecordBatch.from_arrays([fold, pa.array([total.tobytes()], pa.binary())], ["fold", "sums"])

    schema = "fold int, sums binary"
    rows = slides.select("features", "isup_grade", "roles").mapInArrow(add, schema).groupBy("fold").applyInArrow(merge, schema).collect()
    shared.destroy()
    found = {}
    for fold, sums in rows:
        first, last = networks[fold]
        sizes = [2, GRADES**2] * len(ROLES) + [first.size, last.size, last.size**2]
        parts = np.split(np.frombuffer(sums), np.cumsum(sizes))
        by_role = {role: (*parts[2 * i], parts[2 * i + 1]) for i, role in enumerate(ROLES)}
        found[fold] = by_role | {"slopes": (parts[6].reshape(first.shape), parts[7], parts[8].reshape(last.size, -1), parts[9])}
    return found


def first_layers(width: int, hidden: int, seed: int) -> Layers:
    """Random directions in pairs of opposites, so that the last layer can begin with any weighted sum of the features."""
    half = np.random.default_rng(seed).normal(0, width**-0.5, (width, hidden // 2))
    return np.concatenate([half, -half], axis=1), np.zeros(hidden // 2 * 2)


def next_layers(layers: Layers, sums: tuple, rows: float, rate: float, ridge: float) -> Layers:
    """The network after a step: ``rate`` is how far the hidden layer moves, ``ridge`` holds the last layer's weights down, as much as so many rows would."""
    (first, last), (first_slope, last_slope, bowl, squares) = layers, sums
    hold = ridge * np.trace(bowl) / last.size / rows + 1e-12
    moved = last - np.linalg.solve(bowl + hold * np.eye(last.size), last_slope + hold * last)
    return first - rate * first_slope / np.maximum(squares, 1e-12)[:, None], moved


def train_networks(
    slides: DataFrame, folds: int, hidden: int = 256, passes: int = 25, seed: int = 42069, rate: float = 0.3, ridge: float = 0.5
) -> tuple[dict[int, Layers], list[dict]]:
    """Train one network per fold for the smooth absolute error; returns the networks and their history.

    ``slides`` has ``features`` (equally long, without nulls), ``isup_grade`` and ``roles``, the slide's
    split in each of ``folds`` folds. It is read once per pass, so have it stored. A trial that
    makes the loss worse is no step; the next one is shorter. History entries hold fold, step, the mean
    ``train_loss`` and ``val_loss``, ``train_kappa``, ``val_kappa`` and ``test_kappa``, None without rows.
    A fold without training rows keeps the network it began with, which scores every slide 0.
    """
    width = slides.select(F.size("features")).first()
    if width is None:
        return {}, []
    trials = {fold: first_layers(width[0], hidden, seed) for fold in range(folds)}
    best: dict[int, dict] = {}
    history = []
    for _ in range(passes):
        found, tried, trials = _sums(slides, trials), trials, {}
        for fold, sums in found.items():
            total, rows, _ = sums[TRAIN]
            loss = total / rows if rows else 0.0
            held = best.setdefault(fold, {"loss": np.inf, "step": -1, "rate": rate / 1.5})
            if loss < held["loss"]:
                held |= {"loss": loss, "step": held["step"] + 1, "rate": held["rate"] * 1.5, "layers": tried[fold], "slopes": sums["slopes"]}
                entry = {"fold": fold, "step": held["step"]}
                for role in ROLES:
                    total, count, cells = sums[role]
                    entry |= {f"{role}_loss": float(total / count) if count else None, f"{role}_kappa": grade_kappa(cells) if count else None}
                history.append(entry)
            else:
                held["rate"] /= 4
            if rows:
                trials[fold] = next_layers(held["layers"], held["slopes"], rows, held["rate"], ridge)
        if not trials:
            break
    return {fold: held["layers"] for fold, held in best.items()}, history


def score_networks(slides: DataFrame, networks: dict[int, Layers]) -> DataFrame:
    """Each fold's validation and holdout slides: fold, split, image_id, isup_grade, prediction_raw and the default cuts' grade."""
    shared = slides.sparkSession.sparkContext.broadcast([networks[fold] for fold in sorted(networks)])

    def score(batch: pa.RecordBatch) -> dict[str, list]:
        x = np.array(batch.column("features").to_pylist(), float)
        return {"scores": np.stack([outputs(x, layers) for layers in shared.value], axis=1).tolist() if len(x) else []}

    scored = with_kernel_columns(slides, score, [T.StructField("scores", T.ArrayType(T.DoubleType()))], drop=["features"])
    each = scored.select("image_id", "isup_grade", F.posexplode(F.arrays_zip("roles", "scores")).alias("fold", "own"))
    return each.where(F.col("own.roles") != TRAIN).select(
        "fold", F.col("own.roles").alias("split"), "image_id", "isup_grade",
        F.col("own.scores").alias("prediction_raw"), grade_with_cuts(F.col("own.scores")).alias("prediction"),
    )
