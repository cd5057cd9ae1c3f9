"""Linear grade heads trained step by step under a chosen criterion, for all folds at once.

A criterion gives each row's loss, and the slope and curvature of the loss in the head's outputs. One
pass over the slides adds these up for every fold and criterion; the sums hold all that a step needs,
so the driver solves one small system each and the slides stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilegrade.functions.grading import DEFAULT_CUTS
from tilegrade.functions.sizing import ship_package
from tilegrade.operators.calibrate import kappa_of_grid

GRADES = 6
TRAIN, VALIDATION, HOLDOUT = "train", "val", "test"
#: Residuals below this count as this to the curvature of the absolute error.
LEAST_RESIDUAL = 1e-3


@dataclass(frozen=True)
class Criterion:
    """``measure(outputs, labels)`` gives loss (n), slope (n, k) and curvature (n, k, k) for n rows and k outputs.

    The curvature may be that of any bowl that touches the loss from above, which makes every step an
    improvement. One output is a raw score; several are logits of the grades.
    """

    outputs: int
    measure: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def of_residual(formula: Callable) -> Criterion:
    """A criterion of one output, from a formula of residual and label."""

    def measure(outputs: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        loss, slope, curvature = formula(outputs[:, 0] - labels, labels)
        return loss, slope[:, None], np.broadcast_to(curvature, len(labels))[:, None, None]

    return Criterion(1, measure)


def _smooth_l1(d, _):
    size = np.abs(d)
    return np.where(size < 1, 0.5 * d * d, size - 0.5), np.clip(d, -1, 1), 1 / np.maximum(size, 1)


def _clipped(d, labels):
    inside = ~((labels == 0) & (d < 0) | (labels == 4) & (d > 0))
    return inside * d * d, 2 * inside * d, 2.0


def _cross_entropy(logits, labels):
    shares = np.exp(logits - logits.max(axis=1, keepdims=True))
    shares /= shares.sum(axis=1, keepdims=True)
    hit = np.eye(logits.shape[1])[labels.astype(int)]
    loss = np.log(np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)) - ((logits - logits.max(axis=1, keepdims=True)) * hit).sum(axis=1)
    return loss, shares - hit, shares[:, :, None] * (np.eye(logits.shape[1]) - shares[:, None, :])


#: Criteria by name. The bounds of the clipped error are 0 and 4, as in ``functions.losses``.
CRITERIA = {
    "mse": of_residual(lambda d, _: (d * d, 2 * d, 2.0)),
    "l1": of_residual(lambda d, _: (np.abs(d), np.sign(d), 1 / np.maximum(np.abs(d), LEAST_RESIDUAL))),
    "l1_smth": of_residual(_smooth_l1),
    "cauchy": of_residual(lambda d, _: (np.log1p(0.5 * d * d), d / (1 + 0.5 * d * d), 1 / (1 + 0.5 * d * d))),
    "mse_clip": of_residual(_clipped),
    "xent": Criterion(GRADES, _cross_entropy),
}

Weights = dict[tuple[str, int], np.ndarray]


def _inputs(batch: pa.RecordBatch) -> np.ndarray:
    """The features of a batch, followed by a 1 for the intercept."""
    features = np.array(batch.column("features").to_pylist(), float).reshape(batch.num_rows, -1)
    return np.append(features, np.ones((len(features), 1)), axis=1)


def grades_of(outputs: np.ndarray) -> np.ndarray:
    return np.searchsorted(DEFAULT_CUTS, outputs[:, 0], "right") if outputs.shape[1] == 1 else outputs.argmax(axis=1)


def _sums(slides: DataFrame, weights: Weights, criteria: dict[str, Criterion]) -> dict[tuple[str, int], list[np.ndarray]]:
    """Per criterion and fold: losses and rows of train and val, their counts of label and grade, slope and curvature of train."""
    ship_package()
    shared = slides.sparkSession.sparkContext.broadcast(weights)
    schema = "criterion string, fold int, sums binary"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            x, labels = _inputs(batch), batch.column("isup_grade").to_numpy().astype(float)
            roles = np.array(batch.column("roles").to_pylist())
            for (name, fold), own in shared.value.items():
                parts, derivatives = [], []
                for role in (TRAIN, VALIDATION):
                    rows = roles[:, fold] == role
                    outputs = x[rows] @ own.T
                    loss, slope, curvature = criteria[name].measure(outputs, labels[rows])
                    cells = np.bincount((labels[rows] * GRADES + grades_of(outputs)).astype(int), minlength=GRADES**2)
                    parts += [[loss.sum(), rows.sum()], cells]
                    if role == TRAIN:
                        bowl = np.einsum("nkl,ni,nj->kilj", curvature, x[rows], x[rows], optimize=True)
                        derivatives = [(slope.T @ x[rows]).ravel(), bowl.ravel()]
                sums = np.concatenate([*parts, *derivatives]).astype(float)
                total[name, fold] = total.get((name, fold), 0) + sums
        if total:
            names, folds = zip(*total, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(folds, pa.int32()), pa.array([s.tobytes() for s in total.values()], pa.binary())], ["criterion", "fold", "sums"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, first = 0, None
        for batch in batches:
            first = first or batch.slice(0, 1)
            for part in batch.column("sums"):
                total = total + np.frombuffer(part.as_buffer())
        yield pa.RecordBatch.from_arrays([first.column("criterion"), first.column("fold"), pa.array([total.tobytes()])], ["criterion", "fold", "sums"])

    partial = slides.select("features", "isup_grade", "roles").mapInArrow(add, schema)
    rows = partial.groupBy("criterion", "fold").applyInArrow(merge, schema).collect()
    cuts = np.cumsum([2, GRADES**2, 2, GRADES**2])
    found = {}
    for name, fold, sums in rows:
        size = weights[name, fold].size
        found[name, fold] = np.split(np.frombuffer(sums), [*cuts, cuts[-1] + size])
    shared.destroy()
    return found


def grade_kappa(cells: np.ndarray) -> float | None:
    labels, grades = np.divmod(np.arange(GRADES**2), GRADES)
    kappa = kappa_of_grid(labels, grades, cells)
    return None if np.isnan(kappa) else kappa


def train_heads(
    slides: DataFrame,
    folds: int,
    names: Sequence[str] = tuple(CRITERIA),
    criteria: dict[str, Criterion] = CRITERIA,
    most_passes: int = 60,
    least_gain: float = 1e-5,
) -> list[dict]:
    """Train a head per fold and named criterion; returns the history, one entry per step.

    ``slides`` has ``features`` (equally long, without nulls), ``isup_grade`` and ``roles``, the slide's
    split in each of ``folds`` folds. It is read once per pass, ``most_passes`` times at most, so have
    it stored. A trial that would make the loss worse is no step: the next pass tries a shorter one.
    A head is done when a step gains less than ``least_gain``. Heads of one output start from least squares. Entries hold criterion, fold, step,
    weights (per output, the intercept last), loss, kappa_score, val_loss and val_kappa_score, the
    last two None without validation rows. Folds without training rows have no entries.
    """
    first = slides.select(F.size("features")).first()
    if first is None:
        return []
    width, start = first[0] + 1, {"mse": CRITERIA["mse"]} | {n: criteria[n] for n in names if criteria[n].outputs > 1}

    def following(own: np.ndarray, slope: np.ndarray, bowl: np.ndarray, caution: float) -> np.ndarray:
        """The bottom of the bowl at ``own``, or a point on the way there: the more caution, the closer."""
        steep = bowl.reshape(own.size, own.size)
        steep = steep + caution * np.trace(steep) / own.size * np.eye(own.size)
        return own - np.linalg.lstsq(steep, slope, rcond=1e-12)[0].reshape(own.shape)

    flat: Weights = {(name, fold): np.zeros((c.outputs, width)) for name, c in start.items() for fold in range(folds)}
    begun = {key: following(flat[key], *sums[4:], 0.0) for key, sums in _sums(slides, flat, start).items() if sums[0][1]}
    trials = {(n, f): begun[n if n in start else "mse", f] for n in names for f in range(folds) if ("mse", f) in begun}
    best: dict[tuple[str, int], dict] = {}
    history = []
    for _ in range(most_passes):
        if not trials:
            break
        found, own, trials = _sums(slides, trials, criteria), trials, {}
        for key, (train, cells, val, val_cells, slope, bowl) in found.items():
            loss, held = float(train[0] / train[1]), best.get(key, {"loss": np.inf, "step": 0, "caution": 0.0})
            if loss <= held["loss"]:
                entry = {"criterion": key[0], "fold": key[1], "step": held["step"] + 1, "weights": own[key].tolist(), "loss": loss, "kappa_score": grade_kappa(cells)}
                history.append(entry | {"val_loss": float(val[0] / val[1]) if val[1] else None, "val_kappa_score": grade_kappa(val_cells)})
                done = held["loss"] - loss <= least_gain and held["caution"] < 1e-4
                caution = held["caution"] / 10 if held["caution"] > 1e-6 else 0.0
                best[key] = {"loss": loss, "step": held["step"] + 1, "caution": caution, "at": (own[key], slope, bowl)}
            elif loss <= held["loss"] + 1e-9:
                continue  # as good as it gets
            else:
                best[key]["caution"] = caution = max(10 * held["caution"], 1e-5)
                done = caution > 1e3
            if not done:
                trials[key] = following(*best[key]["at"], caution)
    return history


def score_heads(slides: DataFrame, weights: Weights) -> DataFrame:
    """Validation and holdout slides through the heads: criterion, fold, split, image_id, isup_grade, outputs and prediction."""
    ship_package()
    shared = slides.sparkSession.sparkContext.broadcast(weights)
    names = ["criterion", "fold", "split", "image_id", "isup_grade", "outputs", "prediction"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, roles = _inputs(batch), np.array(batch.column("roles").to_pylist()).reshape(batch.num_rows, -1)
            for (name, fold), own in shared.value.items():
                rows = np.flatnonzero(roles[:, fold] != TRAIN) if len(x) else np.zeros(0, int)
                outputs, taken = x[rows] @ own.T, pa.array(rows)
                columns = [pa.array([name] * len(rows), pa.string()), pa.array([fold] * len(rows), pa.int32()), pa.array(roles[rows, fold].tolist() if len(rows) else [], pa.string())]
                columns += [batch.column("image_id").take(taken), batch.column("isup_grade").take(taken), pa.array(outputs.tolist(), pa.list_(pa.float64())), pa.array(grades_of(outputs).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "criterion string, fold int, split string, image_id string, isup_grade int, outputs array<double>, prediction int"
    return slides.select("image_id", "isup_grade", "features", "roles").mapInArrow(score, schema)
