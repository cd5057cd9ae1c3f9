"""Fitting ordinal cut points that maximise quadratic weighted kappa or another objective.

Such a score is a step function of the cuts, so the search works on a grid: scores
are reduced once, in Spark, to a histogram of (group, score bin, label,
count) where a bin is the grid point at or below the score (0.01 apart by
default). Every grading a cut on the grid can produce is decided by those bins,
so the histogram is all the search needs. Its size per group depends on the
spread of scores over the grid and the number of labels, not on the number of
slides, which is what lets each group's coordinate ascent run in one task.

Coordinate ascent: for each cut in turn, every grid value between its
neighbours that changes the grading is tried, and the cut moves only on a
strict gain (the smallest value among equal best gains). Cuts stay strictly
ascending. Sweeps repeat until none moves, so the result is a local optimum
on the grid: no single cut can move to another grid value strictly between
its neighbours and raise the objective.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilegrade.functions.grading import DEFAULT_CUTS
from tilegrade.functions.sizing import ship_package


#: A score of true labels, predicted grades and the number of rows with each pair; larger is better.
Objective = Callable[[np.ndarray, np.ndarray, np.ndarray], float]

# Grades are single digits; cuts are searched within this distance of zero.
SCORE_BOUND = 1000.0


def grid_bin(score: Column, resolution: int = 100) -> Column:
    """The largest integer k with k / resolution <= score, in the same double arithmetic as a cut."""
    k0 = F.floor(score * F.lit(float(resolution)))
    res = F.lit(float(resolution))
    return (
        F.when((k0 + 1) / res <= score, k0 + 1).when(k0 / res > score, k0 - 1).otherwise(k0)
    ).cast("long")


def cut_histogram(
    rows: DataFrame, group_cols: Sequence[str], truth: str, score: str, resolution: int = 100
) -> DataFrame:
    """(group..., bin, label, n) over rows with a score and a truth label.

    Scores beyond ``SCORE_BOUND`` on either side, infinite ones included, count in the outermost
    bins, so the histogram's size is bounded and every row that the metric counts is in it.
    """
    valid = rows.where(F.col(score).isNotNull() & ~F.isnan(score) & F.col(truth).isNotNull())
    bounded = F.greatest(F.least(F.col(score), F.lit(SCORE_BOUND)), F.lit(-SCORE_BOUND))
    return valid.groupBy(
        *group_cols, grid_bin(bounded, resolution).alias("bin"), F.col(truth).cast("int").alias("label")
    ).agg(F.count(F.lit(1)).alias("n"))


def kappa_of_grid(labels: np.ndarray, preds: np.ndarray, counts: np.ndarray) -> float:
    """Quadratic weighted kappa on label positions among the labels seen (NaN for a zero denominator)."""
    mask = counts > 0
    labels, preds, counts = labels[mask], preds[mask], counts[mask].astype(np.float64)
    if counts.size == 0:
        return float("nan")
    seen = np.unique(np.concatenate([labels, preds]))
    a = np.searchsorted(seen, labels).astype(np.float64)
    b = np.searchsorted(seen, preds).astype(np.float64)
    n = counts.sum()
    denom = n * (counts * a * a).sum() + n * (counts * b * b).sum() - 2 * (counts * a).sum() * (counts * b).sum()
    if denom == 0:
        return float("nan")
    return float(1 - n * (counts * (a - b) ** 2).sum() / denom)


def accuracy_of_grid(labels: np.ndarray, preds: np.ndarray, counts: np.ndarray) -> float:
    """Share of rows whose label and grade are equal (NaN without rows)."""
    return float(counts[labels == preds].sum() / counts.sum()) if counts.sum() else float("nan")


def _better(new: float, old: float, tol: float = 1e-12) -> bool:
    if np.isnan(new):
        return False
    return np.isnan(old) or new > old + tol


def coordinate_ascent(
    bins: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    start: Sequence[int],
    max_sweeps: int = 100,
    objective: Objective = kappa_of_grid,
) -> tuple[list[int], float, float]:
    """(cuts on the grid, objective at start, objective at the result) for one group's histogram."""

    def score(cuts: np.ndarray) -> float:
        preds = np.searchsorted(cuts, bins, side="right")
        return objective(labels, preds, counts)

    cuts = np.array(sorted(start), dtype=np.int64)
    base = best = score(cuts)
    ubins = np.unique(bins)
    below, above = int(min(ubins.min(), cuts.min())) - 2, int(max(ubins.max(), cuts.max())) + 2
    for _ in range(max_sweeps):
        moved = False
        for j in range(len(cuts)):
            lo = cuts[j - 1] if j > 0 else below
            hi = cuts[j + 1] if j + 1 < len(cuts) else above
            inside = ubins[(ubins > lo) & (ubins < hi)]
            candidates = np.unique(np.concatenate([inside, [lo + 1, hi - 1]]))
            candidates = candidates[(candidates > lo) & (candidates < hi)]
            pick, pick_score = cuts[j], best
            for c in candidates:
                if c == cuts[j]:
                    continue
                trial = cuts.copy()
                trial[j] = c
                s = score(trial)
                if _better(s, pick_score) or (
                    pick != cuts[j] and not np.isnan(s) and abs(s - pick_score) <= 1e-12 and c < pick
                ):
                    pick, pick_score = c, s
            if pick != cuts[j]:
                cuts[j] = pick
                best = pick_score
                moved = True
        if not moved:
            break
    return cuts.tolist(), base, best


def fit_cuts(
    hist: DataFrame,
    group_cols: Sequence[str],
    start: Sequence[float] = DEFAULT_CUTS,
    resolution: int = 100,
    objective: Objective = kappa_of_grid,
    name: str = "kappa",
) -> DataFrame:
    """(group..., cuts, <name>_default, <name>_fitted) from a histogram made by ``cut_histogram``.

    The two scores are the ``objective`` of the start cuts and of the returned ones.
    One task per group works on that group's histogram rows only.
    """
    ship_package()
    group_cols = list(group_cols)
    start_k = [int(round(c * resolution)) for c in start]
    key_fields = [f for f in hist.schema.fields if f.name in group_cols]
    out_schema = T.StructType(
        key_fields
        + [
            T.StructField("cuts", T.ArrayType(T.DoubleType())),
            T.StructField(f"{name}_default", T.DoubleType()),
            T.StructField(f"{name}_fitted", T.DoubleType()),
        ]
    )

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        cuts, base, best = coordinate_ascent(
            pdf["bin"].to_numpy(np.int64),
            pdf["label"].to_numpy(np.int64),
            pdf["n"].to_numpy(np.int64),
            start_k,
            objective=objective,
        )
        row = {c: pdf[c].iloc[0] for c in group_cols}
        row["cuts"] = [k / resolution for k in cuts]
        row[f"{name}_default"] = None if np.isnan(base) else base
        row[f"{name}_fitted"] = None if np.isnan(best) else best
        return pd.DataFrame([row], columns=[f.name for f in out_schema.fields])

    return hist.groupBy(*group_cols).applyInPandas(fit, out_schema)
