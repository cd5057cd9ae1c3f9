"""Confidence intervals of kappa by redrawing patients.

Every redraw gives each patient a number of repeats, drawn from the patient's key alone, so any task
that meets the patient uses the same number and no task needs to see all patients. The numbers follow a
Poisson distribution with mean one: kappa does not depend on the number of rows, so this equals drawing
as many patients as there are, with replacement. Tasks add up confusion counts for all redraws at once;
only those counts are shuffled, in blocks of redraws.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilegrade.functions.sizing import ship_package
from tilegrade.operators.calibrate import kappa_of_grid
from tilegrade.operators.cohort import DEFAULT_SEED

REDRAWS, BLOCK = 2000, 100
CELL = ["model", "other", "truth", "first", "second"]


def graded_pairs(rows: DataFrame) -> DataFrame:
    """(model, other, unit, truth, first, second) from rows (model, fold, image_id, unit, isup_grade, prediction).

    One row per model (``other`` and ``second`` null) and per two models that graded the same slide of a fold.
    """
    slide = rows.groupBy("fold", "image_id", "unit", "isup_grade").agg(
        F.array_sort(F.collect_list(F.struct("model", "prediction"))).alias("graded")
    )
    one = slide.select("*", F.explode("graded").alias("a"))
    later = F.filter("graded", lambda x: x["model"] > F.col("a.model"))
    return one.select("*", F.explode_outer(F.concat(F.array(F.lit(None)), later)).alias("b")).select(
        F.col("a.model").alias("model"),
        F.col("b.model").alias("other"),
        "unit",
        F.col("isup_grade").cast("int").alias("truth"),
        F.col("a.prediction").cast("int").alias("first"),
        F.col("b.prediction").cast("int").alias("second"),
    )


def kappa_redraws(pairs: DataFrame, redraws: int = REDRAWS, seed: int = DEFAULT_SEED) -> DataFrame:
    """(model, other, redraw, n, value): kappa, or the difference of two, in each redraw; redraw -1 is the data itself."""
    ship_package()

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells: dict[tuple, np.ndarray] = defaultdict(lambda: np.zeros(redraws + 1, np.int64))
        for frame in frames:
            for unit, rows in frame.groupby("unit", sort=False):
                repeats = np.ones(redraws + 1, np.int64)
                repeats[1:] = np.random.default_rng([seed, int(unit) % 2**64]).poisson(1.0, redraws)
                filled = rows.astype({"second": "float"}).fillna({"second": -1})
                for cell in zip(rows["model"], rows["other"], rows["truth"], rows["first"], filled["second"].astype(int)):
                    cells[cell] += repeats
        out = [
            (*cell, start - 1, counts[start : start + BLOCK])
            for cell, counts in cells.items()
            for start in range(0, redraws + 1, BLOCK)
        ]
        yield pd.DataFrame(out, columns=[*CELL, "start", "counts"])

    def score(frame: pd.DataFrame) -> pd.DataFrame:
        merged = frame.groupby(["truth", "first", "second"])["counts"].agg(lambda c: np.sum(np.stack(list(c)), axis=0))
        truth, first, second = (merged.index.get_level_values(k).to_numpy() for k in range(3))
        counts, head = np.stack(list(merged)), frame.iloc[0]
        values = [kappa_of_grid(truth, first, c) for c in counts.T]
        if head["other"] is not None:
            values = [v - kappa_of_grid(truth, second, c) for v, c in zip(values, counts.T)]
        return pd.DataFrame({
            "model": head["model"], "other": head["other"], "redraw": head["start"] + np.arange(len(values)),
            "n": counts.sum(axis=0), "value": values,
        })

    keyed = pairs.withColumn("unit", F.xxhash64("unit"))
    counted = keyed.mapInPandas(
        count, "model string, other string, truth int, first int, second int, start int, counts array<bigint>"
    )
    return counted.groupBy("model", "other", "start").applyInPandas(
        score, "model string, other string, redraw int, n bigint, value double"
    )


def intervals(redrawn: DataFrame, level: float = 0.95) -> DataFrame:
    """(model, other, n, estimate, low, high) from ``kappa_redraws``; undefined values are left out."""
    value = F.when(~F.isnan("value"), F.col("value"))
    actual = F.col("redraw") == -1
    tail = (1 - level) / 2
    return redrawn.groupBy("model", "other").agg(
        F.max(F.when(actual, F.col("n"))).alias("n"),
        F.max(F.when(actual, value)).alias("estimate"),
        F.percentile(F.when(~actual, value), F.lit(tail)).alias("low"),
        F.percentile(F.when(~actual, value), F.lit(1 - tail)).alias("high"),
    )
