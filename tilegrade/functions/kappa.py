"""Quadratic weighted kappa and related agreement metrics as Spark aggregations.

The fact table is reduced by one partially aggregated ``groupBy`` to the
confusion cells of each group, at most (labels x labels) per group. The cells
of a group are then gathered into one small array, and kappa, the observed
label list and the full confusion grid are computed from that array with
higher-order functions. This needs no joins, so null group keys (such as a
missing provider) form their own group.

By default the label positions are the 0-based ranks of the labels seen in the
group (truth and prediction together), as scikit-learn does when no label list
is passed. Pass ``labels`` for a fixed scale instead.

    kappa = 1 - n * sum((a - b)^2) / (n * sum(a^2) + n * sum(b^2) - 2 * sum(a) * sum(b))

A zero denominator gives NULL. All sums are in double precision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def confusion_cells(df: DataFrame, group_cols: Sequence[str], truth: str, pred: str) -> DataFrame:
    """(group..., cells): the observed (t, p, c) cells of each group as one bounded array."""
    conf = (
        df.where(F.col(truth).isNotNull() & F.col(pred).isNotNull())
        .groupBy(*group_cols, F.col(truth).cast("int").alias("t"), F.col(pred).cast("int").alias("p"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return conf.groupBy(*group_cols).agg(F.collect_list(F.struct("t", "p", "c")).alias("cells"))


def seen_labels(cells: Column) -> Column:
    """Sorted distinct labels among truth and prediction of the cells."""
    return F.array_sort(
        F.array_distinct(F.concat(F.transform(cells, lambda x: x["t"]), F.transform(cells, lambda x: x["p"])))
    )


def kappa_of_cells(cells: Column, labels: Sequence[int] | None = None) -> tuple[Column, Column]:
    """(n, kappa) Columns from a cells array."""
    scale = seen_labels(cells) if labels is None else F.array(*[F.lit(int(v)) for v in labels])
    placed = F.filter(
        F.transform(
            cells,
            lambda x: F.struct(
                (F.array_position(scale, x["t"]) - 1).cast("double").alias("a"),
                (F.array_position(scale, x["p"]) - 1).cast("double").alias("b"),
                x["c"].cast("double").alias("c"),
            ),
        ),
        lambda x: (x["a"] >= 0) & (x["b"] >= 0),
    )

    def total(f) -> Column:
        return F.aggregate(placed, F.lit(0.0), lambda acc, x: acc + x["c"] * f(x))

    n = total(lambda x: F.lit(1.0))
    sd = total(lambda x: (x["a"] - x["b"]) * (x["a"] - x["b"]))
    saa = total(lambda x: x["a"] * x["a"])
    sbb = total(lambda x: x["b"] * x["b"])
    sa = total(lambda x: x["a"])
    sb = total(lambda x: x["b"])
    denom = n * saa + n * sbb - 2 * sa * sb
    kappa = F.when(denom != 0, 1 - n * sd / denom)
    return n.cast("long"), kappa


def quadratic_kappa(
    df: DataFrame,
    group_cols: Sequence[str],
    truth: str = "isup_grade",
    pred: str = "prediction",
    labels: Sequence[int] | None = None,
) -> DataFrame:
    """(group..., n, kappa) over rows with non-null truth and prediction."""
    cells = confusion_cells(df, group_cols, truth, pred)
    n, kappa = kappa_of_cells(F.col("cells"), labels)
    return cells.select(*group_cols, n.alias("n"), kappa.alias("kappa"))


def agreement(
    df: DataFrame,
    group_cols: Sequence[str],
    truth: str = "isup_grade",
    pred: str = "prediction",
) -> DataFrame:
    """(group..., n, accuracy, kappa) in one pass over the confusion cells."""
    cells = confusion_cells(df, group_cols, truth, pred)
    n, kappa = kappa_of_cells(F.col("cells"))
    matches = F.aggregate(
        F.col("cells"), F.lit(0.0), lambda acc, x: acc + F.when(x["t"] == x["p"], x["c"]).otherwise(0)
    )
    return cells.select(
        *group_cols, n.alias("n"), (matches / n).alias("accuracy"), kappa.alias("kappa")
    )


def accuracy(
    df: DataFrame, group_cols: Sequence[str], truth: str = "isup_grade", pred: str = "prediction"
) -> DataFrame:
    """(group..., n, accuracy): share of exact matches over rows with both values."""
    rows = df.where(F.col(truth).isNotNull() & F.col(pred).isNotNull())
    return rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(truth) == F.col(pred)).cast("double")).alias("accuracy"),
    )


def full_confusion(
    df: DataFrame, group_cols: Sequence[str], truth: str = "isup_grade", pred: str = "prediction"
) -> DataFrame:
    """(group..., truth, pred, n) over the observed label grid of each group, zero cells included."""
    cells = confusion_cells(df, group_cols, truth, pred)
    labels = seen_labels(F.col("cells"))
    grid = F.flatten(
        F.transform(
            labels,
            lambda t: F.transform(
                labels,
                lambda p: F.struct(
                    t.alias("t"),
                    p.alias("p"),
                    F.aggregate(
                        F.filter(F.col("cells"), lambda x: (x["t"] == t) & (x["p"] == p)),
                        F.lit(0).cast("long"),
                        lambda acc, x: acc + x["c"],
                    ).alias("n"),
                ),
            ),
        )
    )
    return cells.select(*group_cols, F.explode(grid).alias("g")).select(
        *group_cols,
        F.col("g.t").alias(truth),
        F.col("g.p").alias(pred),
        F.col("g.n").alias("n"),
    )
