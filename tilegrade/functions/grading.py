"""Column builders that turn raw model outputs into grades.

All of these stay inside whole-stage code generation: no Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default ordinal cut points between grades 0..5.
DEFAULT_CUTS = [0.5, 1.5, 2.5, 3.5, 4.5]


def _valid(score: Column) -> Column:
    return score.isNotNull() & ~F.isnan(score)


def grade_with_cuts(score: Column, cuts: Sequence[float] | Column = DEFAULT_CUTS) -> Column:
    """Index of the first cut strictly greater than the score, else the number of cuts.

    A score equal to a cut goes up. Unsorted cuts follow the same first-match
    rule. Null or NaN scores give null. ``cuts`` may be a literal list or an
    array column (fitted cuts per group).
    """
    if isinstance(cuts, Column):
        first = F.array_position(F.transform(cuts, lambda c: c > score), True)
        graded = F.when(first == 0, F.size(cuts)).otherwise(first - 1)
    else:
        graded = None
        for i, c in enumerate(cuts):
            cond = score < F.lit(float(c))
            graded = F.when(cond, F.lit(i)) if graded is None else graded.when(cond, F.lit(i))
        graded = graded.otherwise(F.lit(len(cuts))) if graded is not None else F.lit(0)
    return F.when(_valid(score), graded.cast("int"))


def argmax(logits: Column) -> Column:
    """0-based position of the largest value, first on ties; null for a null or empty array."""
    return F.when(
        logits.isNotNull() & (F.size(logits) > 0),
        (F.array_position(logits, F.array_max(logits)) - 1).cast("int"),
    )


def expected_grade(logits: Column) -> Column:
    """Mean grade under the softmax of the logits; null for a null or empty array."""
    weights = F.transform(logits, lambda x: F.exp(x - F.array_max(logits)))
    total = F.aggregate(weights, F.lit(0.0), lambda acc, w: acc + w)
    graded = F.aggregate(F.transform(weights, lambda w, k: w * k), F.lit(0.0), lambda acc, w: acc + w)
    return F.when(F.size(logits) > 0, graded / total)


def round_half_even(score: Column) -> Column:
    """Round half to even, not clamped; null or NaN gives null."""
    return F.when(_valid(score), F.bround(score, 0).cast("int"))


def default_prediction(score: Column, logits: Column, cuts: Sequence[float] | Column = DEFAULT_CUTS) -> Column:
    """Classifiers (logits present) by argmax; regressors by ordinal cuts."""
    return F.when(logits.isNotNull(), argmax(logits)).otherwise(grade_with_cuts(score, cuts))


def rounded_prediction(score: Column, logits: Column) -> Column:
    """Grading without fitted cuts: argmax for classifiers, round half to even otherwise."""
    return F.when(logits.isNotNull(), argmax(logits)).otherwise(round_half_even(score))
