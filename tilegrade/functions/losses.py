"""Loss functions as Column expressions, used as evaluation metrics over predictions.

Each returns the per-row loss; callers average or sum with built-in
aggregates, so nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_error(score: Column, label: Column) -> Column:
    return (score - label) ** 2


def absolute_error(score: Column, label: Column) -> Column:
    return F.abs(score - label)


def smooth_l1(score: Column, label: Column) -> Column:
    """0.5 d^2 when |d| < 1, else |d| - 0.5."""
    d = F.abs(score - label)
    return F.when(d < 1, 0.5 * d * d).otherwise(d - 0.5)


def unless_ignored(loss: Column, label: Column, ignored: float | None) -> Column:
    """``loss``, or null where the label is ``ignored``, so that sums and averages leave the row out."""
    return loss if ignored is None else F.when(label != F.lit(ignored), loss)


def cauchy(score: Column, label: Column, c: float = 1.0, ignored: float | None = None) -> Column:
    """ln(1 + 0.5 (d / c)^2), null for an ``ignored`` label."""
    d = (score - label) / F.lit(float(c))
    return unless_ignored(F.log1p(0.5 * d * d), label, ignored)


def clipped_squared_error(
    score: Column, label: Column, lo: float = 0.0, hi: float = 4.0, ignored: float | None = None
) -> Column:
    """Squared error, but 0 when the label sits at a bound and the score lies beyond it.

    The upper bound defaults to 4 although grades reach 5; a label of 5 is
    therefore always penalised. Null for an ``ignored`` label.
    """
    beyond = ((label == F.lit(lo)) & (score < F.lit(lo))) | ((label == F.lit(hi)) & (score > F.lit(hi)))
    return unless_ignored(F.when(beyond, F.lit(0.0)).otherwise((score - label) ** 2), label, ignored)


def log_softmax_at(logits: Column, k: Column) -> Column:
    """l_k = x_k - ln(sum_j exp x_j), computed with the max shift for stability."""
    m = F.array_max(logits)
    lse = m + F.log(F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))
    return F.get(logits, k) - lse


def cross_entropy(logits: Column, label: Column) -> Column:
    return -log_softmax_at(logits, label)


def smoothed_cross_entropy(logits: Column, label: Column, smoothing: float = 0.1) -> Column:
    """-((1 - s) l_label + sum_{k != label} s / (C - 1) l_k), C the array length."""
    m = F.array_max(logits)
    lse = m + F.log(F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))
    c = F.size(logits).cast("double")
    total_l = F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + (x - lse))
    l_label = F.get(logits, label) - lse
    s = F.lit(float(smoothing))
    return -((1 - s) * l_label + s / (c - 1) * (total_l - l_label))


def bce_with_logits_sum(logits: Column, label: Column) -> Column:
    """Sum over elements k of max(x,0) - x y + ln(1 + exp(-|x|)), y one-hot at ``label``."""
    indexed = F.zip_with(
        logits,
        F.sequence(F.lit(0), F.size(logits) - 1),
        lambda x, k: F.greatest(x, F.lit(0.0))
        - x * F.when(k == label, F.lit(1.0)).otherwise(F.lit(0.0))
        + F.log1p(F.exp(-F.abs(x))),
    )
    return F.aggregate(indexed, F.lit(0.0), lambda acc, v: acc + v)
