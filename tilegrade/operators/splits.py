"""Patient-level splits: forced groups, strata, holdout, stratified k-fold and split roles.

Splits are drawn per patient so that no patient's slides fall on both sides
of a split. Draws come from a hash of (seed, salt, patient), and positions from
``exact_rank``, so sizes are exact, balanced per stratum, and independent of
partitioning. The only driver-side values are parameters; stratum quotas are
computed by Spark on the small per-stratum count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilegrade.functions.hashing import exact_rank, uniform
from tilegrade.session import materialize

DEFAULT_SEED = 42069
HOLDOUT_STRATA = ["isup_grade", "data_provider"]
FOLD_STRATA = ["isup_grade", "data_provider", "marker"]


def patients_of(cohort: DataFrame) -> DataFrame:
    return cohort.where(F.col("patient_id").isNotNull())


def forced_groups(cohort: DataFrame, flag_cols: Sequence[str] = ("marker",)) -> DataFrame:
    """(patient_id, forced): patients with any flagged slide must stay out of the holdout."""
    any_flag = None
    for c in flag_cols:
        f = F.coalesce(F.col(c) == 1, F.lit(False))
        any_flag = f if any_flag is None else any_flag | f
    return patients_of(cohort).groupBy("patient_id").agg(F.bool_or(any_flag).alias("forced"))


def group_strata(cohort: DataFrame, cols: Sequence[str] = HOLDOUT_STRATA, agg: str = "max") -> DataFrame:
    """(patient_id, stratum): each column aggregated separately per patient, joined with '_'.

    Null aggregates are skipped. ``agg`` names a Spark aggregate ('max', 'min', ...).
    """
    fn = getattr(F, agg)
    per = patients_of(cohort).groupBy("patient_id").agg(
        *[fn(F.col(c)).cast("string").alias(f"_s{i}") for i, c in enumerate(cols)]
    )
    return per.select(
        "patient_id", F.concat_ws("_", *[F.col(f"_s{i}") for i in range(len(cols))]).alias("stratum")
    )


def patient_table(
    cohort: DataFrame,
    holdout_cols: Sequence[str] = HOLDOUT_STRATA,
    fold_cols: Sequence[str] = FOLD_STRATA,
    agg: str = "max",
) -> DataFrame:
    """(patient_id, forced, holdout_stratum, fold_stratum) in one aggregation over the cohort."""
    fn = getattr(F, agg)
    cols = list(dict.fromkeys(list(holdout_cols) + list(fold_cols)))
    per = patients_of(cohort).groupBy("patient_id").agg(
        F.bool_or(F.coalesce(F.col("marker") == 1, F.lit(False))).alias("forced"),
        *[fn(F.col(c)).cast("string").alias(f"_a_{c}") for c in cols],
    )
    return per.select(
        "patient_id",
        "forced",
        F.concat_ws("_", *[F.col(f"_a_{c}") for c in holdout_cols]).alias("holdout_stratum"),
        F.concat_ws("_", *[F.col(f"_a_{c}") for c in fold_cols]).alias("fold_stratum"),
    )


def _quotas(counts: DataFrame, test_size: float) -> DataFrame:
    """Largest-remainder quotas summing to ceil(test_size * U) over strata of sizes U_s."""
    everything = Window.partitionBy()
    total = F.sum("u_s").over(everything)
    target = F.ceil(F.lit(float(test_size)) * total)
    staged = counts.withColumn("_U", total).withColumn("_T", target)
    staged = staged.withColumn("_base", F.floor(F.col("_T") * F.col("u_s") / F.col("_U"))).withColumn(
        "_rem", F.pmod(F.col("_T") * F.col("u_s"), F.col("_U"))
    )
    staged = staged.withColumn("_extra", F.col("_T") - F.sum("_base").over(everything))
    order = Window.orderBy(F.col("_rem").desc(), F.col("stratum").asc())
    staged = staged.withColumn("_order", F.row_number().over(order))
    quota = F.col("_base") + F.when(F.col("_order") <= F.col("_extra"), 1).otherwise(0)
    return staged.select("stratum", quota.cast("long").alias("quota"))


def holdout_from(patients: DataFrame, test_size: float = 0.1, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``is_test`` to a patient table: ceil(test_size * U) unforced patients over strata."""
    if test_size <= 0:
        return patients.withColumn("is_test", F.lit(False))
    free = patients.where(~F.col("forced")).withColumn("stratum", F.col("holdout_stratum"))
    counts = free.groupBy("stratum").agg(F.count(F.lit(1)).alias("u_s"))
    ranked = exact_rank(
        free.withColumn("_u", uniform(seed, "holdout", "patient_id")),
        order=[F.col("_u"), F.col("patient_id")],
        bucket=F.floor(F.col("_u") * 1024),
        by=["stratum"],
    )
    chosen = ranked.join(_quotas(counts, test_size), "stratum").where(
        F.col("rank") < F.col("quota")
    ).select("patient_id", F.lit(True).alias("_t"))
    return patients.join(chosen, "patient_id", "left").withColumn(
        "is_test", F.coalesce(F.col("_t"), F.lit(False))
    ).drop("_t")


def folds_from(patients: DataFrame, k: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """(patient_id, fold) for non-holdout patients, dealt round-robin in (stratum, draw) order.

    Dealing one global sequence ordered by stratum then draw keeps fold sizes
    within 1 inside every stratum and within 1 overall.
    """
    pool = patients.where(~F.col("is_test")).withColumn("_u", uniform(seed, "kfold", "patient_id"))
    ranked = exact_rank(
        pool,
        order=[F.col("fold_stratum"), F.col("_u"), F.col("patient_id")],
        bucket=F.struct(F.col("fold_stratum"), F.floor(F.col("_u") * 1024)),
    )
    return ranked.select("patient_id", F.pmod(F.col("rank"), F.lit(k)).cast("int").alias("fold"))


def holdout_split(
    cohort: DataFrame,
    test_size: float = 0.1,
    seed: int = DEFAULT_SEED,
    strata_cols: Sequence[str] = HOLDOUT_STRATA,
) -> DataFrame:
    """(patient_id, is_test): ceil(test_size * U) unforced patients, apportioned over strata."""
    patients = materialize(patient_table(cohort, strata_cols, strata_cols))
    return holdout_from(patients, test_size, seed).select("patient_id", "is_test")


def kfold_assign(
    cohort: DataFrame,
    k: int = 10,
    seed: int = DEFAULT_SEED,
    test_size: float = 0.1,
    fold_cols: Sequence[str] = FOLD_STRATA,
) -> DataFrame:
    """(patient_id, fold) for the patients outside the holdout."""
    patients = materialize(holdout_from(materialize(patient_table(cohort, HOLDOUT_STRATA, fold_cols)), test_size, seed))
    return folds_from(patients, k, seed)


def patient_folds(
    cohort: DataFrame, test_size: float = 0.1, k: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """(patient_id, fold, is_test): holdout patients have a null fold."""
    patients = materialize(holdout_from(materialize(patient_table(cohort)), test_size, seed))
    folds = folds_from(patients, k, seed)
    return patients.join(folds, "patient_id", "left").select(
        "patient_id", F.when(~F.col("is_test"), F.col("fold")).alias("fold"), "is_test"
    )


def stand_in_folds(cohort: DataFrame) -> DataFrame:
    """(patient_id, fold, is_test) by a fixed rule on the patient id, for reproducible checks.

    is_test when pmod(patient_id, 97) < 10; otherwise fold = pmod(patient_id, 10).
    """
    p = F.col("patient_id")
    is_test = F.pmod(p, F.lit(97)) < 10
    return patients_of(cohort).select("patient_id").distinct().select(
        "patient_id",
        F.when(~is_test, F.pmod(p, F.lit(10))).cast("int").alias("fold"),
        is_test.alias("is_test"),
    )


def fold_column(cohort: DataFrame, folds: DataFrame) -> DataFrame:
    """Each cohort slide with its patient's fold and holdout flag; no patient gives null, False."""
    return cohort.join(folds, "patient_id", "left").select(
        "image_id",
        "patient_id",
        F.col("fold").cast("int").alias("fold"),
        F.coalesce(F.col("is_test"), F.lit(False)).alias("is_test"),
    )


def split_by_fold(slides_with_fold: DataFrame, k: int = 10) -> DataFrame:
    """(fold, image_id, split) for every fold f in 0..k-1: test, val (fold = f) or train.

    Slides with a null fold train in every fold.
    """
    f = F.col("f")
    split = (
        F.when(F.col("is_test"), F.lit("test"))
        .when(F.col("fold") == f, F.lit("val"))
        .otherwise(F.lit("train"))
    )
    return slides_with_fold.withColumn("f", F.explode(F.sequence(F.lit(0), F.lit(k - 1)))).select(
        f.cast("int").alias("fold"), "image_id", split.alias("split")
    )


CRITERIA = ["mse", "l1", "l1_smth", "bce", "cauchy", "clipped_mse", "xent", "lbl_smth"]
CLASS_CRITERIA = {"xent", "lbl_smth"}


def class_count(cohort: DataFrame, criteria: Sequence[str] = CRITERIA) -> DataFrame:
    """(criterion, num_classes): distinct grades for classification criteria, else 1."""
    n = F.count_distinct("isup_grade").cast("int")
    rows = [
        F.struct(F.lit(c).alias("criterion"), (n if c in CLASS_CRITERIA else F.lit(1)).alias("num_classes"))
        for c in criteria
    ]
    return cohort.agg(F.array(*rows).alias("_r")).select(F.explode("_r").alias("r")).select("r.*")
