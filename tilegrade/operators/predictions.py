"""Saved model outputs: bag averaging, grading and the standard prediction table.

Model, fold, split and bag are columns, so one job covers every model and
fold. Averaging is an aggregation per slide; the logit arrays of its few bags
are gathered and averaged element by element, so no row is exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilegrade.functions.grading import DEFAULT_CUTS, argmax, grade_with_cuts, rounded_prediction
from tilegrade.operators.cohort import clean_labels

BAG_KEY = ["model", "fold", "split", "image_id"]


def array_width(df: DataFrame, col: str) -> int:
    """Largest array length in ``col`` (0 when the column is all null)."""
    width = df.agg(F.max(F.size(F.col(col)))).first()[0]
    return int(width or 0)


def valid_score(col: Column) -> Column:
    """The value, or null when it is null or NaN."""
    return F.when(col.isNotNull() & ~F.isnan(col), col)


def elementwise_mean(arrays: Column) -> Column:
    """Element-wise mean of an array of arrays; null when there are none or their lengths differ."""
    sizes = F.transform(arrays, F.size)
    # A null element counts as missing: it adds nothing to the sum.
    total = F.aggregate(
        F.slice(arrays, 2, F.greatest(F.size(arrays), F.lit(1))),
        F.get(arrays, 0),
        lambda acc, x: F.zip_with(acc, x, lambda p, q: F.coalesce(p + q, p, q)),
    )
    return F.when(F.array_min(sizes) == F.array_max(sizes), F.transform(total, lambda v: v / F.size(arrays)))


def bag_aggregate(predictions: DataFrame) -> DataFrame:
    """The bag aggregate behind bagged_mean: one row per (model, fold, split, image_id)."""
    agg = predictions.distinct().groupBy(*BAG_KEY).agg(
        F.avg(valid_score(F.col("prediction_raw"))).alias("score"),
        F.collect_list("logits").alias("arrays"),
        F.count_distinct("bag").cast("int").alias("n_bags"),
    )
    return agg.select(*BAG_KEY, "score", elementwise_mean(F.col("arrays")).alias("logits"), "n_bags")


def bagged_mean(predictions: DataFrame) -> DataFrame:
    """Per (model, fold, split, image_id): mean valid raw score, element-wise mean logits, bag count.

    Rows equal in all columns count once; null and NaN raw scores are skipped.
    """
    return bag_aggregate(predictions)


def model_kinds(predictions: DataFrame) -> DataFrame:
    """(model, is_classifier): a model is a classifier when most of its rows carry logits.

    A per-model count with map-side partial aggregation: it reads three columns
    and shuffles one row per model and task.
    """
    return predictions.groupBy("model").agg(
        (F.count(F.col("logits")) > F.count(valid_score(F.col("prediction_raw")))).alias("is_classifier")
    )


def with_kind(bags: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add ``is_classifier`` from the models' raw rows."""
    return (
        bags.join(model_kinds(predictions), "model", "left")
        .withColumn("is_classifier", F.coalesce(F.col("is_classifier"), F.lit(False)))
    )


def standard_grade(cuts=DEFAULT_CUTS) -> Column:
    """Regression models through ordinal cuts, classifiers by argmax of the mean logits."""
    return F.when(F.col("is_classifier"), argmax(F.col("logits"))).otherwise(
        grade_with_cuts(F.col("score"), cuts)
    )


def graded_bags(predictions: DataFrame, cuts=DEFAULT_CUTS) -> DataFrame:
    """bagged_mean rows with ``is_classifier`` and the standard ``prediction``."""
    return with_kind(bag_aggregate(predictions), predictions).withColumn("prediction", standard_grade(cuts))


def grade_regression(predictions: DataFrame, cuts=DEFAULT_CUTS) -> DataFrame:
    """Regression models' bag-averaged scores graded with ordinal cuts."""
    bagged = with_kind(bag_aggregate(predictions), predictions).where(~F.col("is_classifier"))
    return bagged.select(*BAG_KEY, grade_with_cuts(F.col("score"), cuts).alias("prediction"))


def default_grading(predictions: DataFrame) -> DataFrame:
    """Grades without fitted cuts: argmax where logits exist, else round half to even."""
    return bagged_mean(predictions).select(
        *BAG_KEY, rounded_prediction(F.col("score"), F.col("logits")).alias("prediction")
    )


def prediction_table(predictions: DataFrame, slides: DataFrame, cuts=DEFAULT_CUTS) -> DataFrame:
    """Standard rows per (model, fold, split, image_id) with truth and provider left-joined."""
    graded = graded_bags(predictions, cuts=cuts)
    labels = clean_labels(slides).select("image_id", "isup_grade", "data_provider")
    return graded.join(labels, "image_id", "left").select(
        *BAG_KEY,
        "isup_grade",
        "prediction",
        F.col("score").alias("prediction_raw"),
        "logits",
        "data_provider",
    )


def with_truth(graded: DataFrame, slides: DataFrame) -> DataFrame:
    """Inner join to accepted labels: slides without a clean grade are left out."""
    labels = clean_labels(slides).select("image_id", "isup_grade", "data_provider")
    return graded.join(labels, "image_id", "inner")


def validation_rows(predictions: DataFrame, slides: DataFrame) -> DataFrame:
    """Graded validation rows with truth: the rows every validation metric is computed on."""
    graded = with_kind(bag_aggregate(predictions.where(F.col("split") == "val")), predictions).withColumn(
        "prediction", standard_grade()
    )
    return with_truth(graded, slides)


def slide_outputs(predictions: DataFrame) -> DataFrame:
    """Per (model, split, image_id): mean over folds and bags of valid scores and logits."""
    rows = predictions.distinct()
    rows = rows.withColumn(
        "logits", F.when(~F.exists(F.col("logits"), lambda x: F.isnan(x)), F.col("logits"))
    )
    agg = rows.groupBy("model", "split", "image_id").agg(
        F.avg(valid_score(F.col("prediction_raw"))).alias("score"),
        F.collect_list("logits").alias("arrays"),
    )
    return agg.select("model", "split", "image_id", "score", elementwise_mean(F.col("arrays")).alias("logits"))


def holdout_scores(predictions: DataFrame, cuts=DEFAULT_CUTS) -> DataFrame:
    """Per (model, image_id) on the holdout: mean over folds and bags of valid outputs, graded."""
    out = slide_outputs(predictions.where(F.col("split") == "test")).drop("split")
    return with_kind(out, predictions).withColumn("prediction", standard_grade(cuts))
