"""Declared schemas and typed readers for the input tables.

Schemas are always declared, never inferred, so that a malformed file fails
at read time instead of silently changing a column's type downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilegrade.session import path_exists

IMAGE = T.StructType(
    [
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("dtype", T.StringType()),
        T.StructField("data", T.BinaryType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "slides": T.StructType(
        [
            T.StructField("image_id", T.StringType()),
            T.StructField("data_provider", T.StringType()),
            T.StructField("isup_grade", T.IntegerType()),
            T.StructField("gleason_score", T.StringType()),
        ]
    ),
    "patients": T.StructType(
        [T.StructField("image_id", T.StringType()), T.StructField("patient_id", T.LongType())]
    ),
    "marked_slides": T.StructType([T.StructField("image_id", T.StringType())]),
    "excluded_slides": T.StructType([T.StructField("image_id", T.StringType())]),
    "slide_images": T.StructType(
        [
            T.StructField("image_id", T.StringType()),
            T.StructField("level", T.IntegerType()),
            T.StructField("source_path", T.StringType()),
            T.StructField("image", IMAGE),
            T.StructField("mask", IMAGE),
        ]
    ),
    "tile_features": T.StructType(
        [
            T.StructField("encoder", T.StringType()),
            T.StructField("image_id", T.StringType()),
            T.StructField("tile_rank", T.IntegerType()),
            T.StructField("features", T.ArrayType(T.FloatType())),
        ]
    ),
    "predictions": T.StructType(
        [
            T.StructField("model", T.StringType()),
            T.StructField("fold", T.IntegerType()),
            T.StructField("split", T.StringType()),
            T.StructField("bag", T.IntegerType()),
            T.StructField("image_id", T.StringType()),
            T.StructField("prediction_raw", T.DoubleType()),
            T.StructField("logits", T.ArrayType(T.DoubleType())),
        ]
    ),
    "train_history": T.StructType(
        [
            T.StructField("run", T.StringType()),
            T.StructField("fold", T.IntegerType()),
            T.StructField("step", T.IntegerType()),
            T.StructField("loss", T.DoubleType()),
            T.StructField("kappa_score", T.DoubleType()),
            T.StructField("val_loss", T.DoubleType()),
            T.StructField("val_kappa_score", T.DoubleType()),
            T.StructField("elapsed_time", T.IntegerType()),
            T.StructField("lr", T.DoubleType()),
            T.StructField("logged_at", T.TimestampType()),
        ]
    ),
    "checkpoint_files": T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("length", T.LongType()),
            T.StructField("modification_time", T.TimestampType()),
        ]
    ),
}


CSV_TABLES = {"slides", "patients", "marked_slides", "excluded_slides", "predictions", "checkpoint_files"}


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet``, or ``name.csv`` when only that exists."""
    parquet = os.path.join(root, f"{name}.parquet")
    csv = os.path.join(root, f"{name}.csv")
    if not path_exists(spark, parquet) and path_exists(spark, csv):
        return csv
    return parquet


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema, from Parquet or from CSV with a header row.

    CSV suits the flat tables (labels, patients, id lists, flat prediction and
    listing files); rows that do not fit the declared types fail the read.
    """
    path = table_path(spark, root, name)
    if path.endswith(".csv"):
        if name not in CSV_TABLES:
            raise ValueError(f"table {name} holds nested columns and cannot be read from CSV")
        schema = SCHEMAS[name]
        if name == "predictions":
            flat = T.StructType([f if f.name != "logits" else T.StructField("logits", T.StringType()) for f in schema])
            raw = spark.read.schema(flat).option("header", True).option("mode", "FAILFAST").csv(path)
            logits = F.when(
                F.col("logits").isNotNull() & (F.length("logits") > 0),
                F.from_json(F.col("logits"), T.ArrayType(T.DoubleType())),
            )
            return raw.withColumn("logits", logits).select(*[f.name for f in schema])
        return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """Lazy accessors for every input table under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
