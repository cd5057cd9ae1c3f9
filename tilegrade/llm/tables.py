"""Reading input tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilegrade.functions.sizing import ship_package
from tilegrade.session import shared_dir


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Cuts lineage as a checkpoint does, but stays columnar, so later steps read only the columns
    they use and a lost executor costs no recomputation. Every call writes a new folder,
    ``llm-tables/<application>/<random>``; an application's folder can go once it has ended.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/llm-tables/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema
) -> DataFrame:
    """``df.mapInArrow`` for workers that need not have this package installed."""
    ship_package()
    return df.mapInArrow(function, schema)


def text_or_empty(column: str = "text"):
    """The text column with nulls read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``kept``, repeated rows once, columns as they were."""
    ids = kept.select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_kept_id"]), "left_semi").dropDuplicates(["doc_id", "text"])
