"""Size checks before broadcasting, and running of Python kernels on workers in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest row count we broadcast for a key-only or per-slide side table. Such a
# side is at most a few tens of bytes per row, so this keeps a broadcast under
# roughly 100 MB; above it the join falls back to a shuffle join.
BROADCAST_ROW_LIMIT = 2_000_000

# Bytes of rows that a raster kernel gets or gives at a time, about. A batch always holds at
# least one row, so a slide larger than this comes alone.
BATCH_BYTES = 8 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so a large side costs no more
    than a short scan before it is joined by shuffle instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def ship_package() -> None:
    """Pickle this package's functions by value, so Python workers need not import it."""
    import tilegrade
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(tilegrade)
    except ValueError:
        pass


def map_rasters(
    df: DataFrame, kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType | str
) -> DataFrame:
    """``df.mapInArrow`` for rows that hold images, a few megabytes of them in a worker at a time.

    Spark's own limit is 64 MB a batch, which every worker holds several times over. The limit
    can only be set on the session, where a value that the caller has set stays as it is.
    """
    ship_package()
    conf = df.sparkSession.conf
    conf.set(BATCH_SETTING, conf.get(BATCH_SETTING, str(BATCH_BYTES)))
    return df.mapInArrow(kernel, schema)
