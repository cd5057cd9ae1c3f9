"""Scoring samples with a supplied model, in Arrow batches.

The model is whatever the caller's factory builds: a function from a stacked
batch of samples, shape (n, height, width, channels), to one score per sample
(or one vector per sample). It is built once per task and fed
``batch_size`` samples at a time, so a network or any NumPy model runs where
the samples already are, without collecting them anywhere.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tilegrade.functions.raster import inverted
from tilegrade.operators.tiling import with_kernel_columns

DTYPES = {"uint8": np.uint8, "float32": np.float32, "float64": np.float64}


def _decode_samples(col: pa.Array) -> list[np.ndarray | None]:
    col = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
    valid = col.is_valid().to_pylist()
    h = col.field("height").to_pylist()
    w = col.field("width").to_pylist()
    c = col.field("channels").to_pylist()
    dtype = col.field("dtype").to_pylist()
    data = col.field("data")
    out: list[np.ndarray | None] = []
    for i in range(len(col)):
        if not valid[i] or data[i].as_buffer() is None:
            out.append(None)
            continue
        arr = np.frombuffer(data[i].as_buffer(), dtype=DTYPES[dtype[i] or "uint8"])
        out.append(arr.reshape(h[i], w[i], c[i]))
    return out


def block_encoder(side: int = 4, outputs: int = 8) -> Callable[[np.ndarray], np.ndarray]:
    """A small fixed encoder: means of ``side`` x ``side`` blocks per channel, one layer of set weights, no negatives.

    It needs no training, and a sample's vector does not depend on the rest of its batch.
    """

    def encode(batch: np.ndarray) -> np.ndarray:
        n, height, width, channels = batch.shape
        blocks = batch.reshape(n, side, height // side, side, width // side, channels).astype(np.float64)
        means = blocks.mean(axis=(2, 4)).reshape(n, -1)
        k, j = np.arange(1, means.shape[1] + 1), np.arange(1, outputs + 1)
        weights = (np.outer(k, j) % 13 - 6) / 10
        return np.maximum(0.0, (means[:, :, None] * weights).sum(axis=1))

    return encode


def score_samples(
    df: DataFrame,
    make_model: Callable[[], Callable[[np.ndarray], np.ndarray]],
    sample_col: str = "sample",
    output: str = "score",
    vector: bool = False,
    batch_size: int = 32,
    standardise: bool = False,
    keep_samples: bool = True,
) -> DataFrame:
    """Add ``output``: the supplied model's score (or vector, with ``vector``) for each sample raster.

    With ``standardise``, samples are stored tiles: their values are inverted, scaled and
    standardised with the row's ``norm_mean`` and ``norm_std`` before the model sees them.
    """
    built: list[Callable[[np.ndarray], np.ndarray]] = []  # filled by the first batch of a task

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        samples = _decode_samples(batch.column(sample_col))
        if standardise:
            stats = zip(batch.column("norm_mean").to_pylist(), batch.column("norm_std").to_pylist())
            samples = [None if x is None else (inverted(x) - m) / sd for x, (m, sd) in zip(samples, stats)]
        out: list = [None] * len(samples)
        idx = [i for i, s in enumerate(samples) if s is not None]
        if idx and not built:
            built.append(make_model())
        for start in range(0, len(idx), batch_size):
            chunk = idx[start : start + batch_size]
            preds = np.asarray(built[0](np.stack([samples[i] for i in chunk])))
            for i, p in zip(chunk, preds):
                out[i] = [float(v) for v in np.ravel(p)] if vector else float(p)
        return {output: out}

    kind = T.ArrayType(T.DoubleType()) if vector else T.DoubleType()
    return with_kernel_columns(df, compute, [T.StructField(output, kind)], drop=[] if keep_samples else [sample_col])
