"""Near copies among slides, whichever way they are turned or flipped.

Slides are compared by pixels only where sums allow a match. The ink of an image's rings, from its
border inwards, is the same for all eight orientations, and the sums of two copies differ by no more
than their pixels do. So copies have the same sides, lie in neighbouring cells of a grid of ring sums,
and have close sums in every ring: these conditions lose no copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilegrade.functions.sizing import map_rasters
from tilegrade.operators.tiling import decode_rasters, with_kernel_columns
from tilegrade.session import materialize

WHITE, RINGS = 255, 4
TOLERANCE = 5.0


def orientations(image: np.ndarray) -> Iterator[np.ndarray]:
    """The image turned and flipped in all eight ways."""
    for turned in (image, image.transpose(1, 0, 2)):
        for rows in (slice(None), slice(None, None, -1)):
            for columns in (slice(None), slice(None, None, -1)):
                yield turned[rows, columns]


def ring_ink(image: np.ndarray) -> np.ndarray:
    """The sum of 255 - v in each of four rings of equal width, per channel, as one row."""
    height, width, channels = image.shape
    rows, columns = (np.minimum(np.arange(n), np.arange(n)[::-1]) for n in (height, width))
    ring = np.minimum(np.minimum.outer(rows, columns) * 2 * RINGS // min(height, width), RINGS - 1).ravel()
    ink = (WHITE - image.astype(np.int64)).reshape(-1, channels)
    return np.stack([np.bincount(ring, ink[:, c], RINGS) for c in range(channels)], 1).ravel()


def are_copies(a: np.ndarray, b: np.ndarray, tolerance: float = TOLERANCE) -> bool:
    """Whether some orientation of ``b`` differs from ``a`` by ``tolerance`` at most, on average where either isn't white."""
    a, inked = a.astype(np.int16), (a != WHITE).any(axis=2)
    for other in orientations(b):
        if other.shape == a.shape:
            either = inked | (other != WHITE).any(axis=2)
            count = int(either.sum()) * a.shape[2]
            if count and int(np.abs(a - other).sum()) <= tolerance * count:
                return True
    return False


def describe_slides(images: DataFrame) -> DataFrame:
    """Per slide: its sides and channels, a digest equal for all its orientations, its pixels that aren't white, and ring sums."""

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {"shape": [], "digest": [], "inked": [], "ink": []}
        for image in decode_rasters(batch.column("image")):
            if image is None or not image.size:
                for values in out.values():
                    values.append(None)
                continue
            short, long = sorted(image.shape[:2])
            out["shape"].append([short, long, image.shape[2]])
            out["digest"].append(min(hashlib.sha256(repr(way.shape).encode() + way.tobytes()).hexdigest() for way in orientations(image)))
            out["inked"].append(int((image != WHITE).any(axis=2).sum()))
            out["ink"].append(ring_ink(image).tolist())
        return out

    fields = [
        T.StructField("shape", T.ArrayType(T.IntegerType())),
        T.StructField("digest", T.StringType()),
        T.StructField("inked", T.LongType()),
        T.StructField("ink", T.ArrayType(T.DoubleType())),
    ]
    return with_kernel_columns(images.select("image_id", "image"), compute, fields, drop=["image"])


def copy_links(images: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Links (a, b) between slides (image_id, image) that are copies, enough to join all that are.

    Two slides are copies when one, turned or flipped in any way, has the other's sides and differs
    from it by ``tolerance`` or less, on average over the values of pixels that aren't white in both.
    White slides, null and empty images are nobody's copy. Slides with equal pixels are linked to the
    smallest id among them, and only that one is compared with others.
    """
    slides = materialize(describe_slides(images).where("inked > 0"))
    first = slides.groupBy("digest").agg(F.min("image_id").alias("first"))
    equal = slides.join(first, "digest").where("image_id > first").selectExpr("first a", "image_id b")
    lone = slides.join(first, slides["image_id"] == first["first"], "left_semi")

    # Ink of the outer and of the inner rings, in mean values of the image: copies differ by the tolerance at most.
    pixels = F.element_at("shape", 1).cast("double") * F.element_at("shape", 2) * F.element_at("shape", 3)
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda sum_, value: sum_ + value)
    half = F.size("ink") / 2
    parts = [total(F.slice("ink", F.lit(1), half.cast("int"))) / pixels, total(F.slice("ink", (half + 1).cast("int"), half.cast("int"))) / pixels]
    width = 2 * tolerance + 1e-9
    cells = lambda value: F.sequence(F.floor((value - tolerance) / width), F.floor((value + tolerance) / width))
    own = lone.select("*", *[F.floor(part / width).alias(name) for part, name in zip(parts, ("outer", "inner"), strict=True)])
    near = lone.select("*", F.explode(cells(parts[0])).alias("outer")).select("*", F.explode(cells(parts[1])).alias("inner"))

    apart = total(F.zip_with("a.ink", "b.ink", lambda x, y: F.abs(x - y)))
    most = tolerance * F.element_at("a.shape", 3) * F.least(F.element_at("a.shape", 1) * F.element_at("a.shape", 2), F.col("a.inked") + F.col("b.inked"))
    same = [F.col(f"a.{name}") == F.col(f"b.{name}") for name in ("shape", "outer", "inner")]
    likely = near.alias("a").join(own.alias("b"), [*same, F.col("a.image_id") < F.col("b.image_id"), apart <= most])
    likely = materialize(likely.select(F.col("a.image_id").alias("a"), F.col("b.image_id").alias("b")))

    pixels_of = lambda name: images.select(F.col("image_id").alias(name), F.col("image").alias(f"image_{name}"))
    both = likely.join(pixels_of("a"), "a").join(pixels_of("b"), "b")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rasters = zip(decode_rasters(batch.column("image_a")), decode_rasters(batch.column("image_b")), strict=True)
            keep = pa.array([are_copies(a, b, tolerance) for a, b in rasters], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)

    return equal.union(map_rasters(both.select("a", "b", "image_a", "image_b"), verify, "a string, b string"))
