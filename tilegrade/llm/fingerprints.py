"""Document fingerprints: bottom-k sketches of shingle hashes."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilegrade.llm.tables import map_batches, text_or_empty
from tilegrade.llm.words import WHITE_SPACE, row_slices, shingle_hashes, text_bytes, word_hashes, word_spans

SKETCH_SIZE = 128
HASH_BYTES = 5
HASHES = float(1 << 8 * HASH_BYTES)


def sketch(hashes: np.ndarray, size: int = SKETCH_SIZE) -> np.ndarray:
    """The ``size`` smallest distinct values of the hashes' leading bits, in order."""
    values = hashes >> np.uint64(64 - 8 * HASH_BYTES)
    if len(values) > 4 * size:
        least = np.unique(np.partition(values, 2 * size)[: 2 * size])
        if len(least) >= size:
            return least[:size]
    return np.unique(values)[:size]


def merge(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of two parts taken together."""
    return np.union1d(a, b)[:size]


def distinct_count(a: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """The estimated number of distinct shingles behind a sketch; exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) / ((float(a[size - 1]) + 1) / HASHES)


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """The estimated share of all shingles that both have; 1 for two empty sketches."""
    both = merge(a, b, size)
    return float(np.isin(both, a, assume_unique=True)[np.isin(both, b, assume_unique=True)].sum() / len(both)) if len(both) else 1.0


def containment(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """The estimated share of the first one's shingles that the second has too; 1 if it has none."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b, size) * distinct_count(merge(a, b, size), size)
    return min(1.0, shared / distinct_count(a, size))


def to_text(a: np.ndarray) -> str:
    """A sketch as base64, ``HASH_BYTES`` little-endian bytes a hash."""
    return base64.b64encode(a.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    """The sketch that ``to_text`` wrote."""
    data = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, HASH_BYTES)
    return np.pad(data, ((0, 0), (0, 8 - HASH_BYTES))).copy().view("<u8").ravel()


def sketches(texts: pa.Array, size: int = SKETCH_SIZE) -> list[np.ndarray]:
    """The sketch of each text's five-word shingles, letters A-Z in lower case."""
    data, offsets = text_bytes(texts)
    found = []
    for low, high in row_slices(offsets):
        part = data[offsets[low] : offsets[high]]
        begin, end, first = word_spans(part, offsets[low : high + 1] - offsets[low], WHITE_SPACE)
        hashes, at = shingle_hashes(word_hashes(part, begin, end), first)
        found += [sketch(hashes[at[i] : at[i + 1]], size) for i in range(high - low)]
    return found


def fingerprint(docs: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` of each whole text, as text.

    Equal texts have equal fingerprints; null and empty texts have the empty one. Repeated rows
    give repeated results, and other columns are not read.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(to_text, sketches(batch.column(1), size)), pa.string())], ["doc_id", "fingerprint"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")), work, "doc_id long, fingerprint string")


def _bucket(bounds: list[int], key: Column) -> Column:
    """How many of the ascending ``bounds`` are at most ``key``, by binary search."""
    if not bounds:
        return F.lit(0)
    cuts = F.lit(bounds)

    def halve(state: Column, _: Column) -> Column:
        middle = F.floor((state["low"] + state["high"]) / 2).cast("int")
        right = (state["low"] < state["high"]) & (F.get(cuts, middle) <= key)
        return F.struct(F.when(right, middle + 1).otherwise(state["low"]).alias("low"), F.when(right, state["high"]).otherwise(middle).alias("high"))

    start = F.struct(F.lit(0).alias("low"), F.lit(len(bounds)).alias("high"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(len(bounds).bit_length())), start, halve, lambda s: s["low"])


def with_next_text(docs: DataFrame) -> DataFrame:
    """Deal whole texts out in runs of neighbouring ids: ``run``, ``guard``, ``doc_id``, ``text``, in order.

    Each run ends with a guard, a copy of the first row of the following run, so every row but the
    guards is followed by the text with the next doc_id (the last by the first). The bounds of the
    runs come from the ids alone, and there are a few for each shuffle partition.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids, runs = docs.select(F.col("doc_id").cast("long").alias("doc_id")), 4 * parts
    bounds = ids.agg(F.percentile_approx("doc_id", [i / runs for i in range(1, runs)], 100 * runs)).first()[0] or []
    run = _bucket(sorted(set(bounds)), F.col("doc_id"))
    firsts = sorted(tuple(row) for row in ids.where("doc_id is not null").groupBy(run.alias("run")).agg(F.min("doc_id")).collect())
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")).withColumn("run", run)
    last_run = F.lit(firsts[-1][0] if firsts else 0)
    texts = texts.withColumn("run", F.when(F.col("doc_id").isNull(), last_run).otherwise(F.col("run")))
    first_ids = F.lit([dict(firsts).get(i) for i in range(len(set(bounds)) + 1)]) if firsts else F.array(F.lit(None).cast("long"))
    earlier = F.lit([before.get(dict(firsts).get(i), 0) for i in range(len(set(bounds)) + 1)])
    own = F.struct(F.col("run"), F.lit(False).alias("guard"))
    guard = F.struct(F.get(earlier, F.col("run")).cast("int").alias("run"), F.lit(True).alias("guard"))
    places = F.when(F.get(first_ids, F.col("run")) == F.col("doc_id"), F.array(own, guard)).otherwise(F.array(own))
    dealt = texts.withColumn("place", F.explode(places)).select("place.*", "doc_id", "text")
    return dealt.repartition(parts, "run").sortWithinPartitions("run", "guard", F.col("doc_id").asc_nulls_last(), "text")


COMPARED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def compare_with_edits(docs: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprint every whole text and an edited one, and estimate how alike they are.

    The edited text has its last quarter of characters replaced by as many (or all) from the start
    of the document with the next doc_id; after the last comes the first. Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, both fingerprints, and the resemblance of the text to its edited
    version and to the next document.

    Texts move once, in runs of neighbouring ids that tasks stream through. Null texts count as
    empty, null ids come last, and rows that repeat an id are neighbours in the order of their texts.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_sketch = None, None
        for batch in batches:
            runs, guards, ids, texts = (batch.column(i).to_pylist() for i in range(4))
            marks = sketches(batch.column(3), size)
            if held:
                runs, guards, ids, texts = ([a, *b] for a, b in zip(held, (runs, guards, ids, texts), strict=True))
                marks = [held_sketch, *marks]
            held, held_sketch = (runs[-1], guards[-1], ids[-1], texts[-1]), marks[-1]
            rows = [i for i in range(len(ids) - 1) if not guards[i]]
            edited = [texts[i][: len(texts[i]) - len(texts[i]) // 4] + texts[i + 1][: len(texts[i]) // 4] for i in rows]
            others = sketches(pa.array(edited, pa.large_string()), size)
            columns = [
                pa.array([ids[i] for i in rows], pa.int64()),
                pa.array([len(texts[i]) for i in rows], pa.int64()),
                pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
                pa.array([to_text(marks[i]) for i in rows], pa.string()),
                pa.array(map(to_text, others), pa.string()),
                pa.array([resemblance(marks[i], other, size) for i, other in zip(rows, others, strict=True)], pa.float64()),
                pa.array([resemblance(marks[i], marks[i + 1], size) for i in rows], pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in COMPARED.split(", ")])

    return map_batches(with_next_text(docs), work, COMPARED)
