"""Passages that occur more than once: windows of words, found by a count-min sketch and then counted exactly.

Every window is represented by an anchor, its least-hashed 8-gram. Equal windows have equal anchors at
the same distance from their start, so windows with different starts never share an anchor's place
and an anchor occurs at least as often as each of its windows. A first pass sketches how often
anchors occur: tasks count cells of the sketch, and the counts are merged slice by slice into one bit
per cell, whether it was met twice. A window whose anchor has a cell met once is unique. A second
pass groups the others exactly, by 96 bits of hash.

A task passes each distinct window on once, and settles those that it has itself met twice. So a
passage that stands in a third of all texts weighs as much as the number of batches that hold it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilegrade.llm.tables import map_batches, text_or_empty
from tilegrade.llm.words import WHITE_SPACE, mix, row_slices, text_bytes, word_hashes, word_spans

U = np.uint64
STEP = U(0x9E3779B97F4A7C15)
WINDOW_WORDS, ANCHOR_WORDS = 35, 8
#: Rows of the sketch, its cells per byte of text, and as powers of two its most cells and the cells of a slice.
#: A larger input fills the cells further, which sends more windows to the exact count but changes no result.
SKETCH_ROWS, CELLS_PER_BYTE, MOST_CELLS, SLICE_CELLS = 2, 1 / 16, 31, 22
#: Words that a task settles together, and bytes of text whose windows one group counts.
BATCH_WORDS, SHARD_BYTES = 2_000_000, 32 << 20

CELLS = "slice int, once binary, more binary"
WINDOWS = "shard long, batch long, hashes binary, checks binary, places binary, doc_ids array<long>, keys array<long>, firsts binary"
COVERED = "doc_id long, key long, covered array<int>"


def batch_of(schema: str, *values) -> pa.RecordBatch:
    """One row of binary, long and array values, or one array per column, named as in ``schema``."""
    names = [field.split()[0] for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([v if isinstance(v, pa.Array) else pa.array([v]) for v in values], names)


def wider(grams: np.ndarray, held: int, wanted: int) -> np.ndarray:
    """Hashes of runs of ``wanted`` words from those of ``held``, by joining two that meet or overlap."""
    while held < wanted:
        by = min(held, wanted - held)
        grams, held = mix(grams[:-by] * STEP + grams[by:]) if len(grams) > by else grams[:0], held + by
    return grams


def window_anchors(words: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start of every window inside a row, its anchor's place, and the hashes of all 8-grams."""
    grams = wider(words, 1, ANCHOR_WORDS)
    least, held, wanted = grams >> U(32) << U(32) | np.arange(len(grams), dtype=U), 1, window - ANCHOR_WORDS + 1
    while held < wanted:  # the leftmost of equal hashes, as places are in the low bits
        by = min(held, wanted - held)
        least, held = np.minimum(least[:-by], least[by:]) if len(least) > by else least[:0], held + by
    counts = np.maximum(np.diff(first) - window + 1, 0)
    starts = np.arange(counts.sum()) + np.repeat(first[:-1] - np.cumsum(counts) + counts, counts)
    return starts, (least[starts] & U(0xFFFFFFFF)).astype(np.int64), grams


def cells_of(anchors: np.ndarray, row: int, cells: int) -> np.ndarray:
    """The cell of each anchor in one row of a sketch that has ``cells`` in all."""
    width = cells // SKETCH_ROWS
    return (mix(anchors ^ U(row + 1)) % U(width)).astype(np.int64) + row * width


def texts_of(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows: their range, the hashes of all words, and each row's first word."""
    data, offsets = text_bytes(batch.column("text"), lower=False)
    for low, high in row_slices(offsets):
        part = data[offsets[low] : offsets[high]]
        begin, end, first = word_spans(part, offsets[low : high + 1] - offsets[low], WHITE_SPACE)
        yield low, high, word_hashes(part, begin, end), first


def sketch_anchors(docs: DataFrame, window: int, cells: int) -> np.ndarray:
    """One bit per cell of the sketch: whether anchors met it more than once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def slices() -> Iterator[pa.RecordBatch]:
            anchors = np.concatenate(held)
            held.clear()
            met, counts = np.unique(np.concatenate([cells_of(anchors, row, cells) for row in range(SKETCH_ROWS)]), return_counts=True)
            cuts = np.searchsorted(met, np.arange(0, cells + 1, min(cells, 1 << SLICE_CELLS)))
            for number, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if low < high:
                    own, once = (met[low:high] & ((1 << SLICE_CELLS) - 1)).astype("<u4"), counts[low:high] == 1
                    yield batch_of(CELLS, pa.array([number], pa.int32()), own[once].tobytes(), own[~once].tobytes())

        for batch in batches:
            for _, _, words, first in texts_of(batch):
                _, anchor, grams = window_anchors(words, first, window)
                held.append(grams[anchor[np.diff(anchor, prepend=-1) != 0]])
                if sum(map(len, held)) >= BATCH_WORDS:
                    yield from slices()
        if sum(map(len, held)):
            yield from slices()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, more = np.zeros(1 << SLICE_CELLS, bool), np.zeros(1 << SLICE_CELLS, bool)
        for batch in batches:
            for single, several in zip(batch.column("once").to_pylist(), batch.column("more").to_pylist(), strict=True):
                own = np.frombuffer(single, "<u4")
                more[own] |= once[own]
                once[own] = True
                more[np.frombuffer(several, "<u4")] = True
        yield batch_of("slice int, bits binary", batch.column("slice")[:1], np.packbits(more).tobytes())

    merged = map_batches(docs, count, CELLS).groupBy("slice").applyInArrow(merge, "slice int, bits binary").toArrow()
    bits = np.zeros((-(-cells >> SLICE_CELLS), 1 << SLICE_CELLS - 3), np.uint8)
    for number, packed in zip(merged["slice"].to_pylist(), merged["bits"].to_pylist(), strict=True):
        bits[number] = np.frombuffer(packed, np.uint8)
    return bits.ravel()


def grouped(hashes: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal windows together, and whether each starts a new group."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    if (same & (checks[order[1:]] != checks[order[:-1]])).any():
        order = np.lexsort((checks, hashes))
        same = (hashes[order[1:]] == hashes[order[:-1]]) & (checks[order[1:]] == checks[order[:-1]])
    return order, np.append(True, ~same)[: len(order)]


def repeated_windows(docs: DataFrame, window: int, bits: np.ndarray, cells: int, shards: int) -> DataFrame:
    """Rows with words in repeated windows: ``covered`` holds the first and the end of each stretch of such words."""
    sketch = docs.sparkSession.sparkContext.broadcast(bits)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        windows: list[tuple] = []
        words = 0

        def settled() -> Iterator[pa.RecordBatch]:
            hashes, checks, places = (np.concatenate(parts) for parts in zip(*windows, strict=True))
            order, new = grouped(hashes, checks)
            sizes = np.diff(np.append(np.flatnonzero(new), len(order)))
            known = places[order[np.repeat(sizes > 1, sizes)]].astype("<u4")
            lone = np.repeat(sizes, sizes)[new] == 1
            distinct = order[new]
            # The place of a window that this batch has met twice isn't asked for.
            asked = np.where(lone, places[distinct], np.iinfo(np.uint32).max).astype("<u4")
            cuts = np.searchsorted(hashes[distinct], np.array([(s << 64) // shards for s in range(shards)], U))
            for shard, (low, high) in enumerate(zip(cuts, np.append(cuts[1:], len(distinct)), strict=True)):
                if low < high:
                    own = distinct[low:high]
                    yield batch_of(WINDOWS, shard, number, hashes[own].tobytes(), checks[own].tobytes(), asked[low:high].tobytes(), *[pa.nulls(1, pa.list_(pa.int64()))] * 2, pa.nulls(1, pa.binary()))
            doc_ids, keys, firsts = zip(*rows, strict=True)
            ids, names = (pa.array([pa.concat_arrays(column).to_pylist()], pa.list_(pa.int64())) for column in (doc_ids, keys))
            firsts = np.append(np.concatenate(firsts), words).astype("<u4")
            yield batch_of(WINDOWS, -1 - number, number, *[pa.nulls(1, pa.binary())] * 2, known.tobytes(), ids, names, firsts.tobytes())

        for batch in batches:
            for low, high, own, first in texts_of(batch):
                starts, anchor, grams = window_anchors(own, first, window)
                likely = np.ones(len(grams), bool)
                for row in range(SKETCH_ROWS):
                    cell = cells_of(grams, row, cells)
                    likely &= (sketch.value[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
                starts = starts[likely[anchor]]
                whole = wider(grams, ANCHOR_WORDS, window)[starts]
                windows.append((whole, (mix(whole ^ grams[starts]) >> U(32)).astype("<u4"), starts + words))
                rows.append((batch.column("doc_id")[low:high], batch.column("key")[low:high], first[:-1] + words))
                words += len(own)
                if words >= BATCH_WORDS:
                    yield from settled()
                    rows, windows, words, number = [], [], 0, number + 1
        if rows:
            yield from settled()

    def elsewhere(table: pa.Table) -> pa.Table:
        """The windows of a shard that several batches hold, by batch; what a batch knows itself passes through."""
        if table["shard"][0].as_py() < 0:
            return table.select(["batch", "places", "doc_ids", "keys", "firsts"])
        hashes, checks, places = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in (("hashes", U), ("checks", "<u4"), ("places", "<u4")))
        batch = np.repeat(table["batch"].to_numpy(), [len(part) // 4 for part in table["places"].to_pylist()])
        order, new = grouped(hashes, checks)
        sizes = np.diff(np.append(np.flatnonzero(new), len(order)))
        told = order[np.repeat(sizes > 1, sizes)]
        told = np.sort(told[places[told] != np.iinfo(np.uint32).max])
        cuts = np.flatnonzero(np.diff(batch[told], prepend=-1))
        parts = [part.tobytes() for part in np.split(places[told], cuts[1:])][: len(cuts)]
        lists = pa.nulls(len(cuts), pa.list_(pa.int64()))
        return pa.table([pa.array(batch[told][cuts]), pa.array(parts, pa.binary()), lists, lists, pa.nulls(len(cuts), pa.binary())], ["batch", "places", "doc_ids", "keys", "firsts"])

    def stretches(table: pa.Table) -> pa.Table:
        """Per row of a batch, the words that its repeated windows cover."""
        own = next(i for i, firsts in enumerate(table["firsts"].to_pylist()) if firsts is not None)
        firsts = np.frombuffer(table["firsts"][own].as_py(), "<u4").astype(np.int64)
        places = np.frombuffer(b"".join(table["places"].to_pylist()), "<u4").astype(np.int64)
        change = np.zeros(int(firsts[-1]) + 1, np.int64)
        np.add.at(change, places, 1)
        np.add.at(change, places + window, -1)
        inside = np.cumsum(change)[:-1] > 0
        # Stretches of neighbouring rows may touch, so each row's first word starts anew.
        turns = np.diff(inside, prepend=False)
        turns[firsts[:-1][firsts[:-1] < firsts[-1]]] = True
        begin = np.flatnonzero(turns)
        end = np.append(begin[1:], len(inside))
        begin, end = begin[inside[begin]], end[inside[begin]]
        row = np.searchsorted(firsts, begin, "right") - 1
        edges = np.stack([begin - firsts[row], end - firsts[row]], 1).ravel()
        some, at = np.unique(row, return_index=True)
        covered = pa.ListArray.from_arrays(pa.array(np.append(2 * at, len(edges)).astype(np.int32)), pa.array(edges.astype(np.int32)))
        taken = pa.array(some)
        return pa.table([table["doc_ids"][own].values.take(taken), table["keys"][own].values.take(taken), covered], ["doc_id", "key", "covered"])

    sent = map_batches(docs, candidates, WINDOWS)
    told = sent.groupBy("shard").applyInArrow(elsewhere, "batch long, places binary, doc_ids array<long>, keys array<long>, firsts binary")
    return told.groupBy("batch").applyInArrow(stretches, COVERED)


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also stand anywhere else.

    Words are what stands between spaces and ``\\t`` to ``\\r``, compared as they are. All occurrences
    of a repeated passage go, the first one too, and one that overlaps itself counts as repeated.
    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the
    words that stay, joined by single spaces. ``window`` is at least 8.

    Null and empty texts have no words, texts shorter than a window stay whole, rows repeated with
    their doc_id repeat each other's passages, a null doc_id is a document like others, other
    columns are not read, and an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")).withColumn("key", F.xxhash64("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    cells = 1 << min(MOST_CELLS, max(SLICE_CELLS, math.ceil(math.log2(size * CELLS_PER_BYTE + 1))))
    bits = sketch_anchors(texts, window, cells)
    found = repeated_windows(texts, window, bits, cells, -(-size // SHARD_BYTES) or 1).dropDuplicates(["doc_id", "key"])
    found = found.select(F.col("doc_id").alias("_id"), F.col("key").alias("_key"), "covered")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, covered in zip(batch.column("text").to_pylist(), batch.column("covered").to_pylist(), strict=True):
                words = text.encode().split()
                counts.append(len(words))
                edges = [0, *(covered or []), len(words)]
                stay = [word for low, high in zip(edges[::2], edges[1::2], strict=True) for word in words[low:high]]
                removed.append(len(words) - len(stay))
                kept.append(b" ".join(stay).decode())
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    same = texts["doc_id"].eqNullSafe(found["_id"]) & (texts["key"] == found["_key"])
    return map_batches(texts.join(found, same, "left").select("doc_id", "text", "covered"), remove, "doc_id long, n_words long, n_removed long, text string")
