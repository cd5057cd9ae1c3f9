"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run with period q and at least 12 words and two periods agrees with itself, q words on, for at
least 6 words. So the text's 6-grams are indexed, and each pair of equal ones in a document is a seed
on the diagonal of its lag, to be extended as far as the words agree.

Long periods guarantee longer overlaps: from lag 11 on, each doubling of the lag doubles the grams, of
which only every one that starts at a multiple of its length is needed as a seed. This bounds the
seeds by a few for each word and doubling, even in a text of one word. Extensions compare grams of
halving length, so they take a few steps however far they reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilegrade.llm.tables import map_batches, text_or_empty
from tilegrade.llm.words import WHITE_SPACE, mix, row_slices, text_bytes, word_hashes, word_spans

U = np.uint64
STEP = U(0x9E3779B97F4A7C15)
#: Words of the shortest run, and the overlap with itself that every run has.
LEAST_WORDS, GRAM = 12, 6

RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
RUN_FIELDS = ("start", "length", "period")


def joined(grams: np.ndarray, after: np.ndarray, by: int) -> np.ndarray:
    """Hashes of every gram and the one ``by`` words ``after`` it; near the end, where there is none, values of their own."""
    wide = mix(np.arange(len(grams), dtype=U) + (U(by) << U(40)))
    if by < len(grams):
        wide[:-by] = mix(grams[:-by] * STEP + after[by:])
    return wide


def repeated(grams: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The ``places`` whose gram stands at another of them too, by gram and then by place."""
    ordered = places[np.argsort(grams[places], kind="stable")]
    same = grams[ordered[1:]] == grams[ordered[:-1]]
    return ordered[np.concatenate((same, [False])) | np.concatenate(([False], same))] if len(ordered) else ordered


def seeds(grams: np.ndarray, ordered: np.ndarray, step: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of equal grams as (lag, first place): those ``low`` to ``high`` words apart whose first place is a multiple of ``step``."""
    stride = len(grams) + high + 1
    group = np.cumsum(np.concatenate(([0], grams[ordered[1:]] != grams[ordered[:-1]])))
    keys = group * stride + ordered
    first = np.flatnonzero(ordered % step == 0)
    begin, end = np.searchsorted(keys, keys[first] + low), np.searchsorted(keys, keys[first] + high, "right")
    counts = end - begin
    at = np.arange(counts.sum()) + np.repeat(begin - np.cumsum(counts) + counts, counts)
    start = np.repeat(ordered[first], counts)
    return ordered[at] - start, start


def diagonals(lag: np.ndarray, start: np.ndarray, step: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per lag, seeds that continue one another as one stretch: lag, begin, end. A seed that the lag's last one reaches isn't extended again."""
    order = np.lexsort((start, lag))
    lag, start = lag[order], start[order]
    new = np.ones(len(lag), bool)
    new[1:] = (lag[1:] != lag[:-1]) | (start[1:] != start[:-1] + step)
    last = np.append(new[1:], True)[: len(lag)]
    return lag[new], start[new], start[last] + length


def extended(lag: np.ndarray, begin: np.ndarray, end: np.ndarray, grams: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Stretches grown both ways while the words agree, by grams of the given lengths, the longest first."""
    for values, by in grams:
        end = end + by * (values[end] == values[end + lag])
        before = np.maximum(begin - by, 0)
        begin = begin - by * ((begin >= by) & (values[before] == values[before + lag]))
    return begin, end


def periodic_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs in rows of word hashes, as start, end and period, by start and period.

    ``first`` has each row's first word, and the number of words. No run crosses rows.
    """
    own = np.append(words, U(0))
    own = mix(own + np.repeat(np.arange(len(first), dtype=U), np.diff(first, append=len(own))) * STEP)
    pairs = joined(own, own, 1)
    levels, length = [joined(joined(pairs, pairs, 2), pairs, 4)], GRAM
    places, found = repeated(levels[0], np.arange(max(len(words) - GRAM + 1, 0))), []

    # Short lags: every place is a seed, so that the seeds reach as far as the words agree.
    low, high = 1, 2 * GRAM - 2
    lag, begin, end = diagonals(*seeds(levels[0], places, 1, low, high), 1, GRAM)
    found.append((begin, end + lag, lag))
    while len(places):
        low, high = high + 1, 2 * high + 2
        lag, begin, end = diagonals(*seeds(levels[-1], places, length, low, high), length, length)
        shorter = [(levels[i], GRAM << i) for i in reversed(range(len(levels) - 1))]
        begin, end = extended(lag, begin, end, [*shorter, *[(own, 1)] * (GRAM - 1)])
        found.append((begin, end + lag, lag))
        held = np.zeros(len(own) + length, bool)
        held[places] = True
        levels.append(joined(levels[-1], levels[-1], length))
        places = repeated(levels[-1], np.sort(places[held[places + length]]))
        length *= 2

    start, end, period = (np.concatenate(parts) for parts in zip(*found, strict=True))
    keep = np.flatnonzero(end - start >= np.maximum(LEAST_WORDS, 2 * period))
    keep = keep[np.lexsort((period[keep], end[keep], start[keep]))]
    # A run also agrees with itself at multiples of its period: the least lag of a stretch is its period.
    keep = keep[np.diff(start[keep], prepend=-1).astype(bool) | np.diff(end[keep], prepend=-1).astype(bool)]
    keep = keep[np.lexsort((period[keep], start[keep]))]
    return start[keep], end[keep], period[keep]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find every periodic run of each whole text, and keep one period of it.

    Words are what stands between spaces and ``\\t`` to ``\\r``. A run is a stretch of at least 12
    words and two periods in which words one period apart are the same, and which no neighbouring
    word continues; its period is the smallest such distance. Returns one row per row of ``docs``:
    ``doc_id``, ``n_words``, ``runs`` (``start`` counted in words from 0, ``length``, ``period``; by
    start and period) and ``text``, the words that no run repeats, joined by single spaces.

    Null and empty texts have no words and no runs, repeated rows are answered each, other columns
    are not read, and an empty table gives an empty result. Work grows with the length of a text
    and its logarithm, whatever the text repeats.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1), lower=False)
            for low, high in row_slices(offsets):
                part, own = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
                begins, ends, first = word_spans(part, own, WHITE_SPACE)
                start, end, period = periodic_runs(word_hashes(part, begins, ends), first)
                change = np.zeros(len(begins) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, end, -1)
                again, row = np.cumsum(change) > 0, np.searchsorted(first, start, "right") - 1
                texts, raw = [], part.tobytes()
                for i in range(high - low):
                    words = raw[own[i] : own[i + 1]].split()
                    drop = again[first[i] : first[i + 1]]
                    texts.append(b" ".join([word for word, gone in zip(words, drop.tolist(), strict=True) if not gone] if drop.any() else words))
                runs = pa.StructArray.from_arrays([pa.array(start - first[row]), pa.array(end - start), pa.array(period)], RUN_FIELDS)
                cuts = pa.array(np.searchsorted(row, np.arange(high - low + 1)).astype(np.int32))
                columns = [batch.column(0)[low:high], pa.array(np.diff(first)), pa.ListArray.from_arrays(cuts, runs), pa.array(texts, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "text"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")), work, RUNS)
