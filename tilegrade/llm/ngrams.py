"""Language-model scores from a log-frequency Bloom filter of word pairs.

The filter holds each pair of neighbouring words once for every power of two that its count reaches,
so a pair's count is read back, rounded down to a power of two, by probing level after level until
one is missing. Words are counted exactly. Everything about a word (its count, and the pairs that
end with it) is in one shard, chosen by its hash. Shards are broadcast together while they fit into
a fixed size; more of them take further passes over the texts, one after the other, whose sums add up
to the same scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilegrade.llm.tables import map_batches, stored, text_or_empty
from tilegrade.llm.words import WHITE_SPACE, mix, row_slices, text_bytes, word_hashes, word_spans

U = np.uint64
#: The token that ends every text, and stands before its first word.
END = U(0x5EED)
BITS_PER_ENTRY, PROBES = 10, 5
#: Weight of the single-word estimate, in counts of the word before.
PRIOR = 2000.0
#: Bytes of shards that are broadcast at once.
BROADCAST_BYTES = 256 << 20
#: Documents that a shard stands for, about.
SHARD_DOCUMENTS = 4096
#: Tokens that a task counts before it passes the counts on.
COUNTED_TOKENS = 8_000_000

PARTS = "shard int, words binary, word_counts binary, pairs binary, pair_counts binary"
SHARDS = "shard int, words binary, counts binary, bits binary, tokens long, size long"


def tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of rows: all tokens' hashes, the hash of the token before each, and each row's first token."""
    data, offsets = text_bytes(texts)
    for low, high in row_slices(offsets):
        part = data[offsets[low] : offsets[high]]
        begin, end, first = word_spans(part, offsets[low : high + 1] - offsets[low], WHITE_SPACE)
        starts = first + np.arange(len(first))
        own = np.full(starts[-1], END)
        is_word = np.ones(len(own), bool)
        is_word[starts[1:] - 1] = False
        own[is_word] = word_hashes(part, begin, end)
        yield own, np.concatenate(([END], own[:-1])), starts


def pair_keys(before: np.ndarray, own: np.ndarray, bits: int) -> np.ndarray:
    """A hash of two neighbouring words whose leading bits are the second one's, so both fall into its shard."""
    rest = mix(before * U(0x9E3779B97F4A7C15) + own) >> U(bits)
    return own >> U(64 - bits) << U(64 - bits) | rest


def counted(values: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values and their number or summed weight."""
    if weights is None:
        return np.unique(values, return_counts=True)
    order = np.argsort(values, kind="stable")
    starts = np.flatnonzero(np.concatenate(([True], values[order][1:] != values[order][:-1]))) if len(values) else order
    return values[order][starts], np.add.reduceat(weights[order], starts) if len(starts) else weights


def probe_places(keys: np.ndarray, level: int, base: np.ndarray, size: np.ndarray, probe: int) -> np.ndarray:
    """The bit that one probe for the keys at a level looks at, in filters of ``size`` bits that start at ``base``."""
    return base + (mix(keys + U(level * PROBES + probe)) % size.astype(U)).astype(np.int64)


def build_shard(table: pa.Table) -> pa.Table:
    """Add up what tasks counted for one shard, and fill its filter."""

    def joined(name: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), kind)

    words, counts = counted(joined("words", "<u8"), joined("word_counts", "<u4").astype(np.int64))
    pairs, often = counted(joined("pairs", "<u8"), joined("pair_counts", "<u4").astype(np.int64))
    levels = np.frexp(often.astype(float))[1]  # 1 for a pair seen once
    size = max(64, -(-BITS_PER_ENTRY * int(levels.sum()) // 64) * 64)
    bits = np.zeros(size, np.uint8)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys = pairs[levels >= level]
        for probe in range(PROBES):
            bits[probe_places(keys, level, np.zeros(1, np.int64), np.array([size]), probe)] = 1
    packed = [words.tobytes(), counts.astype("<i8").tobytes(), np.packbits(bits).tobytes()]
    columns = [table["shard"][:1].to_pylist(), *[[part] for part in packed], [int(counts.sum())], [sum(map(len, packed))]]
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
    return pa.table([pa.array(*c) for c in zip(columns, kinds, strict=True)], [f.split()[0] for f in SHARDS.split(", ")])


def count_shards(docs: DataFrame, bits: int) -> DataFrame:
    """The shards of a model of all texts: ``2 ** bits`` at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def parts() -> Iterator[pa.RecordBatch]:
            own, before = (np.concatenate(arrays) for arrays in zip(*held, strict=True))
            words, word_counts = counted(own)
            pairs, pair_counts = counted(pair_keys(before, own, bits))
            edges = np.arange(1 << bits, dtype=U) << U(64 - bits)
            cuts = [np.append(np.searchsorted(keys, edges), len(keys)) for keys in (words, pairs)]
            for shard in range(1 << bits):
                (a, b), (c, d) = ((cut[shard], cut[shard + 1]) for cut in cuts)
                if a < b:
                    values = (words[a:b], word_counts[a:b].astype("<u4"), pairs[c:d], pair_counts[c:d].astype("<u4"))
                    columns = [pa.array([shard], pa.int32()), *[pa.array([v.tobytes()], pa.binary()) for v in values]]
                    yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in PARTS.split(", ")])
            held.clear()

        for batch in batches:
            for own, before, _ in tokens(batch.column(0)):
                held.append((own, before))
                if sum(len(part[0]) for part in held) >= COUNTED_TOKENS:
                    yield from parts()
        if held:
            yield from parts()

    counts = map_batches(docs.select(text_or_empty().alias("text")), count, PARTS)
    return stored(counts.groupBy("shard").applyInArrow(build_shard, SHARDS))


class PairModel:
    """Shards of a model, joined for look-ups."""

    def __init__(self, shards: list[int], words: np.ndarray, counts: np.ndarray, filters: list[bytes], bits: int, total: int, distinct: int):
        self.words, self.counts, self.bits, self.prior_total = words, counts, bits, total + 0.5 * (distinct + 1)
        self.filter = np.frombuffer(b"".join(filters), np.uint8)
        self.base, self.size = np.full(1 << bits, -1, np.int64), np.ones(1 << bits, np.int64)
        self.size[shards] = [8 * len(f) for f in filters]
        self.base[shards] = np.cumsum([0, *self.size[shards]])[:-1]

    def count(self, own: np.ndarray) -> np.ndarray:
        """How often each word occurs in the training texts."""
        values, places = np.unique(own, return_inverse=True)
        at = np.minimum(np.searchsorted(self.words, values), max(len(self.words) - 1, 0))
        known = self.words[at] == values if len(self.words) else np.zeros(len(values), bool)
        return np.where(known, self.counts[at] if len(self.words) else 0, 0)[places]

    def pair_count(self, before: np.ndarray, own: np.ndarray) -> np.ndarray:
        """How often each pair occurs, rounded down to a power of two; 0 if it never does."""
        shard = (own >> U(64 - self.bits)).astype(np.int64)
        keys, found = pair_keys(before, own, self.bits), np.zeros(len(own))
        left, level = np.flatnonzero(self.base[shard] >= 0), 0
        while len(left):
            level += 1
            for probe in range(PROBES):
                at = probe_places(keys[left], level, self.base[shard[left]], self.size[shard[left]], probe)
                left = left[self.filter[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 == 1]
            found[left] = 2.0 ** (level - 1)
        return found


SUMS = "doc_id long, row long, n_tokens long, n_known long, base_score double, score double"


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` by a model of the whole texts of ``training``.

    Tokens are words (A-Z in lower case) and one end per text. Returns per row ``doc_id``,
    ``n_tokens``, ``n_known`` (those in the training texts), ``train_tokens``, ``base_score`` (the
    log10 probability by single words, with half a count added to each) and ``score`` (the log10
    probability by the word before: how often the pair occurs among all pairs with that first word,
    smoothed with the single-word probability).

    Null and empty texts are the end alone. Rows that repeat a doc_id are scored each; with an
    empty training table nothing is known. Other columns are not read.
    """
    spark = docs.sparkSession
    bits = min(16, max(2, math.ceil(math.log2(training.count() / SHARD_DOCUMENTS + 1))))
    shards = count_shards(training, bits)
    sizes = shards.select("shard", "size", "tokens", (F.length("words") / 8).cast("long").alias("words")).orderBy("shard").collect()
    total, distinct = sum(row.tokens for row in sizes), sum(row.words for row in sizes)
    groups: list[list[int]] = [[]]
    room = BROADCAST_BYTES
    for row in sizes:
        if row["size"] > room and groups[-1]:
            groups.append([])
            room = BROADCAST_BYTES
        groups[-1].append(row.shard)
        room -= row["size"]

    def scores(group: list[int], first: int, last: int) -> DataFrame:
        table = shards.where(F.col("shard").isin(group)).select("shard", "words", "counts", "bits").orderBy("shard").toArrow()
        words, counts = (np.frombuffer(b"".join(table[n].to_pylist()), kind) for n, kind in (("words", U), ("counts", np.int64)))
        shared = spark.sparkContext.broadcast((table["shard"].to_pylist(), words, counts, table["bits"].to_pylist(), bits, total, distinct))

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = PairModel(*shared.value)
            for batch in batches:
                sums = []
                for own, before, starts in tokens(batch.column(2)):
                    shard = np.append(END, own) >> U(64 - bits)  # before each token stands the one before it, or an end
                    held = (shard >= first) & (shard < last)
                    counts = model.count(np.append(END, own))
                    here, count = held[1:], counts[1:]
                    single = (count + 0.5) / model.prior_total
                    together = np.where(here, np.log10(model.pair_count(before, own) + PRIOR * single), 0.0)
                    both = together - np.where(held[:-1], np.log10(counts[:-1] + PRIOR), 0.0)
                    values = (here, here & (count > 0), np.where(here, np.log10(single), 0.0), both)
                    sums.append([np.add.reduceat(v, starts[:-1], dtype=float) for v in values])
                if sums:
                    n, known, base, score = (np.concatenate(parts) for parts in zip(*sums, strict=True))
                    columns = [pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(score)]
                    yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], [f.split()[0] for f in SUMS.split(", ")])

        scored = map_batches(texts, work, SUMS)
        if len(groups) > 1:  # before the next shards are fetched
            scored = stored(scored)
            shared.destroy()
        return scored

    texts = docs.select(F.col("doc_id").cast("long"), F.lit(0).cast("long").alias("row"), text_or_empty().alias("text"))
    if len(groups) > 1:  # written once, so that a row has the same number in every pass
        texts = stored(texts.withColumn("row", F.monotonically_increasing_id()))
    edges = [0, *[group[0] for group in groups[1:]], 1 << bits]
    passes = [scores(group, *edges[i : i + 2]) for i, group in enumerate(groups)]
    result = passes[0]
    for more in passes[1:]:
        result = result.union(more)
    if len(groups) > 1:
        sums = [F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base_score", "score")]
        result = result.groupBy("doc_id", "row").agg(*sums)
    return result.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
