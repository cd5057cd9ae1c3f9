"""Text quality: a linear-chain conditional random field labels every line good or bad."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tilegrade.llm.tables import map_batches, text_or_empty
from tilegrade.llm.words import WHITE_SPACE, row_slices, separators, text_bytes, word_hashes, word_spans

KEEP_SCORE = 0.3
#: Labelled documents that a model is fitted on, at most; those with the smallest hash of their id.
TRAINING_DOCUMENTS = 3000
#: Lines of a training document that one chain holds; longer documents make several chains.
CHAIN_LINES = 64

#: Byte classes whose share of a line's characters is a feature.
CLASSES = (
    separators((0x61, 0x7A)),
    separators((0x41, 0x5A)),
    separators((0x30, 0x39)),
    separators((0x20, 0x20), (0x09, 0x0D)),
    separators((0x2C, 0x2C), (0x2E, 0x2E)),
    separators((0x21, 0x21), (0x3F, 0x3F)),
    separators((0x22, 0x2B), (0x3D, 0x3D), (0x40, 0x40), (0x5E, 0x60), (0x7E, 0x7E)),
    separators((0x2F, 0x2F), (0x3C, 0x3C), (0x3E, 0x3E), (0x5B, 0x5D), (0x7B, 0x7D)),
)


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of the rows, each row's first line, and the lines' lengths in bytes.

    Features are the shares of byte classes, word length, words per line, the share of words that
    repeat the one before or one within the line, and whether the line equals an earlier one's
    hash; then the same of the line before and after. Every row has at least one line.
    """
    breaks = np.flatnonzero(data == 0x0A) + 1
    starts = np.unique(np.concatenate((breaks[breaks < len(data)], offsets[:-1][offsets[:-1] < offsets[1:]])))
    empty = offsets[:-1][offsets[:-1] == offsets[1:]]
    starts = np.sort(np.concatenate((starts, empty)), kind="stable")
    ends = np.append(starts[1:], len(data))
    rows = np.arange(len(offsets) - 1)
    first = np.searchsorted(starts, offsets)
    # An empty row shares its start with the next row's first line; lines of equal start follow the order of rows.
    shared = np.concatenate(([0], np.cumsum(offsets[:-1] == offsets[1:])))
    ahead = np.searchsorted(empty, offsets[:-1], "left")
    first = np.append(first[:-1] + shared[rows] - ahead, len(starts))
    lengths = ends - starts

    size = np.maximum(lengths, 1)
    columns = []
    for table in CLASSES:
        running = np.concatenate(([0], np.cumsum(table[data], dtype=np.int64)))
        columns.append((running[ends] - running[starts]) / size)
    begin, end, at = word_spans(data, np.append(starts, len(data)), WHITE_SPACE)
    hashes, words = word_hashes(data, begin, end), np.diff(at)
    owner = np.repeat(np.arange(len(starts)), words)
    again = np.concatenate(([False], (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))) if len(hashes) else np.zeros(0, bool)
    order = np.lexsort((hashes, owner))
    seen = np.zeros(len(hashes), bool)
    seen[order[1:]] = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    per_line = np.maximum(words, 1)
    columns += [np.bincount(owner, again, len(starts)) / per_line, np.bincount(owner, seen, len(starts)) / per_line]
    columns += [np.bincount(owner, end - begin, len(starts)) / per_line / 10, np.log1p(words) / 5]
    own = np.stack(columns, 1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.hstack((own, before, after, np.ones((len(own), 1)))), first, lengths


def chain_marginals(scores: np.ndarray, links: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``scores`` is each line's log-odds of good, ``links`` the 2 x 2 log weights of neighbours.
    Returns each line's probability of good and the expected counts of neighbouring label pairs.
    """
    local = np.exp(np.stack((-scores, scores), 1) / 2 - np.abs(scores)[:, None] / 2)
    step, sizes = np.exp(links), np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    heads, waiting = first[:-1][order], -sizes[order]
    ahead, back = local.copy(), np.ones_like(local)
    ahead /= ahead.sum(1, keepdims=True)
    longest = int(sizes.max(initial=0))
    alive = [int(np.searchsorted(waiting, -t, "left")) for t in range(longest)]
    for t in range(1, longest):
        at = heads[: alive[t]] + t
        value = (ahead[at - 1] @ step) * local[at]
        ahead[at] = value / value.sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        at = heads[: alive[t]] + t
        later = local[at] * back[at]
        joint = ahead[at - 1][:, :, None] * step * later[:, None, :]
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        value = later @ step.T
        back[at - 1] = value / value.sum(1, keepdims=True)
    both = ahead * back
    return both[:, 1] / both.sum(1), pairs


class LineModel:
    """Weights of line features and of neighbouring labels."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray, links: np.ndarray):
        self.mean, self.scale, self.weights, self.links = mean, scale, weights, links

    def document_scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability that a line is good, averaged over each row's lines by length."""
        features, first, lengths = line_features(data, offsets)
        good, _ = chain_marginals((features - self.mean) / self.scale @ self.weights, self.links, first)
        weight = lengths + 1.0
        return np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])

    @classmethod
    def fit(cls, texts: list[str], labels: list[int], rounds: int = 100, rate: float = 0.1, decay: float = 1e-3) -> LineModel:
        """Maximise the likelihood of every line having its document's label, by Adam."""
        data, offsets = text_bytes(pa.array(texts, pa.large_string()), lower=False)
        features, first, lengths = line_features(data, offsets)
        mean, scale = features.mean(0), features.std(0) + 1e-6
        mean[-1], scale[-1] = 0, 1
        features = (features - mean) / scale
        sizes = np.diff(first)
        truth = np.repeat(np.asarray(labels, float), sizes)
        chains = np.unique(np.concatenate([first, *(np.arange(a, b, CHAIN_LINES) for a, b in zip(first[:-1], first[1:], strict=True))]))
        within = np.setdiff1d(np.arange(1, len(truth)), chains)
        observed = np.zeros((2, 2))
        np.add.at(observed, (truth[within - 1].astype(int), truth[within].astype(int)), 1)
        weights, links = np.zeros(features.shape[1]), np.zeros((2, 2))
        state = np.zeros((2, len(weights) + 4))
        for i in range(1, rounds + 1):
            good, pairs = chain_marginals(features @ weights, links, chains)
            slope = np.concatenate((features.T @ (truth - good), (observed - pairs).ravel())) / len(truth)
            slope -= decay * np.concatenate((weights, links.ravel()))
            state[0] = 0.9 * state[0] + 0.1 * slope
            state[1] = 0.99 * state[1] + 0.01 * slope**2
            move = rate * (state[0] / (1 - 0.9**i)) / (np.sqrt(state[1] / (1 - 0.99**i)) + 1e-8)
            weights, links = weights + move[:-4], links + move[-4:].reshape(2, 2)
        return cls(mean, scale, weights, links)


def held_out(remainder: int = 0):
    """Whether a document is kept out of training: crc32 of its id as text, modulo 5."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == remainder, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineModel:
    """A line model from documents with a ``quality`` label of 0 or 1 that aren't held out.

    At most ``most`` labelled documents are read, those with the smallest hash of their id, so the
    sample is the same in every run. Without any, every line is scored 0.5.
    """
    known = labels.where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality").dropDuplicates(["doc_id"])
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(sample), "doc_id").orderBy("doc_id").toArrow()
    if not rows.num_rows:
        width = line_features(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0].shape[1]
        return LineModel(np.zeros(width), np.ones(width), np.zeros(width), np.zeros((2, 2)))
    return LineModel.fit(rows["text"].to_pylist(), rows["quality"].to_pylist())


def with_quality(docs: DataFrame, model: LineModel, name: str = "score", least: float | None = None) -> DataFrame:
    """``docs`` with each whole text's quality from 0 to 1 in column ``name``, replacing one of that name.

    With ``least``, only rows that score at least that stay, and no column is added. Rows are worked
    on alone, without a shuffle. Null and empty texts are one empty line; repeated rows get the same score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LineModel(**shared.value)
        for batch in batches:
            if not batch.num_rows:
                continue
            data, offsets = text_bytes(batch.column("text"), lower=False)
            parts = [model.document_scores(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in row_slices(offsets)]
            scores = pa.array(np.clip(np.concatenate(parts), 0, 1))
            if least is not None:
                yield batch.filter(pa.array(scores.to_numpy() >= least))
            else:
                yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, name])

    rows = docs if least is not None else docs.drop(name)
    schema = rows.schema if least is not None else StructType([*rows.schema.fields, StructField(name, DoubleType())])
    return map_batches(rows, work, schema)
