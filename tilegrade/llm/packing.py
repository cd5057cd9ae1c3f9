"""Packing tokenised documents into training sequences of fixed length, as few as possible."""

from __future__ import annotations

import hashlib
import os
import sys
import types
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilegrade.llm.tables import map_batches, stored, text_or_empty
from tilegrade.llm.words import WHITE_SPACE, row_slices, text_bytes, word_hashes, word_spans

SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
#: Pieces of words whose ids a worker remembers, the first that it meets, and pieces that are encoded in a row.
REMEMBERED_PIECES, JOINED_PIECES = 1_000_000, 2000
#: What a byte is to the tokenizer: a letter, a digit, another sign, or part of something with rules of its own.
LETTER, DIGIT, OTHER, ODD = 1, 2, 3, 4
KINDS = np.full(256, OTHER, np.uint8)
KINDS[WHITE_SPACE] = 0
KINDS[[*b"0123456789"]] = DIGIT
KINDS[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = LETTER
KINDS[[*b"'<", *range(128, 256)]] = ODD

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def default_tokenizer() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def text_pieces(data: np.ndarray, offsets: np.ndarray, split: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What a text's ids can be looked up by: start and end byte of each piece, whether it is a whole odd word, and the bytes to read.

    With ``split``, words are cut into runs of letters, single digits and runs of other signs, in lower
    case. Words with an apostrophe, a '<' or letters beyond ÿ stay whole and as they are, as the
    tokenizer has rules of its own for them.
    """
    begin, end, _ = word_spans(data, offsets, WHITE_SPACE)
    if not split:
        return begin, end, np.ones(len(begin), bool), data
    lead = data == 0xC3
    after = np.append(False, lead[:-1])[: len(data)]
    odd = KINDS[data] == ODD
    odd[lead | after] = False
    odd |= after & ((data == 0x97) | (data == 0xB7))  # the signs for times and divided by
    before = np.append(0, np.cumsum(odd))
    whole = before[end] > before[begin]
    change = np.zeros(len(data) + 1, np.int8)
    change[begin[whole]] += 1
    change[end[whole]] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8) > 0
    kind = np.where(lead | after, LETTER, KINDS[data])
    starts = np.append(True, kind[1:] != kind[:-1])[: len(data)] | (kind == DIGIT)
    starts &= ~inside & (kind > 0)
    starts[begin] = True
    stops = np.append(starts, False)
    stops[begin] = False  # only a word's later pieces end the one before
    stops[end] = True
    pieces = np.flatnonzero(starts)
    upper = (data >= 0x41) & (data <= 0x5A) & ~inside
    return pieces, np.flatnonzero(stops[1:]) + 1, inside[pieces], data + (upper.view(np.uint8) << 5)


class PieceEncoder:
    """Token ids of texts, remembering those of their pieces.

    The tokenizer must treat white space as a boundary and drop it, so that a text's ids are those of
    its words in a row. One that also splits words as ``text_pieces`` does, and whose words end with
    tokens of their own, needs to encode far fewer different pieces.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.known = Tokenizer.from_str(definition), {}
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        probe = "Ab1cÉ-d,,22 e_f"
        apart = [number for piece in ("ab", "1", "cé", "-", "d", ",,", "2", "2", "e", "_", "f") for number in self.ids([piece])[0]]
        self.split = self.ids([probe])[0].tolist() == apart and int(self.last[apart].sum()) == 11

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's ids, encoded on its own."""
        return [np.asarray(coded.ids, "<u4") for coded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, texts: list[str], odd: list[bool]) -> list[bytes]:
        """The ids of pieces: odd words one by one, the others in a row that is cut after each token that ends a word."""
        alone = iter(self.ids([text for text, own in zip(texts, odd, strict=True) if own]))
        left = [text for text, own in zip(texts, odd, strict=True) if not own]
        found: list[bytes] = []
        for at in range(0, len(left), JOINED_PIECES):
            ids = self.ids([" ".join(left[at : at + JOINED_PIECES])])[0]
            cuts, joined = (4 * np.flatnonzero(self.last[ids]) + 4).tolist(), ids.tobytes()
            found += [joined[low:high] for low, high in zip([0, *cuts], cuts)]
        together = iter(found)
        return [next(alone).tobytes() if own else next(together) for own in odd]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of UTF-8 rows, and where each row's begin."""
        begin, end, odd, read = text_pieces(data, offsets, self.split)
        hashes, example, place = np.unique(word_hashes(read, begin, end), return_index=True, return_inverse=True)
        keys = hashes.tolist()
        held = list(map(self.known.get, keys))
        new = [i for i, ids in enumerate(held) if ids is None]
        if new:
            chosen, raw = example[new], read.tobytes()
            texts = [raw[low:high].decode() for low, high in zip(begin[chosen].tolist(), end[chosen].tolist(), strict=True)]
            for i, ids in zip(new, self.learn(texts, odd[chosen].tolist()), strict=True):
                held[i] = ids
            self.known.update({keys[i]: held[i] for i in new[: max(0, REMEMBERED_PIECES - len(self.known))]})
        sizes = np.fromiter(map(len, held), np.int64, len(held)) // 4
        starts, lengths = (np.cumsum(sizes) - sizes)[place], sizes[place]
        ends = np.append(0, np.cumsum(lengths))
        at = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)
        return np.frombuffer(b"".join(held), "<u4")[at], ends[np.searchsorted(begin, offsets)]


def worker_encoder(definition: str) -> PieceEncoder:
    """This worker process's encoder, kept from task to task.

    Functions are shipped by value, so a global of this module would end with its task.
    """
    memory = sys.modules.setdefault("tilegrade_worker_memory", types.ModuleType("tilegrade_worker_memory")).__dict__
    name = hashlib.sha256(definition.encode()).hexdigest()
    if name not in memory:
        memory[name] = PieceEncoder(definition)
    return memory[name]


def token_pieces(docs: DataFrame, tokenizer: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's ids plus an end id, cut into pieces of at most ``most``; ``nth`` counts a task's pieces of a length."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.asarray([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = worker_encoder(definition.value), TaskContext.get().partitionId(), [0] * (most + 1)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1), lower=False)
            for low, high in row_slices(offsets):
                tokens, first = encoder.encode(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
                rows = []
                for i, doc_id in enumerate(batch.column(0)[low:high].to_pylist()):
                    ids = tokens[first[i] : first[i + 1]].tobytes() + end
                    for piece, at in enumerate(range(0, len(ids), 4 * most)):
                        own = ids[at : at + 4 * most]
                        length = len(own) // 4
                        rows.append((doc_id, piece, at // 4, length, zlib.crc32(own), part, seen[length]))
                        seen[length] += 1
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in PIECES.split(", ")])

    return map_batches(docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")), cut, PIECES)


def best_two_fit(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Pack items given as ``counts[length]`` into bins that hold ``len(counts) - 1``.

    A bin starts with the longest item left and takes the longest that fits until none does. If it
    isn't full, its smallest item gives way to the two unpacked items that fill the widened gap
    best, where they fill it better. The same bin is made as often as the counts allow at once, so
    the work depends on the number of lengths, not of items. Returns each bin's lengths and number.
    """
    size, left, bins = len(counts) - 1, counts.copy(), []
    lengths = np.arange(size + 1)

    def longest() -> np.ndarray:
        """The longest length left that is at most each index; 0 if there is none."""
        return np.maximum.accumulate(np.where(left > 0, lengths, 0))

    fitting = longest()
    while fitting[size]:
        items, gap = [], size
        while gap and (item := int(fitting[gap])):
            room = min(int(left[item]), gap // item)
            items += [item] * room
            gap -= item * room
            left[item] -= room
            if not left[item]:
                fitting = longest()
        if gap and len(items) > 1:
            wide = gap + items[-1]
            first = np.flatnonzero(left[: wide + 1])
            second = fitting[wide - first]
            second = np.where((second == first) & (left[first] < 2), fitting[np.maximum(first - 1, 0)], second)
            pair = np.where(second > 0, first + second, 0)
            if len(pair) and pair.max() > items[-1]:
                best = int(pair.argmax())
                left[items.pop()] += 1
                items += [int(first[best]), int(second[best])]
                left[items[-2]] -= 1
                left[items[-1]] -= 1
        used, each = np.unique(items, return_counts=True)
        more = int((left[used] // each).min())
        left[used] -= each * more
        fitting = longest()
        bins.append((items, more + 1))
    return bins


def pack(docs: DataFrame, tokenizer: str | None = None, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into as few sequences of at most ``most`` tokens as best-two-fit finds.

    A document is its token ids and an end id; only longer ones are cut, into full pieces and a
    rest. Returns per piece ``doc_id``, ``piece``, ``start`` in the document, ``length``,
    ``ids_crc32`` of its ids as little-endian 32-bit numbers, ``sequence_id`` and ``offset`` in it.

    Pieces of one length are alike to the packing, so the driver packs only the number of pieces
    of each length, whatever the size of the input. The plan says which bins take the n-th piece of
    a length; a piece's n is its place in its task plus the pieces of that length in earlier tasks.

    Null and empty texts are a document with the end id alone, repeated rows are packed as often as
    they occur, other columns are not read, and an empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer or default_tokenizer(), most))
    tasks = stored(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("held")))
    counts = np.zeros(most + 1, np.int64)
    for length, held in tasks.groupBy("length").agg(F.sum("held")).collect():
        counts[length] = held

    slots, sequence, taken = [[] for _ in range(most + 1)], 0, np.zeros(most + 1, np.int64)
    for items, times in best_two_fit(counts):
        offset = 0
        for length in items:
            slots[length].append((taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    plan = docs.sparkSession.sparkContext.broadcast([np.array(s, np.int64).reshape(-1, 3) for s in slots])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, n = (batch.column(name).to_numpy() for name in ("length", "n"))
            sequence_id, offset = np.empty_like(n), np.empty_like(n)
            for value in np.unique(length):
                rows, own = np.flatnonzero(length == value), plan.value[value]
                at = np.searchsorted(own[:, 0], n[rows], "right") - 1
                sequence_id[rows], offset[rows] = own[at, 1] + n[rows] - own[at, 0], own[at, 2]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence_id), pa.array(offset)], [*batch.schema.names[:5], "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = tasks.select("length", "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("ahead"))
    numbered = pieces.join(ahead, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("ahead") + F.col("nth")).alias("n")
    )
    return map_batches(numbered, place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
