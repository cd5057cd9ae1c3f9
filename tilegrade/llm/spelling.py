"""Spelling variants: words that differ by one letter, found through signatures of their letters.

A word is the set of its letters, each with its number in the word, so a multiset is a binary vector.
One inserted, deleted or replaced letter changes at most two places of it. The alphabet is cut into
four parts, and a word signs with what each two of them hold: whatever one letter changes, two parts
agree. A changed letter also leaves half of a word as it is, in order, so signatures are joined with
either half, which keeps the groups of a large vocabulary small. Words that share a signature are
compared letter by letter.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilegrade.llm.tables import map_batches, stored, text_or_empty
from tilegrade.llm.words import text_bytes, text_slices, word_hashes, word_spans

#: Letters of a word: a to z, and the range of Latin-1 letters from À to ÿ.
LETTERS = [*map(chr, range(0x61, 0x7B)), *map(chr, range(0xC0, 0x100))]
PARTS = 4
LEAST_LETTERS, LEAST_COUNT, RATIO = 6, 5, 5
#: Bytes of text whose words are counted at a time, and of counted words that are added up before they are passed on.
TEXT_BYTES, COUNTED_BYTES = 2 << 20, 8 << 20


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every maximal run of letters in lower-cased rows, and its number of letters."""
    wide = data == 0xC3  # leads each letter from À to ÿ
    inside = (data >= 0x61) & (data <= 0x7A) | wide
    inside[1:] |= wide[:-1]
    begin, end, _ = word_spans(inside.view(np.uint8), offsets, np.array([True, False]))
    leads = np.flatnonzero(wide)
    return begin, end, end - begin - np.searchsorted(leads, end) + np.searchsorted(leads, begin)


def substrings(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The spans of UTF-8 bytes as strings."""
    offsets = np.append(0, np.cumsum(end - begin)).astype(np.int32)
    at = np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], end - begin)
    return pa.StringArray.from_buffers(len(begin), pa.py_buffer(offsets), pa.py_buffer(data[at]))


def count_words(docs: DataFrame) -> DataFrame:
    """How often (``n``) each ``word`` of at least six letters occurs, A-Z in lower case."""

    def counts_of(texts: pa.RecordBatch) -> pa.Table:
        data, offsets = text_bytes(texts.column("text"))
        begin, end, letters = letter_runs(data, offsets)
        begin, end = begin[letters >= LEAST_LETTERS], end[letters >= LEAST_LETTERS]
        _, first, counts = np.unique(word_hashes(data, begin, end), return_index=True, return_counts=True)
        return pa.table({"word": substrings(data, begin[first], end[first]), "n": counts})

    def added_up(parts: list[pa.Table]) -> list[pa.RecordBatch]:
        total = pa.concat_tables(parts).group_by("word").aggregate([("n", "sum")])
        return total.select(["word", "n_sum"]).rename_columns(["word", "n"]).to_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for texts in text_slices(batches, TEXT_BYTES):
            parts.append(counts_of(texts))
            if sum(part.nbytes for part in parts) >= COUNTED_BYTES:
                yield from added_up(parts)
                parts = []
        if parts:
            yield from added_up(parts)

    return map_batches(docs.select(text_or_empty().alias("text")), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def sign(words: DataFrame) -> DataFrame:
    """Each word with its keys (``signature``), of which words one letter apart share at least one."""
    word = F.col("word")
    chosen = itertools.combinations(range(PARTS), PARTS - 2)
    others = ["".join(letter for i, letter in enumerate(LETTERS) if i % PARTS not in parts) for parts in chosen]
    held = [F.array_join(F.sort_array(F.split(F.translate(word, other, ""), "")), "") for other in others]
    # The shorter of two such words is as long as this one, or one letter shorter.
    halves = []
    for shorter in (F.length(word), F.length(word) - 1):
        half = F.floor(shorter / 2).cast("int")
        halves += [F.concat(shorter, F.lit("<"), F.substring(word, 1, half)), F.concat(shorter, F.lit(">"), F.right(word, shorter - half))]
    by_half = words.select("*", F.explode(F.array(*halves)).alias("half"), F.array(*held).alias("held"))
    by_part = by_half.select(*words.columns, "half", F.posexplode("held").alias("parts", "letters"))
    return by_part.select(*words.columns, F.xxhash64("parts", "letters", "half").alias("signature"))


def near_words(words: DataFrame) -> DataFrame:
    """Every two words that differ by one inserted, deleted or replaced letter, both ways: ``word``, ``near``, ``near_n``."""
    signed = sign(words.select("word", "n"))
    a, b = signed.alias("a"), signed.hint("merge").alias("b")
    apart = (F.col("a.word") < F.col("b.word")) & (F.levenshtein("a.word", "b.word", 1) == 1)
    one, other = (F.struct(F.col(f"{side}.word").alias("word"), F.col(f"{side}.n").alias("n")) for side in "ab")
    pairs = a.join(b, (F.col("a.signature") == F.col("b.signature")) & apart).select(one.alias("one"), other.alias("other")).distinct()
    ways = F.explode(F.array(F.struct(F.col("one").alias("own"), F.col("other").alias("near")), F.struct(F.col("other").alias("own"), F.col("one").alias("near"))))
    return pairs.select(ways.alias("pair")).select("pair.own.word", F.col("pair.near.word").alias("near"), F.col("pair.near.n").alias("near_n"))


def follow_forms(forms: DataFrame, most: int) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms from it. Each form is RATIO times as frequent as the one before, ``most`` at most."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    steps = max(1, math.ceil(math.log(max(most, 2) / LEAST_COUNT, RATIO)) if most > LEAST_COUNT else 1)
    for _ in range(math.ceil(math.log2(steps + 1))):
        further = roots.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        joined = roots.join(further, F.col("root") == F.col("_word"), "left")
        roots = stored(joined.select("word", F.coalesce("_root", "root").alias("root")))
    return roots


def group_variants(docs: DataFrame) -> DataFrame:
    """The usual form of every word of at least six letters that occurs at least five times.

    Words are maximal runs of the letters A-Z, a-z and À-ÿ; only A-Z are put in lower case. A word's
    form is the most frequent word that differs by exactly one inserted, deleted or replaced letter
    (of equally frequent ones the first in code-point order), if that is at least five times as
    frequent; else null. Returns ``word``, ``form``, ``root`` (the end of the chain of forms; the word
    itself if it has none), its count ``n``, ``n_near`` such neighbours, and the form's count ``form_n``.

    Null and empty texts have no words, repeated rows count as often as they occur, other columns are
    not read, and an empty table gives an empty result.
    """
    words = stored(count_words(docs).where(F.col("n") >= LEAST_COUNT))
    best = F.min(F.struct((-F.col("near_n")).alias("rare"), F.col("near"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    usual = -F.col("best.rare") >= RATIO * F.col("n")
    found = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.rare")).alias("form_n"),
        )
    )
    most = words.agg(F.max("n")).first()[0] or 0
    roots = follow_forms(found.where("form is not null"), most)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
