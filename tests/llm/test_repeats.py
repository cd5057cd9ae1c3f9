"""Spelling variants, repeated passages and periodic runs against plain Python versions."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tilegrade.llm import passages, periodic, spelling

SCHEMA = "doc_id long, text string, word string, n long, runs string, key string"


def rows(spark, texts, ids=None):
    return spark.createDataFrame([(i, text, "a", 1, None, "b") for i, text in zip(ids or range(len(texts)), texts, strict=True)], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


OPERATORS = {"spelling": spelling.group_variants, "passages": passages.drop_repeated_passages, "periodic": periodic.collapse_runs}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_empty_texts(spark, name):
    assert OPERATORS[name](rows(spark, [])).collect() == []
    found = OPERATORS[name](rows(spark, [None, "", " \n\t"])).collect()
    assert [(row.doc_id, row.n_words, row.text) for row in sorted(found)] == ([] if name == "spelling" else [(i, 0, "") for i in range(3)])


def plain_variants(texts):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), word) for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))

    neighbours = {word: [other for other in counts if near(word, other)] for word in counts}
    forms = {}
    for word, others in neighbours.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 5 * counts[word] else None
    found = {}
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (form, root, counts[word], len(neighbours[word]), counts.get(form))
    return found


def test_spelling_variants(spark):
    draw, texts = np.random.default_rng(2), [None, "tiny words only", "ÉTÉÉTÉ étéété " * 5]
    for length in (6, 6, 7, 8, 12, 31):
        word = "".join(draw.choice(list("abcdeé"), length))
        texts += [f"{word} " * 700, word[: length // 2].upper() + word[length // 2 :] + "!"]
        for n in (5, 6, 30, 140):
            at, letter = int(draw.integers(length)), str(draw.choice(list("abxÿ")))
            for other in (word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]):
                texts.append(f"{other}, " * n)
                texts.append(f"{other[1:]}{letter}. " * (n - 1))
    chain = ["holiday", "holidaye", "holidayes", "holidayest"]  # each the form of the next
    texts += [f"{word} " * 5 ** (5 - i) for i, word in enumerate(chain)]
    found = {row.word: (row.form, row.root, row.n, row.n_near, row.form_n) for row in spelling.group_variants(rows(spark, texts)).collect()}
    assert found == plain_variants(texts)
    assert found["holidayest"][:2] == ("holidayes", "holiday")


def test_words_are_counted_in_a_few_megabytes_of_text_at_a_time(spark, monkeypatch):
    runs = spelling.letter_runs

    def runs_of_few(data, offsets):
        if len(data) > 4 << 20:
            raise MemoryError(f"{len(data)} bytes of text at once")
        return runs(data, offsets)

    monkeypatch.setattr(spelling, "letter_runs", runs_of_few)
    texts = rows(spark, ["Holiday holidays " * 4000, None] * 100).coalesce(1)  # 68 KB each
    found = {(row.word, row.n) for row in spelling.count_words(texts).collect()}
    assert found == {("holiday", 400_000), ("holidays", 400_000)}


def plain_passages(texts, window):
    split = [words(text) for text in texts]
    counts = Counter(tuple(own[i : i + window]) for own in split for i in range(len(own) - window + 1))
    found = []
    for own in split:
        gone = {j for i in range(len(own) - window + 1) if counts[tuple(own[i : i + window])] > 1 for j in range(i, i + window)}
        found.append((len(own), len(gone), " ".join(word for i, word in enumerate(own) if i not in gone)))
    return found


@pytest.mark.parametrize("batch_words", [passages.BATCH_WORDS, 300])
@pytest.mark.parametrize("window", [passages.WINDOW_WORDS, 9])
def test_repeated_passages(spark, monkeypatch, window, batch_words):
    monkeypatch.setattr(passages, "BATCH_WORDS", batch_words)
    draw, vocabulary = np.random.default_rng(3), [f"word{i}" for i in range(200)]
    shared = [list(draw.choice(vocabulary, draw.integers(5, 80))) for _ in range(8)]
    texts = [None, "", "a b c " * 40, "z " * window, "y " * (window + 1), "x" * 5000, "é ü " * 50]
    for _ in range(80):
        parts = [shared[draw.integers(8)] if draw.random() < 0.4 else list(draw.choice(vocabulary, draw.integers(1, 60))) for _ in range(draw.integers(0, 5))]
        texts.append(str(draw.choice([" ", "\n", "\t "])).join(word for part in parts for word in part))
    texts += texts[10:13]
    found = passages.drop_repeated_passages(rows(spark, texts).repartition(3), window).collect()
    assert {row.doc_id: (row.n_words, row.n_removed, row.text) for row in found} == dict(enumerate(plain_passages(texts, window)))


def test_passages_of_repeated_and_unnamed_rows(spark):
    text = " ".join(f"word{i}" for i in range(50))
    odd = rows(spark, [text, text, text, "short one", "another"], [1, 1, None, None, 1])
    found = sorted((row.n_words, row.n_removed) for row in passages.drop_repeated_passages(odd).collect())
    assert found == [(1, 0), (2, 0), (50, 50), (50, 50), (50, 50)]


def test_a_full_sketch_changes_no_result(spark, monkeypatch):
    monkeypatch.setattr(passages, "MOST_CELLS", 4)
    texts = [" ".join(f"w{i + j}" for i in range(60)) for j in (0, 10, 200)]
    found = {row.doc_id: row.n_removed for row in passages.drop_repeated_passages(rows(spark, texts)).collect()}
    assert found == {0: 50, 1: 50, 2: 0}


def plain_runs(own):
    found = {}
    for period in range(1, len(own) // 2 + 1):
        i = 0
        while i + period < len(own):
            start = i
            while i + period < len(own) and own[i] == own[i + period]:
                i += 1
            if i + period - start >= max(12, 2 * period):
                found.setdefault((start, i + period), period)
            i += i == start
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_periodic_runs(spark):
    draw, texts = np.random.default_rng(4), [None, "", "a " * 11, "a " * 12, "a " * 400, "a b " * 6 + "a", "é ü\n" * 30]
    for _ in range(250):
        own = list(draw.choice(list("abcd")[: draw.integers(1, 5)], draw.integers(1, 160)))
        if draw.random() < 0.7:
            start, period = draw.integers(len(own)), draw.integers(1, 60)
            own = [own[i] if i < start + period else own[start + (i - start) % period] for i in range(len(own))]
        texts.append(" ".join(own))
    for row in periodic.collapse_runs(rows(spark, texts)).collect():
        own = words(texts[row.doc_id])
        runs = plain_runs(own)
        assert sorted(map(tuple, row.runs)) == runs and [run.start for run in row.runs] == sorted(run.start for run in row.runs)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (row.n_words, row.text) == (len(own), " ".join(word for i, word in enumerate(own) if i not in gone))
