"""Licence templates against a search that writes out every wording they allow."""

from __future__ import annotations

import itertools
import random

import pytest

from tilegrade.llm import licenses


def test_alternatives_are_mandatory():
    automaton = licenses.TokenAutomaton("x", "is provided (as is|“as is”|with [all] faults) without warranty")
    accepted = ["as is", "“as is”", "with faults", "with all faults"]
    for middle in [*accepted, "", "as", "is", "as is with faults", "as faults", "“as is", "all faults", "as is as is"]:
        words = f"is provided {middle} without warranty".encode().split()
        assert automaton.accepts(words) == (middle in accepted), middle


def test_automata_accept_exactly_the_written_out_wordings():
    # a, then b or nothing, then (c or d e or nothing but f), then up to two words, then g
    automaton = licenses.TokenAutomaton("x", "a [b] (c|d e|f) {2} g")
    free = ["", *"abcdefg", *map(" ".join, itertools.product("abcdefg", repeat=2))]
    wordings = {" ".join(f"a {b} {choice} {more} g".split()) for b in ("", "b") for choice in ("c", "d e", "f") for more in free}
    for length in range(1, 6):
        for words in itertools.product("abcdefg", repeat=length):
            expected = any(" ".join(words[:n]) in wordings for n in range(1, length + 1))
            assert automaton.accepts(word.encode() for word in words) == expected


@pytest.mark.parametrize("left_out", ["as is ", "noninfringement "])
def test_a_licence_without_a_mandatory_part_is_none(spark, left_out):
    words = dict(licenses.TEMPLATES[:1])["mit"]
    for markup, text in (("(as is|“as is”)", "as is"), ("(noninfringement|non infringement)", "noninfringement"), ("[or]", ""), ("[the {2}]", ""), ("[including the next paragraph]", "")):
        words = words.replace(markup, text)
    for n in (2, 3, 12):
        words = words.replace(f"{{{n}}}", "software")
    text = " ".join(words.split())
    assert left_out in text
    rows = spark.createDataFrame([(0, text), (1, text.replace(left_out, ""))], "doc_id long, text string")
    labels = {r.doc_id: r.labels.split(",") for r in licenses.scan_licenses(rows).collect()}
    assert "mit" in labels[0] and "mit" not in labels[1] and "mit-opening" in labels[1]


def test_phrases_are_found_where_a_word_search_finds_them(spark):
    draw = random.Random(9)
    pool = "under the mit license apache version 2 cc by nc other".split()
    texts = [draw.choice([" ", "-", ", "]).join(draw.choices(pool, k=draw.randint(0, 60))) for _ in range(300)]
    texts += [" ".join(draw.choices([phrase for _, phrase in licenses.PHRASES] + pool, k=30)) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in licenses.scan_licenses(rows).collect():
        words = texts[r.doc_id].replace("-", " ").replace(",", " ").split()
        places = [(i, label) for label, phrase in licenses.PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
