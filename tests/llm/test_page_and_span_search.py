"""Page texts and personal data against plain searches, and on very long broken or crowded texts."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from tilegrade.llm import pages, pii

# Patterns as a reader would write them, without regard to time.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind: str, text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        checked = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and checked % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_spans_are_those_of_a_plain_search(spark):
    draw = random.Random(5)
    pieces = ["@", ".", "+", "-", " ", "(", "a", "b.c", "é", "12", "7", "255", "256.1", "1.2.3", "4111 1111 1111 1111", "+49 30 1234", "x@y.z", "\n"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 40))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {(s.kind, s.start, s.end) for s in r.spans if s.kind in PLAIN} for r in pii.find_personal_data(docs).collect()}
    hits = 0
    for i, text in enumerate(texts):
        expected = {(kind, m.start(), m.end()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if holds(kind, m[0])}
        assert found[i] == expected, text
        hits += len(expected)
    assert hits > 1000


def test_running_totals(spark):
    sizes = [0, 1, 255, 256, 257, 1000]
    rows = spark.createDataFrame([(n, [i % 7 for i in range(n)]) for n in sizes], "n int, numbers array<int>")
    for r in rows.select("n", "numbers", pii.running_totals(rows.numbers).alias("totals")).collect():
        assert r.totals == list(itertools.accumulate(r.numbers))


def test_a_text_of_many_addresses(spark):
    # Made up. The time must not grow with the square of their number.
    text = " ".join(f"a{i}@example.org" for i in range(100_000))
    row = pii.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert len(row.spans) == 100_000
    assert all(text[s.start : s.end] == s.text for s in row.spans)


@pytest.mark.parametrize("unit", ["<a ", '<a ">"', "<a b=\"c' ", "<div>", "<div><p>", "<div></li>", "<!-- <p>", "<p title='>"])
def test_broken_pages_are_read_in_one_pass(unit):
    page = pages.Page(f"<p>Before it.</p>{unit * (1_000_000 // len(unit))}")
    assert page.segments[0][1] == "Before it."


def test_tags_end_outside_quotes():
    source = "<p title='a > b'>One</p><p title=\">Two</p><!-- <p> --><br/>Three"
    assert [(tag, rest) for _, _, _, tag, rest in pages.tags(source)] == [("p", " title='a > b'"), ("p", ""), ("p", ' title="'), ("p", ""), ("", ""), ("br", "/")]


def test_kept_blocks_are_the_likeliest_consistent_choice():
    draw = np.random.default_rng(2)
    for _ in range(60):
        page = pages.Page("".join(draw.choice(["<div>a", "<p>b", "</div>", "</p>", "<li>c"], 9)))
        likely = draw.uniform(0.02, 0.98, len(page.kinds))
        best, text = -np.inf, ""
        for choice in itertools.product([True, False], repeat=len(likely) - 1):
            keep = (True, *choice)
            if any(keep[i] and not keep[page.parents[i]] for i in range(1, len(keep))):
                continue
            chance = sum(np.log(p if k else 1 - p) for p, k in zip(likely[1:], choice, strict=True))
            if chance > best:
                best, text = chance, "\n\n".join(part for node, part, _ in page.segments if keep[node])
        assert page.main_text(likely) == text
