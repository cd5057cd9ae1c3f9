"""Text operators against plain Python versions on small made-up rows, odd ones among them."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tilegrade.llm import exact, fingerprints, licenses, mixing, near, ngrams, packing, pages, pii, quality
from tilegrade.llm.words import U, shingle_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, name string"
FILLER = " ".join(f"word{i}" for i in range(60))

# Made up for the tests, invented personal data included.
TEXTS = [
    None,
    "",
    " \n\t",
    "one two",
    "one  two\n",
    "ONE TWO",
    FILLER,
    FILLER.replace("word30", "other"),
    FILLER.replace("word10 ", ""),
    FILLER + " " + " ".join(f"tail{i}" for i in range(60)),
    "mail me: a.b@x-y.example.org_c@d.ef or 10.0.0.256, 10.0.0.25 and 1.2.3",
    "card 4111 1111 1111 1111 or 4111 1111 1111 1112 call +1 (202) 555-0143, iban GB82 WEST 1234 5698 7654 32",
    "Released under the MIT License. Apache License, Version 2.0. CC BY-NC 4.0 under the mit license",
    "GNU General Public License, version 3 été ünder the mit license",
    "x" * 20_000,
    "été 漢字   <|endoftext|> it's " * 900,
]


def rows(spark, texts=TEXTS):
    data = [(i, text, "en", f"s{i % 3}" if i % 5 else None, None, "a", "b") for i, text in enumerate(texts)]
    return spark.createDataFrame(data, SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return rows(spark).cache()


OPERATORS = {
    "exact": exact.exact_duplicates,
    "licenses": licenses.scan_licenses,
    "packing": packing.pack,
    "near": near.near_duplicates,
    "fingerprints": fingerprints.compare_with_edits,
    "personal data": lambda docs: pii.span_report(pii.find_personal_data(docs)),
    "mixing": mixing.mix_sources,
    "ngrams": lambda docs: ngrams.score_texts(docs, docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](rows(spark, [])).collect() == []


@pytest.mark.parametrize("name", ["exact", "near", "ngrams", "licenses", "packing", "fingerprints"])
def test_repeated_and_unnamed_rows_are_all_answered(spark, docs, name):
    some = docs.where("doc_id in (3, 6)")
    odd = some.union(some).union(some.withColumn("doc_id", F.lit(None).cast("long")))
    assert OPERATORS[name](odd).count() == 6


def test_mixing_keeps_unnamed_rows_and_texts_that_share_an_id(spark, docs):
    some = docs.where("doc_id in (0, 1, 3, 6, 7)")
    odd = some.union(some).union(some.withColumn("doc_id", F.lit(None).cast("long"))).union(some.withColumn("doc_id", F.lit(3).cast("long")))
    wanted = {(i, TEXTS[j]) for j in (0, 1, 3, 6, 7) for i in (j, None, 3)}
    assert {(row.doc_id, row.text) for row in mixing.mixed_documents(odd).collect()} == wanted
    assert mixing.mix_sources(odd).where("copy = 0").count() == len(wanted)


def bare(text):
    return re.sub(r"[ \t-\r]", "", text or "")


@pytest.mark.parametrize("digest", [exact.content_digest, lambda text: F.unhex(F.lit("00"))])
def test_exact_duplicates(docs, digest):
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(bare(text), []).append(i)
    for row in exact.exact_duplicates(docs, digest).collect():
        group = groups[bare(TEXTS[row.doc_id])]
        keep = min(group, key=lambda i: (-len(TEXTS[i] or ""), i))
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(group), row.doc_id == keep)
        assert row.text_sha256 == hashlib.sha256(bare(TEXTS[row.doc_id]).encode()).hexdigest()


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_against_all_pairs(spark):
    draw = np.random.default_rng(5)
    texts = list(TEXTS)
    for size in (4, 8, 30, 90, 300):
        words = [f"w{size}x{i}" for i in range(size)]
        for changes in (0, 0, 1, 1, 2, 3, 5, 8):
            copy = list(words)
            for at in draw.integers(0, size, changes):
                copy[at] = f"n{draw.integers(1000)}"
            texts.append(" ".join(copy))
    sets, root = [shingles(text) for text in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in near.near_duplicates(rows(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_similar_sets_share_a_signature():
    draw = np.random.default_rng(1)
    for size in [*range(3, 40), 63, 64, 65, 85, 86, 256, 300, 1100]:
        one = np.unique(draw.integers(0, 2**63, size).astype(U))
        for gone in (0, size // 8, size // 4):
            other = one[gone:]
            if near.similar(one, other):
                level = np.zeros(size, np.int64)
                shared = np.intersect1d(near.signatures(one, level), near.signatures(other, level[gone:]))
                assert len(shared) or size < 4


def test_packing_is_gapless_and_keeps_every_token(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    pieces = packing.pack(docs).collect()
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        assert [p.length for p in own] == [len(ids[at : at + 4096]) for at in range(0, len(ids), 4096)]
        for p in own:
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start : p.start + p.length], "<u4").tobytes())
    for _, group in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), lambda p: p.sequence_id):
        end = 0
        for piece in group:
            assert piece.offset == end
            end += piece.length
        assert end <= 4096


def test_ids_are_the_tokenizers_for_every_kind_of_white_space(spark):
    from tokenizers import Tokenizer

    tokenizer, draw = Tokenizer.from_file(packing.default_tokenizer()), np.random.default_rng(7)
    texts = [f"a{chr(c)}b c{chr(c)}{chr(c)} D1" for c in range(0x3001) if chr(c).isspace() or c < 32]
    texts += ["It's 'START' don't <|endoftext|>x <|ENDOFTEXT|> a<b", "\u0301é e \u0301x É×é÷", "İI ΑΣ ΣΣ. １2"]
    letters = list("abZÉé×'<|> \t\n\x1c\x85\xa012-,.漢\u0301sS")
    texts += ["".join(draw.choice(letters, draw.integers(0, 40))) for _ in range(2000)]
    found = {row.doc_id: (row.length, row.ids_crc32) for row in packing.pack(rows(spark, texts)).collect()}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert found[i] == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), ascii(text)


def test_tokenizers_with_other_rules_get_whole_words():
    from tokenizers import Tokenizer, models, pre_tokenizers

    plain = Tokenizer(models.BPE({letter: i for i, letter in enumerate("abAB-1")}, []))
    plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    encoder, text = packing.PieceEncoder(plain.to_str()), "ab-1 Ba\nA1 -b"
    ids, first = encoder.encode(np.frombuffer(text.encode(), np.uint8), np.array([0, 9, len(text)]))
    assert not encoder.split and ids.tolist() == plain.encode(text).ids and first.tolist() == [0, 7, 10]


def test_best_two_fit_uses_every_item_and_few_bins():
    draw = np.random.default_rng(3)
    for high in (20, 60, 100):
        counts = np.bincount(draw.integers(1, high + 1, 500), minlength=101)
        bins, used = packing.best_two_fit(counts), np.zeros(101, int)
        for items, times in bins:
            assert sum(items) <= 100
            np.add.at(used, items, times)
        assert (used == counts).all()
        assert sum(times for _, times in bins) <= math.ceil(counts @ np.arange(101) / 100 * 1.1) + 1


def test_fingerprints(docs):
    for row in fingerprints.compare_with_edits(docs).collect():
        text, after = TEXTS[row.doc_id] or "", TEXTS[(row.doc_id + 1) % len(TEXTS)] or ""
        part = len(text) // 4
        edited = text[: len(text) - part] + after[:part]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        a, b = shingles(text), shingles(edited)
        assert row.near_edited == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.15)


def test_sketches_estimate_and_merge():
    values = np.arange(1, 30_001, dtype=U)
    hashes, _ = shingle_hashes(values, np.array([0, len(values)]))
    a, b, both = (fingerprints.sketch(part) for part in (hashes[:20_000], hashes[10_000:], hashes))
    assert (fingerprints.merge(a, b) == both).all()
    assert (fingerprints.from_text(fingerprints.to_text(a)) == a).all()
    assert fingerprints.distinct_count(both) == pytest.approx(30_000, rel=0.3)
    assert fingerprints.resemblance(a, b) == pytest.approx(1 / 3, abs=0.15)
    assert fingerprints.containment(a, b) == pytest.approx(1 / 2, abs=0.2)


def test_personal_data(docs):
    found = {row.doc_id: [(s.kind, s.text) for s in row.spans] for row in pii.find_personal_data(docs).collect()}
    assert found[10] == [("email", "a.b@x-y.example.org"), ("email", "_c@d.ef"), ("ip", "10.0.0.25")]
    assert found[11] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0143"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert not any(spans for i, spans in found.items() if i not in (10, 11))
    spans = {s.text: s for row in pii.find_personal_data(docs).collect() for s in row.spans}
    assert all(TEXTS[10][s.start : s.end] == text for text, s in spans.items() if s.kind in ("email", "ip"))


def test_account_numbers_end_where_their_country_says(spark):
    # Well-known example numbers; the sentences around them are made up for the test.
    numbers = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947", "FR14 2004 1010 0505 0001 3M02 606", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    after = ["", " Please pay", " BIC COBADEFF", " 2024-05-01", " 12 EUR", ", A", "\nGB"]
    texts = [f"IBAN {number}{end}" for number in numbers for end in after] + ["DE89 3704 0044 0532 0130 01 Please", "DE89 3704 0044 0532 0130 007"]
    found = {row.doc_id: [s.text for s in row.spans if s.kind == "iban"] for row in pii.find_personal_data(rows(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == [[number] for number in numbers for _ in after] + [[], []]


def test_licenses(docs):
    found = {row.doc_id: row for row in licenses.scan_licenses(docs).collect()}
    assert (found[12].n_base, found[12].first_word, found[12].last_word) == (4, 1, 15)
    assert (found[12].base_labels, found[13].labels, found[13].n_base) == ("apache-2,cc-by-nc,mit", "gpl-3", 0)
    assert found[0].labels == "" and found[0].n_words == 0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software
without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS “AS IS” AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS
BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""


def test_only_whole_short_licenses_get_their_label(spark):
    # The added conditions are made up for the test.
    altered = [
        MIT.replace("\n\nTHE", "\n\nThe Software shall not be sold.\n\nTHE"),
        BSD.replace("3. Neither", "3. Redistributions must be free of charge.\n4. Neither"),
        ISC.replace("any purpose with or without fee is hereby granted,", "any purpose with or without fee is hereby granted to schools,"),
    ]
    two_clauses = BSD[: BSD.index("3. Neither")] + BSD[BSD.index("THIS SOFTWARE IS") :]
    texts = [MIT, BSD, two_clauses, ISC, *altered, "Creative Commons Attribution 4.0 International License", "Creative Commons Attribution-ShareAlike 4.0 International License"]
    found = {row.doc_id: row.labels for row in licenses.scan_licenses(rows(spark, texts)).collect()}
    whole = ["mit,mit-opening", "bsd,bsd-opening", "bsd,bsd-opening", "isc,isc-opening"]
    assert [found[i] for i in range(len(texts))] == [*whole, "mit-opening", "bsd-opening", "isc-opening", "cc-by", ""]


def test_automaton_needs_its_fixed_words():
    automaton = licenses.TokenAutomaton("x", "by {2} and [the] rest")
    accepted = {text: automaton.accepts(iter(text.encode().split())) for text in ("by a b and rest", "by and the rest", "by a b c and rest", "by a and their rest")}
    assert list(accepted.values()) == [True, True, False, False]


def test_mixing_uses_every_document_within_the_limit(spark):
    texts = [FILLER] * 70
    docs = rows(spark, texts).withColumn("source", F.when(F.col("doc_id") < 60, "big").when(F.col("doc_id") < 68, "small"))
    uses = mixing.mix_sources(docs, max_repeats=3.0, block_tokens=1000).collect()
    count = Counter(row.doc_id for row in uses)
    assert set(count) == set(range(70)) and max(count.values()) <= 3 and all(count[i] == 1 for i in range(60))
    blocks = Counter((row.block, row.source) for row in uses)
    big = [n for (_, source), n in blocks.items() if source == "big"]
    assert max(big) - min(big) <= 2


def test_word_pair_scores(docs):
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in TEXTS]
    train = Counter(itertools.chain(*tokens[:12]))
    total, distinct = sum(train.values()), len(train)
    for row in ngrams.score_texts(docs, docs.where("doc_id < 12")).collect():
        own = tokens[row.doc_id]
        base = sum(math.log10((train[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(train[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_pairs_seen_once_count_in_scores(spark):
    texts = ["red fox", "red hen", "red fox"]
    words, before = Counter({"red": 3, "fox": 2, "hen": 1, None: 3}), {(None, "red"): 2, ("red", "fox"): 2, ("fox", None): 2, ("red", "hen"): 1, ("hen", None): 1}
    for row in ngrams.score_texts(rows(spark, texts), rows(spark, texts)).collect():
        own, expected = [*texts[row.doc_id].split(), None], 0
        for last, word in zip([None, *own], own):
            single = (words[word] + 0.5) / (9 + 0.5 * 5)
            expected += math.log10((before[last, word] + ngrams.PRIOR * single) / (words[last] + ngrams.PRIOR))
        assert row.score == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("at_once", [ngrams.BROADCAST_BYTES, 1])
def test_next_words_share_one_probability(spark, monkeypatch, at_once):
    monkeypatch.setattr(ngrams, "BROADCAST_BYTES", at_once)
    monkeypatch.setattr(ngrams, "PRIOR", 0.5)
    known = ["red fox", "red hen", "red red fox", "old fox runs", "a red fox"] * 3
    words = ["red", "fox", "hen", "old", "runs", "a"]
    texts = [f"{first} {second}" for first in words for second in words]
    scores = {texts[row.doc_id]: row.score for row in ngrams.score_texts(rows(spark, texts), rows(spark, known)).collect()}
    model = score_by_hand(known, ngrams.PRIOR)
    for first in words:
        following = [10 ** model(first, second) for second in [*words, None]]
        assert 0.5 < sum(following) <= 1
    off = []
    for text, score in scores.items():
        first, second = text.split()
        off.append(score - model(None, first) - model(first, second) - model(second, None))
    # A filter seldom takes a pair for one that it holds, and never misses one.
    assert min(off) > -1e-9 and sum(abs(value) < 1e-9 for value in off) > 0.9 * len(off)


def score_by_hand(texts, prior):
    """The log10 probability of a word after another, with pair counts rounded down to powers of two."""
    tokens = [token for text in texts for token in [*text.split(), None]]
    single, pairs = Counter(tokens), Counter(zip([None, *tokens], tokens))

    def score(first, second):
        pair = 2 ** int(math.log2(pairs[first, second])) if pairs[first, second] else 0
        share = (single[second] + 0.5) / (len(tokens) + 0.5 * (len(single) + 1))
        return math.log10((pair + prior * share) / (single[first] + prior))

    return score


def test_more_passes_give_the_same_scores(spark, docs, monkeypatch):
    some = docs.where("doc_id in (3, 6, 10)")
    odd = some.union(some).union(some.withColumn("doc_id", F.lit(None).cast("long")))

    def scores():
        return sorted((row.doc_id or -1, row.n_tokens, row.n_known, row.train_tokens, round(row.base_score, 6), round(row.score, 6)) for row in ngrams.score_texts(odd, docs).collect())

    in_one_pass = scores()
    monkeypatch.setattr(ngrams, "BROADCAST_BYTES", 1)
    assert len(in_one_pass) == 9 and scores() == in_one_pass


def test_quality_is_learnt_from_lines():
    good = ["A calm line of plain words.\nAnd one more of them.", "Some words here, and there."] * 20
    junk = ["BUY!! NOW!! BUY!! NOW!!\nBUY!! NOW!!", "x | y | z | x | y | z"] * 20
    model = quality.LineModel.fit([*good, *junk], [1] * 40 + [0] * 40)
    texts = ["Other plain words, in a line.", "SELL!! NOW!! SELL!!", ""]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    scores = model.document_scores(data, np.cumsum([0, *map(len, texts)]))
    assert scores[0] > 0.7 > 0.3 > scores[1] and 0 <= scores[2] <= 1


def test_lines_of_empty_rows():
    data, offsets = np.frombuffer(b"a\nbb\nc", np.uint8), np.array([0, 0, 0, 5, 5, 6, 6])
    _, first, lengths = quality.line_features(data, offsets)
    assert first.tolist() == [0, 1, 2, 4, 5, 6, 7]
    assert lengths.tolist() == [0, 0, 2, 3, 0, 1, 0]


@pytest.mark.parametrize("raw", ["<script>for(i=0;i<n;i++){f(i)}</script>", "<STYLE>a<b 'c</Style >", "<title>a <b</title>", "<svg><script>i<n</script></svg>"])
def test_text_after_raw_text_elements_stays(raw):
    page = pages.Page(f"<article><p>Before it.</p>{raw}<p>After it.</p><script>i<n</script><p>At the end.</p></article>")
    assert [text for _, text, _ in page.segments] == ["Before it.", "After it.", "At the end."]


def test_text_directly_in_the_body_can_be_main_text():
    model, story = pages.fit_page_model(), "Plain words of a story that goes on for a while, with commas, and stops. " * 3
    menu = "<ul class=menu><li><a href=/>Home</a><li><a href=/>News</a></ul>"
    sources = [f"<body>{story}", f"<span>{story}</span><br><b>{story}</b>", f"{menu}<h1>A title</h1>{story}<h2>Next</h2><font>{story}</font><div class=footer>All rights</div>"]
    found = [page.main_text(model.probability(page.features())) for page in map(pages.Page, sources)]
    story = story.strip()
    assert found == [story, f"{story} {story}", f"A title\n\n{story}\n\nNext\n\n{story}"]


def test_main_text_of_pages(spark):
    html = (
        "<body><ul class='menu'><li><a href=/>Home</a><li><a href=/>News</a></ul><div class=ad>Buy &amp; save</div>"
        "<article><h1>A title</h1><p>First  part &eacute;t&eacute;, with\n <b>words</b> that go on.<p>Second part, which is longer than that.</p>"
        "<script>if (a<b) '</p>'</script></article><footer>All rights</footer>"
    )
    data = spark.createDataFrame([(1, "u", html, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<p <<>", "x")], "page_id long, url string, html string, text string")
    found = {row.page_id: row.text for row in pages.main_texts(data).collect()}
    assert found[1] == "A title\n\nFirst part été, with words that go on.\n\nSecond part, which is longer than that."
    assert found[2] == found[3] == ""
