"""Personal data in text: spans proposed by patterns, confirmed by checksums, scored by context."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilegrade.llm.tables import text_or_empty

# Each pattern starts only where a run of its first character class starts, or where the previous
# match ended, and its repeats never give back what they took. That finds the same matches as the
# plain pattern in time linear in the text.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

#: Countries by the length of their account numbers, those that use such numbers without having registered them included.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# The country fixes where a number ends, whatever word, code or date comes next.
IBAN = (
    r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:"
    + "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_LENGTHS.items())
    + r")(?![A-Za-z0-9])"
)

#: Kind, pattern, a cheap test that every text with a match passes, words that make it likelier, score without them.
KINDS = (
    ("email", EMAIL, r"@", "mail|contact|write|schreib|correo|courriel", 0.9),
    ("ip", IP, r"[0-9]\.[0-9]", r"\bip\b|address|host|server|login", 0.6),
    ("card", CARD, r"[0-9][ -]?[0-9]", "card|visa|credit|karte|tarjeta|carte|pay", 0.7),
    ("phone", PHONE, r"\+[0-9]", "phone|call|tel|mobil|fax|whatsapp", 0.7),
    ("iban", IBAN, r"[A-Z]{2}[0-9]{2}", "iban|account|bank|konto|cuenta|compte", 0.9),
)
CONTEXT_CHARS = 40
SPANS = "array<struct<kind:string,start:int,end:int,text:string,score:double>>"
#: Numbers that are added up in one go.
BLOCK = 256


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn_valid(text: Column) -> Column:
    """Whether the digits in ``text`` pass the Luhn check."""

    def doubled(digit: Column) -> Column:
        return F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    total = F.aggregate(
        F.split(F.reverse(_digits(text)), ""),
        F.struct(F.lit(0).alias("sum"), F.lit(False).alias("odd")),
        lambda state, c: F.struct(
            (state["sum"] + F.when(state["odd"], doubled(c.cast("int"))).otherwise(c.cast("int"))).alias("sum"),
            (~state["odd"]).alias("odd"),
        ),
        lambda state: state["sum"],
    )
    return total % 10 == 0


def mod97_valid(text: Column) -> Column:
    """Whether an account number's check digits are right: rearranged, letters as 10 to 35, it is 1 modulo 97."""
    code = F.replace(text, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(code, F.lit(5)), F.substring(code, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        letter = c >= "A"
        return (rest * F.when(letter, 100).otherwise(10) + F.ascii(c) - F.when(letter, 55).otherwise(48)) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _confirmed(kind: str, hit: Column) -> Column:
    n = F.length(_digits(hit))
    if kind == "ip":
        return hit.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return n.between(13, 19) & luhn_valid(hit)
    if kind == "phone":
        return n.between(9, 15)
    if kind == "iban":
        return mod97_valid(hit)
    return F.lit(True)


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), 0)


def running_totals(numbers: Column) -> Column:
    """The sum of an integer array up to each of its places.

    An array that grows is copied at each step, so it grows in blocks, and then by whole blocks.
    """

    def last(values: Column) -> Column:
        return F.get(values, F.size(values) - 1)

    def totals(values: Column) -> Column:
        def step(state: Column, number: Column) -> Column:
            total = state["sum"] + number
            return F.struct(total.alias("sum"), F.concat(state["totals"], F.array(total)).alias("totals"))

        start = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("totals"))
        return F.aggregate(values, start, step, lambda state: state["totals"])

    def blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda start: totals(F.slice(values, start, BLOCK)))

    def joined(found: Column) -> Column:
        return F.flatten(F.zip_with(found, totals(F.transform(found, last)), lambda own, end: F.transform(own, lambda n: n + end - last(own))))

    return _bound(_bound(numbers, blocks), joined)


def _spans(text: Column, kind: str, pattern: str, hint: str, words: str, score: float) -> Column:
    """The confirmed spans of one kind, in order. Positions add up the lengths of the matches and the gaps between them."""

    def span(pair: Column, end: Column) -> Column:
        near = F.lower(F.substring(pair["gap"], -CONTEXT_CHARS, CONTEXT_CHARS)).rlike(words)
        return F.struct(
            F.lit(kind).alias("kind"), (end - F.length(pair["hit"])).alias("start"), end.alias("end"), pair["hit"].alias("text"),
            F.when(near, (1 + F.lit(score)) / 2).otherwise(F.lit(score)).alias("score"),
        )

    def placed(pairs: Column) -> Column:
        ends = running_totals(F.transform(pairs, lambda pair: F.length(pair["gap"]) + F.length(pair["hit"])))
        return F.filter(F.zip_with(pairs, ends, span), lambda found: _confirmed(kind, found["text"]))

    # The text after the last match is a gap without a match.
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    matched = _bound(F.filter(pairs, lambda pair: pair["hit"].isNotNull()), placed)
    return F.when(text.rlike(hint), matched).otherwise(F.array().cast(SPANS))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``spans`` of personal data in each whole text, by kind as in KINDS, then start.

    A span has its kind, start and end in characters (end exclusive), the matched text and a score
    from 0 to 1, raised when a word that goes with the kind stands shortly before. Cards must pass
    the Luhn check and account numbers the modulo-97 check. Every row is worked on alone, without a
    shuffle. Null and empty texts have no spans, repeated rows give repeated results, and other
    columns are not read.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    kinds = [_spans(F.col("text"), *kind).alias(kind[0]) for kind in KINDS]
    return texts.select("doc_id", *kinds).select("doc_id", F.concat(*(kind[0] for kind in KINDS)).alias("spans"))


def span_report(found: DataFrame) -> DataFrame:
    """Counts per kind and the spans as text, ``kind:start:end`` joined by commas, with a digest of the four common kinds."""
    common = ("email", "ip", "card", "phone")
    spans = F.col("spans")

    def place(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, common),
        F.sha2(F.array_join(F.transform(F.filter(spans, lambda s: s["kind"].isin(*common)), place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform(spans, place), ",").alias("spans"),
        F.array_join(F.transform(spans, lambda s: F.format_number(s["score"], 2)), ",").alias("scores"),
    )
