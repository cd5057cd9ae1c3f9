"""Near duplicates: groups of texts whose word-shingle sets are similar, found without comparing all pairs.

Similar sets are found by prefix filtering, almost always on single shingles. The shingle domain is cut into many parts by
hash, for each band of set sizes anew. Two sets with a Jaccard similarity of 3/4 differ in so few
shingles that in all parts but a bounded number they hold exactly the same. A signature names a part
and what a set holds of it; a set gives one signature more than the parts that may differ, the
rarest first, so two similar sets always share one. Rarity only decides which signatures are used,
never whether a link is found; it keeps common passages from bringing unrelated texts together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilegrade.functions.sizing import small_side
from tilegrade.llm.tables import keep_rows, map_batches, stored, text_or_empty
from tilegrade.llm.words import WHITE_SPACE, mix, row_slices, shingle_hashes, text_bytes, word_hashes, word_spans

U = np.uint64
#: Sets are linked when SHARED / OF of their union is in both.
SHARED, OF = 3, 4
#: Largest set size of the first band and the factor from one band to the next.
FIRST_BAND, BAND_FACTOR = 64, 4
PARTS_PER_SHINGLE = 2
#: Shingles known to be common, at most; a shingle is listed when a task meets it in so many texts.
COMMON_SHINGLES, COMMON_IN_TASK = 500_000, 3
#: Bits of the parity vector that rules out pairs of sets.
PARITY_BITS = 8192
#: Members of a group that one task compares with as many others.
BLOCK = 2000


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, offsets = text_bytes(texts)
    for low, high in row_slices(offsets):
        part = data[offsets[low] : offsets[high]]
        begin, end, first = word_spans(part, offsets[low : high + 1] - offsets[low], WHITE_SPACE)
        hashes, at = shingle_hashes(word_hashes(part, begin, end), first)
        for row in range(high - low):
            yield np.unique(hashes[at[row] : at[row + 1]])


def set_id(members: np.ndarray) -> int:
    """A 64-bit name of a set; 0 for the empty one."""
    total = members.sum(dtype=U, keepdims=True) + U(len(members))
    name = mix(total) ^ mix(np.bitwise_xor.reduce(mix(members), keepdims=True))
    return int(name.view(np.int64)[0]) if len(members) else 0


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets share enough of their union."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return OF * shared >= SHARED * (len(a) + len(b) - shared)


def parity(members: np.ndarray) -> bytes:
    """A bit vector that sets differing in n members differ in by n bits at most."""
    flips = np.bincount((mix(members) % U(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(flips.astype(np.uint8)).tobytes()


def most_different(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many members two similar sets of sizes ``a`` and ``b`` can differ."""
    return (a + b) * (OF - SHARED) // (OF + SHARED)


def signatures(members: np.ndarray, commonness: np.ndarray) -> np.ndarray:
    """The signatures of one set: as many as its partner may differ in, and one more, per band it has partners in."""
    size = len(members)
    if size < SHARED:
        return np.zeros(0, U)  # so small a set is similar to its equals only
    largest = size * OF // SHARED
    wanted = int(most_different(size, largest)) + 1
    found, band, top = [], 0, FIRST_BAND
    while top < size:
        band, top = band + 1, top * BAND_FACTOR
    while True:
        parts = PARTS_PER_SHINGLE * max(top, 1024)
        part = (mix(members) % U(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        starts = np.flatnonzero(np.diff(part[order], prepend=-1))
        held = np.add.reduceat(mix(members[order] + U(band)), starts)
        common = np.minimum.reduceat(commonness[order], starts)
        tokens = mix(held + part[order][starts].astype(U))
        if len(tokens) < wanted:  # parts that hold nothing agree as well, and come last
            empty = np.setdiff1d(np.arange(wanted), part)[: wanted - len(tokens)]
            tokens = np.concatenate((tokens, mix(empty.astype(U) + U((band + 1) << 40))))
            common = np.concatenate((common, np.full(len(empty), np.iinfo(np.int64).max)))
        found.append(tokens[np.lexsort((tokens, common))[:wanted]])
        if largest <= top:
            return np.concatenate(found)
        band, top = band + 1, top * BAND_FACTOR


def describe_sets(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per row its set's name, size and parity vector; and the shingles that are common, with their number of texts."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, seen, held = [], [], 0
            for members in shingle_sets(batch.column(1)):
                rows.append((set_id(members), len(members), parity(members)))
                seen.append(members)
                held += len(members)
            shingles, counts = np.unique(np.concatenate(seen), return_counts=True) if held else (np.zeros(0, U), np.zeros(0, np.int64))
            often = counts >= COMMON_IN_TASK
            names, sizes, bits = zip(*rows, strict=True) if rows else ((), (), ())
            many = int(often.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([batch.column(0), pa.nulls(many, pa.int64())]),
                    pa.array([*names, *shingles[often].astype(np.int64).tolist()], pa.int64()),
                    pa.array([*sizes, *counts[often].tolist()], pa.int64()),
                    pa.array([*bits, *[None] * many], pa.binary()),
                ],
                ["doc_id", "name", "size", "parity"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    both = stored(map_batches(texts, describe, "doc_id long, name long, size long, parity binary"))
    common = both.where("parity is null").groupBy("name").agg(F.sum("size").alias("texts")).orderBy(F.desc("texts"), "name")
    return both.where("parity is not null"), common.limit(COMMON_SHINGLES)


def signature_rows(docs: DataFrame, common: DataFrame) -> DataFrame:
    """``signature`` and ``name`` of the set, for every signature of every text."""
    listed = common.toArrow()
    names = listed["name"].to_numpy().astype(np.int64).view(U)
    order = np.argsort(names)
    level = np.log2(listed["texts"].to_numpy().astype(float) + 1).astype(np.int64) if len(names) else np.zeros(0, np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((np.append(names[order], U(2**64 - 1)), np.append(level[order], 0)))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, levels = shared.value
        for batch in batches:
            known, out, owner = set(), [], []
            for members in shingle_sets(batch.column(0)):
                name = set_id(members)
                if name in known:
                    continue
                known.add(name)
                at = np.searchsorted(names, members)
                found = signatures(members, np.where(names[at] == members, levels[at], 0))
                out.append(found)
                owner.append(np.full(len(found), name, np.int64))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out).view(np.int64)), pa.array(np.concatenate(owner))], ["signature", "name"])

    return map_batches(docs.select(text_or_empty().alias("text")), sign, "signature long, name long")


def shared_signatures(rows: DataFrame) -> DataFrame:
    """Per signature that several sets have, each other set (``name``) with the first one (``lead``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = lead = previous = None
        for batch in batches:
            signature, name = (column.to_numpy() for column in batch.columns)
            new = np.concatenate(([last is None or signature[0] != last], signature[1:] != signature[:-1])) if len(name) else np.zeros(0, bool)
            if not len(name):
                continue
            at = np.maximum.accumulate(np.where(new, np.arange(len(name)), -1))
            leads = np.where(at >= 0, name[at], lead if lead is not None else 0)
            repeated = np.concatenate(([not new[0] and name[0] == previous], ~new[1:] & (name[1:] == name[:-1])))
            keep = (leads != name) & ~repeated
            last, lead, previous = signature[-1], leads[-1], name[-1]
            yield pa.RecordBatch.from_arrays([pa.array(leads[keep]), pa.array(name[keep])], ["lead", "name"])

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartition(parts, "signature").sortWithinPartitions("signature", "name")
    return map_batches(dealt, run, "lead long, name long").distinct()


def possible_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of set names (``a``, ``b``) that sizes and parity vectors don't rule out."""
    bits = sets.select("name", "size", "parity")
    near = (
        pairs.join(bits.toDF("a", "size_a", "parity_a"), "a")
        .join(bits.toDF("b", "size_b", "parity_b"), "b")
        .where(f"{OF} * least(size_a, size_b) >= {SHARED} * greatest(size_a, size_b)")
    )

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(n).to_pylist()), np.uint64).reshape(batch.num_rows, -1) for n in ("parity_a", "parity_b"))
                apart = np.bitwise_count(left ^ right).sum(1, dtype=np.int64)
                fits = apart <= most_different(batch.column("size_a").to_numpy(), batch.column("size_b").to_numpy())
                yield batch.select(["a", "b"]).filter(pa.array(fits))

    return stored(map_batches(near, possible, "a long, b long"))


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose texts have similar sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b")), strict=True)
            yield batch.select(["a", "b"]).filter(pa.array([similar(*pair) for pair in both], pa.bool_()))

    joined = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a").select("a", "b", "text_a", "text_b")
    return stored(map_batches(joined, compare, "a long, b long"))


def connected(pairs: DataFrame, sets: DataFrame, docs: DataFrame, links: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Links between sets, enough to connect all that similar ``pairs`` and earlier ``links`` connect; and the roots they give.

    Twice every group of connected sets tries one of its pairs with another group by their texts, so a
    text moves about once however many partners it has. Nearly all pairs are inside a group by then
    and need no trial; the last round tries all others.
    """
    ids = pairs.select(F.col("a").alias("name")).union(pairs.select("b")).distinct().join(sets.select("name", "doc_id"), "name")
    texts = stored(docs.select("doc_id", text_or_empty().alias("text")).join(small_side(stored(ids)), "doc_id").select("name", "text"))
    roots = components(links) if links is not None else None
    for last in (False, False, True):
        if roots is None:
            between = pairs.select("a", "b", F.col("a").alias("root_a"), F.col("b").alias("root_b"))
        else:
            between = pairs.join(roots.toDF("a", "root_a"), "a", "left").join(roots.toDF("b", "root_b"), "b", "left")
            between = between.select("a", "b", F.coalesce("root_a", "a").alias("root_a"), F.coalesce("root_b", "b").alias("root_b"))
        between = stored(between.where("root_a <> root_b"))
        if between.isEmpty():
            break
        if last:
            tried = between.select("a", "b")
        else:
            ends = between.select("a", "b", F.explode(F.array("root_a", "root_b")).alias("root"))
            tried = stored(ends.groupBy("root").agg(F.min(F.struct("a", "b")).alias("pair")).select("pair.*").distinct())
        found = similar_pairs(tried, texts)
        links = found if links is None else links.union(found)
        pairs = between.select("a", "b").join(tried, ["a", "b"], "left_anti")
        roots = components(links)
    if links is None:  # there were no pairs at all
        links, roots = pairs, components(pairs)
    return links, roots


def components(links: DataFrame) -> DataFrame:
    """``name`` and ``root``, the smallest name that links (``a``, ``b``) lead to, of every linked name.

    Each round every name takes the smallest root around it, and then that root's root, until none changes.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    roots = stored(edges.groupBy(F.col("a").alias("name")).agg(F.least(F.min("b"), F.first("a")).alias("root")))
    while True:
        around = edges.join(roots.toDF("b", "near"), "b").groupBy(F.col("a").alias("name")).agg(F.min("near").alias("near"))
        moved = roots.join(around, "name").select("name", "root", F.least("root", "near").alias("next"))
        jump = roots.toDF("next", "beyond")
        new = stored(moved.join(jump, "next").select("name", F.least("next", "beyond").alias("root"), (F.least("next", "beyond") != F.col("root")).alias("changed")))
        roots = new.select("name", "root")
        if new.where("changed").isEmpty():
            return roots


def pairs_left(groups: DataFrame, sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs inside a group (same ``lead``) that may be similar and aren't connected yet.

    A group is cut into blocks and every two blocks meet in one task, which compares sizes and parity
    vectors only; what passes is nearly always similar.
    """
    members = groups.union(groups.select("lead", F.col("lead").alias("name"))).distinct()
    members = members.join(roots, "name", "left").withColumn("root", F.coalesce("root", "name"))
    sizes = members.groupBy("lead").agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    open_groups = sizes.where("n > 2 and low <> high").select("lead", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    members = members.join(open_groups, "lead").join(sets.select("name", "size", "parity"), "name")
    own = F.pmod(F.hash("name"), "blocks")
    meeting = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least("own", other).alias("i"), F.greatest("own", other).alias("j")))
    dealt = members.withColumn("own", own).withColumn("meet", F.explode(meeting)).select("lead", "meet.i", "meet.j", "own", "name", "root", "size", "parity")

    def compare(table: pa.Table) -> pa.Table:
        name, root, size, own = (table[c].to_numpy() for c in ("name", "root", "size", "own"))
        bits = np.frombuffer(b"".join(table["parity"].to_pylist()), np.uint64).reshape(len(name), -1)
        across = table["i"][0].as_py() != table["j"][0].as_py()
        found = []
        for row in range(len(name) - 1):
            others = np.arange(row + 1, len(name))
            small, large = np.minimum(size[row], size[others]), np.maximum(size[row], size[others])
            others = others[(root[others] != root[row]) & (OF * small >= SHARED * large) & ((own[others] != own[row]) | (not across))]
            apart = np.bitwise_count(bits[others] ^ bits[row]).sum(1, dtype=np.int64)
            others = others[apart <= most_different(size[others], size[row])]
            found.append(np.stack((np.full(len(others), name[row]), name[others]), 1))
        pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
        return pa.table({"a": pairs.min(1, initial=np.iinfo(np.int64).max), "b": pairs.max(1, initial=np.iinfo(np.int64).min)})

    return dealt.groupBy("lead", "i", "j").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id``, ``n_shingles`` and ``component_id`` per row of ``docs``.

    A text's set has its distinct runs of five words (A-Z in lower case), or its whole sequence if it
    is shorter. Texts are linked when at least three quarters of the union of their sets is in both.
    ``component_id`` is the smallest doc_id that links lead to, the row's own included.

    Equal sets are handled as one throughout, so copies cost nothing beyond their first scan. Null and
    empty texts and texts without words have no set and link with nothing; rows that repeat a doc_id
    belong together; a null doc_id stays null in an unlinked row. Other columns are not read.
    """
    rows, common = describe_sets(docs)
    sets = stored(rows.where("size > 0").groupBy("name").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("parity").alias("parity")))
    groups = stored(shared_signatures(signature_rows(docs, common)))
    links, roots = connected(possible_pairs(groups.toDF("a", "b"), sets), sets, docs)
    _, roots = connected(stored(pairs_left(groups, sets, roots)), sets, docs, links)
    owners = sets.select("name", "doc_id").join(roots, "name", "left").withColumn("root", F.coalesce("root", "name"))
    first = owners.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = owners.join(first, "root").select(F.col("name").alias("_name"), "component_id")
    joined = rows.join(named, (rows["name"] == named["_name"]) & (rows["size"] > 0), "left")
    return joined.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id, all columns as they were."""
    return keep_rows(docs, near_duplicates(docs).where("component_id <=> doc_id"))
