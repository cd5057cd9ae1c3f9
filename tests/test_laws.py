"""Laws of the queries whose exact choice is open: sizes, balance, repeatability, error bounds."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tilegrade.operators import predictions as PR
from tilegrade.operators import splits as S
from tilegrade.operators.cohort import exact_subsample
from tilegrade.plans import cohort, evaluation, sampling, splits, tiling
from tilegrade.plans.cohort import cohort_of
from tilegrade.sources.tables import Tables


@pytest.fixture(scope="module")
def mid_root(data_dir):
    return os.path.join(data_dir, "sf0.1")


def test_exact_subsample_size_and_partition_independence(spark, small_root):
    slides = Tables(spark, small_root).slides
    n = slides.select("image_id").distinct().count()
    a = {r.image_id for r in exact_subsample(slides, 0.25).collect()}
    b = {r.image_id for r in exact_subsample(slides.repartition(7), 0.25).collect()}
    c = {r.image_id for r in exact_subsample(slides.repartition(1), 0.25).collect()}
    assert len(a) == math.floor(n * 0.25)
    assert a == b == c
    assert len(exact_subsample(slides, 1.0).collect()) == n


def test_holdout_and_folds_laws(spark, mid_root):
    t = Tables(spark, mid_root)
    co = cohort_of(t)
    forced = {r.patient_id: r.forced for r in S.forced_groups(co).collect()}
    strata = {r.patient_id: r.stratum for r in S.group_strata(co, S.HOLDOUT_STRATA, "max").collect()}
    hold = {r.patient_id: r.is_test for r in splits.holdout_split(spark, mid_root).collect()}
    assert set(hold) == set(forced)
    unforced = [p for p in forced if not forced[p]]
    total = math.ceil(0.1 * len(unforced))
    tests = [p for p, v in hold.items() if v]
    assert len(tests) == total
    assert not any(forced[p] for p in tests)
    per = Counter(strata[p] for p in unforced)
    got = Counter(strata[p] for p in tests)
    for s, u in per.items():
        quota = total * u / len(unforced)
        assert math.floor(quota) <= got.get(s, 0) <= math.floor(quota) + 1

    fold_strata = {
        r.patient_id: r.stratum for r in S.group_strata(co, ["isup_grade", "data_provider", "marker"], "max").collect()
    }
    folds = {r.patient_id: r.fold for r in splits.kfold_assign(spark, mid_root).collect()}
    assert set(folds) == {p for p, v in hold.items() if not v}
    assert set(folds.values()) <= set(range(10))
    by_stratum = defaultdict(Counter)
    for p, f in folds.items():
        by_stratum[fold_strata[p]][f] += 1
    for counts in by_stratum.values():
        sizes = [counts.get(f, 0) for f in range(10)]
        assert max(sizes) - min(sizes) <= 1
    overall = Counter(folds.values())
    sizes = [overall.get(f, 0) for f in range(10)]
    assert max(sizes) - min(sizes) <= len(by_stratum)

    combined = splits.patient_folds(spark, mid_root).collect()
    assert len({r.patient_id for r in combined}) == len(combined) == len(hold)
    for r in combined:
        assert r.is_test == hold[r.patient_id]
        assert (r.fold is None) == r.is_test
        if not r.is_test:
            assert r.fold == folds[r.patient_id]


def test_splits_do_not_depend_on_partitioning(spark, small_root):
    co = cohort_of(Tables(spark, small_root))
    a = sorted(S.patient_folds(co).collect())
    b = sorted(S.patient_folds(co.repartition(7)).collect())
    c = sorted(S.patient_folds(co.repartition(1)).collect())
    assert a == b == c


def test_stratified_batches(spark, mid_root):
    rows = sampling.batch_stratified(spark, mid_root).collect()
    co = {r.image_id: r.isup_grade for r in cohort.build_cohort(spark, mid_root).collect()}
    assert sorted(r.image_id for r in rows) == sorted(co)
    n, b = len(rows), 16
    full = n // b
    per_batch = Counter(r.batch for r in rows)
    for k in range(full):
        assert per_batch[k] == b
    assert per_batch.get(full, 0) == n % b
    assert set(per_batch) <= set(range(full + 1))
    positions = defaultdict(set)
    for r in rows:
        positions[r.batch].add(r.position)
    for k, ps in positions.items():
        assert ps == set(range(per_batch[k]))
    labels = defaultdict(Counter)
    for r in rows:
        if r.batch < full:
            labels[co[r.image_id]][r.batch] += 1
    for counts in labels.values():
        sizes = [counts.get(k, 0) for k in range(full)]
        assert max(sizes) - min(sizes) <= 1


def test_weighted_draws_balance_grades(spark, mid_root):
    co = {r.image_id: r.isup_grade for r in cohort.build_cohort(spark, mid_root).collect()}
    draws = sampling.weighted_draws(spark, mid_root).collect()
    n = len(co)
    assert sorted(r.draw for r in draws) == list(range(n))
    assert all(r.image_id in co for r in draws)
    grades = Counter(co[r.image_id] for r in draws)
    q = 1 / len(set(co.values()))
    se = math.sqrt(q * (1 - q) / n)
    for g in set(co.values()):
        assert abs(grades.get(g, 0) / n - q) <= 4 * se
    again = sampling.weighted_draws(spark, mid_root).collect()
    assert sorted(draws) == sorted(again)


def test_score_quantiles_rank_error(spark, small_root):
    t = Tables(spark, small_root)
    bagged = PR.with_kind(PR.bag_aggregate(t.predictions), t.predictions)
    scores = defaultdict(list)
    for r in bagged.where(~F.col("is_classifier") & F.col("score").isNotNull()).collect():
        scores[(r.model, r.split)].append(r.score)
    for r in evaluation.approx_score_quantiles(spark, small_root).collect():
        vals = sorted(scores[(r.model, r.split)])
        n = len(vals)
        for i, q in enumerate(r.quantiles):
            p = (i + 1) / 10
            assert min(abs(q - v) for v in vals) <= 1e-9 * max(1.0, abs(q))
            eps = 1e-9 * max(1.0, abs(q))
            lo = sum(v < q - eps for v in vals)
            hi = sum(v <= q + eps for v in vals)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n + 1


def test_augment_laws(spark, tiny_root):
    flips = {(r.image_id, r.tile_rank): r for r in tiling.flip_transpose_augment(spark, tiny_root).collect()}
    kept = {(r.image_id, r.tile_rank): r.grid_idx for r in tiling.select_tiles(spark, tiny_root).collect()}
    grid = {(r.image_id, r.grid_idx): r.checksum for r in tiling.orient_pad_grid(spark, tiny_root).collect()}
    assert flips.keys() == kept.keys()
    for key, r in flips.items():
        if not (r.t or r.v or r.h):
            assert r.checksum == grid[(key[0], kept[key])]
    summary = {(r.image_id, r.tile_rank): r for r in tiling.invert_scale_tiles(spark, tiny_root).collect()}
    for r in tiling.brightness_contrast_augment(spark, tiny_root).collect():
        assert 0.8 <= r.gain <= 1.2 and -0.2 <= r.shift <= 0.2
        sums = summary[(r.image_id, r.tile_rank)].sum
        for c in range(3):
            assert abs(r.ymean[c] - (r.gain * sums[c] / 256 + r.shift)) < 1e-9


def test_shift_augment_identity_when_not_applied(spark, tiny_root):
    kept = {(r.image_id, r.tile_rank): r.grid_idx for r in tiling.select_tiles(spark, tiny_root).collect()}
    grid = {(r.image_id, r.grid_idx): r.checksum for r in tiling.orient_pad_grid(spark, tiny_root).collect()}
    rows = tiling.shift_augment(spark, tiny_root).collect()
    assert {(r.image_id, r.tile_rank) for r in rows} == set(kept)
    applied = 0
    for r in rows:
        assert -45 <= r.angle <= 45 and 0.9 <= r.scale <= 1.1 and abs(r.dx) <= 0.0625 and abs(r.dy) <= 0.0625
        if (r.angle, r.scale, r.dx, r.dy) == (0.0, 1.0, 0.0, 0.0):
            assert r.checksum == grid[(r.image_id, kept[(r.image_id, r.tile_rank)])]
        else:
            applied += 1
    assert 0 < applied < len(rows)


def test_tiling_profile_agrees_with_tile_scores(spark, tiny_root):
    scores = defaultdict(list)
    for r in tiling.tissue_scores(spark, tiny_root).collect():
        scores[r.image_id].append(r.tissue)
    kept = Counter(r.image_id for r in tiling.select_tiles(spark, tiny_root).collect())
    for r in tiling.tiling_profile(spark, tiny_root).collect():
        assert r.grid_tiles == len(scores[r.image_id])
        assert r.kept_tiles == kept[r.image_id] >= 1
        assert abs(r.best_tissue - max(scores[r.image_id])) < 1e-12
        assert abs(r.kept_share - r.kept_tiles / r.grid_tiles) < 1e-12


def test_random_slot_layout_is_a_repeatable_permutation(spark):
    from tilegrade.operators.features import slot_layout

    slides = spark.createDataFrame([("a", 3), ("b", 16), ("c", 40), ("d", 1)], "image_id string, M int")
    rows = slot_layout(slides, num_tiles=16, replace=False, bags=2, sample_random=True).collect()
    again = slot_layout(slides.repartition(3), num_tiles=16, replace=False, bags=2, sample_random=True).collect()
    assert sorted(rows) == sorted(again)
    per = defaultdict(list)
    for r in rows:
        per[(r.image_id, r.bag)].append((r.slot, r.tile_rank))
    m = {"a": 3, "b": 16, "c": 40, "d": 1}
    for (img, bag), cells in per.items():
        ranks = [t for _, t in sorted(cells) if t is not None]
        assert len(cells) == 16
        assert len(set(ranks)) == len(ranks) == min(16, m[img])
        assert all(0 <= t < m[img] for t in ranks)
    assert [t for _, t in sorted(per[("c", 0)])] != [t for _, t in sorted(per[("c", 1)])]


def test_order_rank_with_shared_prefixes(spark):
    from tilegrade.functions.hashing import string_order_rank

    ids = [f"slide_0000_{i:05d}" for i in range(300)] + [f"x{i}" for i in range(7)]
    df = spark.createDataFrame([(i,) for i in ids], "image_id string")
    got = {r.image_id: r.rank for r in string_order_rank(df, "image_id", total="n").collect()}
    assert got == {k: i for i, k in enumerate(sorted(ids))}
    again = {r.image_id: r.rank for r in string_order_rank(df.repartition(5), "image_id", partitions=3).collect()}
    assert again == got


def test_augmented_mosaics_follow_the_plan(spark, small_root):
    from tilegrade.plans import samples

    plain = {r.image_id: r for r in samples.build_mosaics(spark, small_root).collect()}
    rows = samples.augmented_mosaics(spark, small_root).collect()
    plan = {(r.image_id, r.bag): r.split for r in samples.split_augment_plan(spark, small_root).collect()}
    assert {(r.image_id, r.bag) for r in rows} == set(plan)
    changed = 0
    for r in rows:
        assert 0.8 <= r.gain <= 1.2 and -0.2 <= r.shift <= 0.2 and -45 <= r.angle <= 45
        identity = (r.t, r.v, r.h, r.gain, r.shift, r.angle, r.scale, r.dx, r.dy) == (
            False, False, False, 1.0, 0.0, 0.0, 1.0, 0.0, 0.0)
        if r.split == "val":
            assert identity
        if identity:
            base = plain[r.image_id]
            assert all(abs(a - b) < 1e-9 for a, b in zip(r.zsum, base.zsum))
            assert abs(r.wsum - base.wsum) < 1e-6
        else:
            changed += 1
    assert changed > 0
    test_bags = defaultdict(set)
    for r in rows:
        if r.split == "test":
            test_bags[r.image_id].add((r.t, r.v, r.h, r.gain, r.shift))
    assert any(len(v) > 1 for v in test_bags.values())


def test_flip_augment_matches_numpy_on_sample_slides(spark, tiny_root):
    import numpy as np

    s = 16
    grid = {(r.image_id, r.tile_rank): r.grid_idx for r in tiling.select_tiles(spark, tiny_root).collect()}
    images = {
        r.image_id: np.frombuffer(bytes(r.image.data), np.uint8).reshape(r.image.height, r.image.width, 3)
        for r in Tables(spark, tiny_root).slide_images.where("level = 1").collect()
    }
    checked = 0
    for r in tiling.flip_transpose_augment(spark, tiny_root).collect():
        img = images[r.image_id]
        if img.shape[1] > img.shape[0]:
            img = np.transpose(img, (1, 0, 2))
        h, w = img.shape[:2]
        ph, pw = (-h) % s, (-w) % s
        padded = np.full((h + ph, w + pw, 3), 255, np.uint8)
        padded[ph // 2 : ph // 2 + h, pw // 2 : pw // 2 + w] = img
        g = grid[(r.image_id, r.tile_rank)]
        row, col = divmod(g, padded.shape[1] // s)
        tile = padded[row * s : (row + 1) * s, col * s : (col + 1) * s]
        if r.t:
            tile = np.transpose(tile, (1, 0, 2))
        if r.v:
            tile = tile[::-1]
        if r.h:
            tile = tile[:, ::-1]
        flat = tile.reshape(-1).astype(np.int64)
        assert r.checksum == int((flat * np.arange(1, flat.size + 1)).sum())
        checked += 1
    assert checked == len(grid)


def test_split_balance_adds_up(spark, mid_root):
    rows = splits.split_balance(spark, mid_root).collect()
    co = cohort.build_cohort(spark, mid_root).where("patient_id is not null")
    assert sum(r.slides for r in rows) == co.count()
    assert sum(r.patients for r in rows) == co.select("patient_id", "isup_grade").distinct().count()
    by_role = defaultdict(float)
    for r in rows:
        by_role[r.role] += r.share
    assert all(abs(v - 1.0) < 1e-9 for v in by_role.values())
    assert set(by_role) == {"holdout"} | {f"fold_{k}" for k in range(10)}


def test_fold_statistics_normalisation(spark, small_root):
    from tilegrade.plans import samples
    from tilegrade.sources.tables import Tables as T

    rows = samples.normalise_with_fold_stats(spark, small_root).collect()
    stats = {(r.stratum_col, r.stratum): r for r in samples.fold_image_stats(spark, small_root).where("fold = 0").collect()}
    means = {(r.image_id, r.tile_rank): r.mean for r in tiling.tile_channel_stats(spark, small_root).collect()}
    prov = {r.image_id: r.data_provider for r in tiling.slide_providers(T(spark, small_root).slides).collect()}
    assert rows and len(rows) == len(means)
    for r in rows:
        p = prov.get(r.image_id)
        st = (stats.get(("data_provider", p)) if p is not None else None) or stats[(None, None)]
        m = means[(r.image_id, r.tile_rank)]
        for c in range(3):
            assert abs(r.zmean[c] - (m[c] - st.mean[c]) / st.std[c]) < 1e-9
