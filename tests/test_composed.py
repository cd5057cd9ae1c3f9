"""Samples through functions of the caller's choice, and scores averaged over random bags of tiles."""

from __future__ import annotations

import numpy as np
import pytest

from tilegrade.functions import raster as R
from tilegrade.operators import splits as S
from tilegrade.operators.composed import composed_samples, hide_corner, random_ranks, score_bags
from tilegrade.operators.features import slot_layout
from tilegrade.plans import samples as SM
from tilegrade.plans.cohort import cohort_of
from tilegrade.plans.tiling import slides_at_level
from tilegrade.sources.tables import Tables

SLIDES = "image_id string, image struct<height int, width int, channels int, dtype string, data binary>"


def made_up_slides(spark, tiles: dict[str, int]):
    """Slides of as many 16 x 16 tiles in a column, each darker than the one below."""
    draw, rows, images = np.random.default_rng(3), [], {}
    for image_id, n in tiles.items():
        levels = np.linspace(0, 150, n).astype(int).repeat(16)[:, None, None]
        images[image_id] = (levels + draw.integers(0, 5, (16 * n, 16, 3))).astype(np.uint8)
        rows.append((image_id, (16 * n, 16, 3, "uint8", bytearray(images[image_id].tobytes()))))
    return spark.createDataFrame([*rows, ("without", None)], SLIDES), images


def pixels(row) -> np.ndarray:
    return np.frombuffer(row.sample.data, "<f4").reshape(row.height, row.width, row.channels)


def test_jobs_on_odd_tables(spark, odd_root):
    usual = {r.image_id for r in SM.build_mosaics(spark, odd_root).collect()}
    assert sorted(r.image_id for r in SM.custom_samples_job(spark, odd_root).collect()) == sorted(usual)
    scored = SM.score_bags_job(spark, odd_root).collect()
    assert {r.image_id for r in scored} <= usual and len({(r.fold, r.image_id) for r in scored}) == len(scored)
    assert all(np.isfinite(r.prediction_raw) for r in scored)


def test_sixteen_standardised_tiles_are_the_usual_mosaics(spark, tiny_root):
    made = SM.custom_samples_job(spark, tiny_root, ["standardise"], [], num_tiles=16, replace=True)
    usual = {r.image_id: r for r in SM.build_mosaics(spark, tiny_root).collect()}
    found = made.collect()
    assert made.columns == ["image_id", "height", "width", "channels", "zsum", "wsum"]
    assert {r.image_id for r in found} == set(usual) and len(found) == len(usual)
    for r in found:
        assert (r.height, r.width, r.channels) == (64, 64, 3)
        assert r.zsum == pytest.approx(usual[r.image_id].zsum) and r.wsum == pytest.approx(usual[r.image_id].wsum)


def test_a_mosaic_holds_every_tile_once(spark):
    slides, images = made_up_slides(spark, {"one": 1, "four": 4, "five": 5})
    for r in composed_samples(slides).collect():
        tiles = ((255 - images[r.image_id].astype(float)) / 255).reshape(-1, 16, 16, 3)
        side = {"one": 1, "four": 2, "five": 3}[r.image_id]
        expected = np.zeros((16 * side, 16 * side, 3))
        for i, tile in enumerate(tiles):
            y, x = 16 * (i // side), 16 * (i % side)
            expected[y : y + 16, x : x + 16] = tile
        assert pixels(r) == pytest.approx(expected, abs=1e-6)
        assert r.zsum == pytest.approx(expected.sum(axis=(0, 1)).tolist())
    assert composed_samples(slides).count() == 3


def test_functions_run_in_order_and_see_the_slide(spark):
    slides, _ = made_up_slides(spark, {"a": 2, "b": 3})
    slides = slides.selectExpr("*", "image_id = 'a' dark")
    plain = {r.image_id: pixels(r) for r in composed_samples(slides).collect()}

    def lift(tile, slide):
        return tile + (2.0 if slide["dark"] else 1.0)

    made = composed_samples(slides, [lift, hide_corner(8)], ["turn", lambda mosaic, slide: mosaic[:20]]).collect()
    for r in made:
        expected = np.zeros_like(plain[r.image_id])
        for slot in range({"a": 2, "b": 3}[r.image_id]):
            y, x = 16 * (slot // 2), 16 * (slot % 2)
            expected[y : y + 16, x : x + 16] = plain[r.image_id][y : y + 16, x : x + 16] + (2 if r.dark else 1)
            expected[y : y + 8, x : x + 8] = 0
        turned = expected.transpose(1, 0, 2)[:, ::-1][:20]
        assert pixels(r) == pytest.approx(turned, abs=1e-6)
    with pytest.raises(ValueError, match="unknown image functions"):
        composed_samples(slides, ["sharpen"])


@pytest.mark.parametrize("replace", [True, False])
def test_random_tiles_are_those_of_the_slot_layout(spark, replace):
    tiles = {"a": 3, "b": 16, "c": 40, "d": 1}
    slides = spark.createDataFrame(list(tiles.items()), "image_id string, M int")
    layout = {}
    for r in slot_layout(slides, 16, replace, bags=2, sample_random=True, seed=7).collect():
        layout.setdefault((r.image_id, r.bag), {})[r.slot] = r.tile_rank
    for (image_id, bag), slots in layout.items():
        assert random_ranks(image_id, tiles[image_id], 16, replace, 7, bag) == [slots[i] for i in range(16)]


def test_batches_do_not_change_scores(spark):
    slides, _ = made_up_slides(spark, {"a": 2, "b": 20, "c": 5})
    norms = "array(named_struct('fold', 0, 'norm_mean', array(0D, 0D, 0D), 'norm_std', array(1D, 1D, 1D)), named_struct('fold', 3, 'norm_mean', array(1D, 0D, 0D), 'norm_std', array(2D, 1D, 0D))) norms"
    slides = slides.selectExpr("*", "if(image_id = 'a', 0, 3) bags", norms).coalesce(1)
    sizes = []
    for batch_size in (1, 4, 100):

        def make_model(most=batch_size):
            def model(batch):
                assert len(batch) <= most
                return batch[:, ::3, 1::5].sum(axis=(1, 2))

            return model

        sizes.append(sorted(score_bags(slides, make_model, seed=1, batch_size=batch_size).collect()))
    assert sizes[0] == sizes[1] == sizes[2]
    assert [(r.image_id, r.fold, len(r.bag_outputs)) for r in sizes[0]] == [("a", 0, 1), ("a", 3, 1), ("b", 0, 3), ("b", 3, 3), ("c", 0, 3), ("c", 3, 3)]
    for r in sizes[0]:
        assert r.output == pytest.approx(np.mean(r.bag_outputs, axis=0).tolist())


def test_ranks_and_flips_give_the_scores(spark, small_root):
    rows = SM.score_bags_job(spark, small_root).collect()
    cohort = {r.image_id: r for r in cohort_of(Tables(spark, small_root)).collect()}
    images = {r.image_id: r.image for r in slides_at_level(Tables(spark, small_root)).select("image_id", "image").collect()}
    stats = {(r.fold, r.stratum_col and (r.stratum or "none")): r for r in SM.fold_image_stats(spark, small_root).collect()}
    k, j = np.arange(1, 49), np.arange(1, 9)
    weights = (np.outer(k, j) % 13 - 6) / 10
    for r in rows:
        image, provider = images[r.image_id], cohort[r.image_id].data_provider
        own = stats.get((r.fold, provider))
        norm = own if own and 0 not in own.std else stats[r.fold, None]
        ranked = R.rank_tiles(R.to_array(image.height, image.width, image.channels, image.data), 16, 0, 255, 0.03)
        kept = int(ranked["kept"].sum())
        assert len(r.ranks) == len(r.flips) == len(r.bag_scores) == (5 if r.split == "test" else 1)
        for ranks, flips, score in zip(r.ranks, r.flips, r.bag_scores, strict=True):
            assert all(0 <= rank < kept for rank in ranks) and (r.split == "val" or kept < 16 or len(set(ranks)) == 16)
            assert r.split == "test" or (ranks == [i % kept for i in range(16)] and not any(flips))
            corners = []
            for rank, flip in zip(ranks, flips, strict=True):
                tile = (1 - ranked["tiles"][ranked["order"][rank]] / 255 - norm.mean) / norm.std
                tile = tile.transpose(1, 0, 2) if flip & 1 else tile
                tile = tile[::-1] if flip & 2 else tile
                tile = tile[:, ::-1] if flip & 4 else tile
                corners += tile[:8, 8:].mean(axis=(0, 1)).tolist()
            assert score == pytest.approx(np.maximum(0, corners @ weights).sum())
        assert r.prediction_raw == pytest.approx(np.mean(r.bag_scores)) and 0 <= r.prediction <= 5
        assert r.isup_grade == cohort[r.image_id].isup_grade
    slides = cohort_of(Tables(spark, small_root))
    roles = S.split_by_fold(S.fold_column(slides, S.stand_in_folds(slides)))
    expected = {(r.fold, r.image_id, r.split) for r in roles.where("fold < 5 and split != 'train'").collect() if r.image_id in images}
    assert {(r.fold, r.image_id, r.split) for r in rows} == expected and len(rows) == len(expected)
