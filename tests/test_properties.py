"""Property tests of the per-image helpers and the cut search, on generated inputs."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tilegrade.functions import raster as R
from tilegrade.operators import calibrate as CB

shapes = st.tuples(st.integers(1, 40), st.integers(1, 40), st.sampled_from([1, 3]))


@st.composite
def images(draw):
    h, w, c = draw(shapes)
    seed = draw(st.integers(0, 2**31 - 1))
    return np.random.default_rng(seed).integers(0, 256, (h, w, c), dtype=np.uint8)


@given(images(), st.sampled_from([4, 8, 16]), st.sampled_from([0, 2, 4]))
@settings(max_examples=60, deadline=None)
def test_tiles_reassemble_to_the_padded_slide(img, s, pad_mode):
    padded = R.pad_to_grid(R.orient(img), s, pad_mode, 255)
    assert padded.shape[0] % s == 0 and padded.shape[1] % s == 0
    assert padded.shape[0] >= padded.shape[1] or img.shape[1] <= img.shape[0]
    tiles = R.cut_grid(padded, s)
    rows, cols = padded.shape[0] // s, padded.shape[1] // s
    back = tiles.reshape(rows, cols, s, s, -1).transpose(0, 2, 1, 3, 4).reshape(padded.shape)
    assert np.array_equal(back, padded)
    top, _ = R.pad_amounts(R.orient(img).shape[0], s, pad_mode)
    left, _ = R.pad_amounts(R.orient(img).shape[1], s, pad_mode)
    oriented = R.orient(img)
    assert np.array_equal(padded[top : top + oriented.shape[0], left : left + oriented.shape[1]], oriented)


@given(images(), st.booleans(), st.booleans(), st.booleans())
@settings(max_examples=60, deadline=None)
def test_flips_undo_themselves(img, t, v, h):
    once = R.flip_transpose(img, t, v, h)
    if not t:
        assert np.array_equal(R.flip_transpose(once, False, v, h), img)
    assert sorted(once.reshape(-1).tolist()) == sorted(img.reshape(-1).tolist())


@given(images(), st.sampled_from([4, 8]))
@settings(max_examples=40, deadline=None)
def test_ranks_are_a_permutation_and_kept_is_a_prefix(img, s):
    ranked = R.rank_tiles(img, s, 0, 255, 0.03, 0)
    n = ranked["tiles"].shape[0]
    assert sorted(ranked["rank"].tolist()) == list(range(n))
    kept_ranks = sorted(ranked["rank"][ranked["kept"]].tolist())
    assert kept_ranks == list(range(len(kept_ranks))) and kept_ranks[0] == 0
    assert (np.diff(ranked["ink"][ranked["order"]]) <= 0).all()


@given(st.lists(st.tuples(st.integers(0, 5), st.floats(-1.5, 6.5, allow_nan=False)), min_size=2, max_size=60))
@settings(max_examples=60, deadline=None)
def test_cut_search_never_ends_below_the_defaults(pairs):
    bins = np.array([int(np.floor(s * 100)) for _, s in pairs], dtype=np.int64)
    labels = np.array([t for t, _ in pairs], dtype=np.int64)
    counts = np.ones(len(pairs), dtype=np.int64)
    cuts, base, best = CB.coordinate_ascent(bins, labels, counts, [50, 150, 250, 350, 450])
    assert all(a < b for a, b in zip(cuts, cuts[1:]))
    if not np.isnan(base):
        assert best >= base - 1e-12
    preds = np.searchsorted(np.array(cuts), bins, side="right")
    again = CB.kappa_of_grid(labels, preds, counts)
    assert (np.isnan(again) and np.isnan(best)) or abs(again - best) < 1e-12
