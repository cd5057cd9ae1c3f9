"""Near copies of slides and connected components against all-pairs versions."""

from __future__ import annotations

import itertools

import numpy as np

from tilegrade.operators.components import connected_components
from tilegrade.operators.copies import copy_links
from tilegrade.plans.splits import group_copies

IMAGES = "image_id string, image struct<height int, width int, channels int, dtype string, data binary>"


def groups_of(nodes, links):
    root = {node: node for node in nodes}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {node: low if r == high else r for node, r in root.items()}
    return root


def test_connected_components(spark):
    draw, links = np.random.default_rng(1), [(f"c{i:03}", f"c{i + 1:03}") for i in range(120)]
    links += [("hub", f"x{i}") for i in range(200)] + [("b", "a"), ("a", "b"), ("z", "z"), ("only", None)]
    links += [tuple(f"r{n}" for n in draw.integers(0, 150, 2)) for _ in range(90)]
    nodes = {node for link in links if None not in link and link[0] != link[1] for node in link}
    found = connected_components(spark.createDataFrame(links, "a string, b string")).collect()
    assert len(found) == len(nodes)
    assert dict(found) == groups_of(nodes, [link for link in links if set(link) <= nodes])
    assert connected_components(spark.createDataFrame([], "a string, b string")).collect() == []


def differ(a, b):
    """The least mean difference over pixels that aren't white in both, over all orientations of equal sides."""
    ways = [np.rot90(side, k) for side in (b, b[:, ::-1]) for k in range(4)]
    found = [np.inf]
    for way in ways:
        if way.shape == a.shape:
            inked = (a != 255).any(axis=2) | (way != 255).any(axis=2)
            if inked.any():
                found.append(np.abs(a.astype(int) - way)[inked].mean())
    return min(found)


def make_slides():
    """Made-up slides of few sizes: originals, turned ones, and ones altered by about the tolerance."""
    draw, slides = np.random.default_rng(2), {"white": np.full((12, 20, 3), 255, np.uint8), "blank": np.full((12, 20, 3), 255, np.uint8)}
    for i in range(14):
        image = np.full([(12, 20, 3), (16, 16, 3), (9, 7, 3)][i % 3], 255, np.uint8)
        image[2:8, 1:6] = draw.integers(40, 240, (6, 5, 3))
        slides[f"s{i}"] = image
        for step in (0, 2, 4, 5, 6, 8):
            other = np.rot90(image, int(draw.integers(4)))[:: int(draw.choice([-1, 1]))]
            noise = draw.integers(0, 2 * step + 1, other.shape)
            slides[f"s{i}-{step}"] = np.where(other < 255, np.minimum(other + noise, 254), 255).astype(np.uint8)
        faint = image.copy()
        faint[image == 255] = 254
        slides[f"s{i}-faint"] = faint
    return slides


def frame(spark, slides):
    rows = [(name, (*image.shape, "uint8", bytearray(np.ascontiguousarray(image).tobytes()))) for name, image in slides.items()]
    return spark.createDataFrame([*rows, ("none", None)], IMAGES)


def test_no_copy_is_lost(spark, scratch_dir):
    slides = make_slides()
    pairs = {(a, b) for a, b in itertools.combinations(sorted(slides), 2) if differ(slides[a], slides[b]) <= 5}
    links = {tuple(sorted(link)) for link in copy_links(frame(spark, slides)).collect()}
    assert 50 < len(links) and links <= pairs
    assert groups_of(slides, links) == groups_of(slides, pairs)

    patients = [("s0", 1), ("s1", 1), ("white", 2), ("s2", 2), ("s3", None), ("blank", None), ("elsewhere", 3), ("s4", 3), ("s4", 1)]
    shared = [("s0", "s1"), ("white", "s2"), ("s4", "s0")]
    found = group_copies(frame(spark, slides), spark.createDataFrame(patients, "image_id string, patient_id long"), f"{scratch_dir}/groups").collect()
    wanted = groups_of([*slides, "none"], [*pairs, *shared])
    assert {row.image_id: row.group_id for row in found} == wanted
    assert all(row.group_size == list(wanted.values()).count(row.group_id) for row in found)
