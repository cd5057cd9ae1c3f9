"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from tests.oracle import compare, duck
from tilegrade.plans import cohort, evaluation, features, history, reference_sql, reference_sql_names, samples
from tilegrade.plans import models, sampling, splits, tiling

QUERIES = {
    "available_slides": cohort.available_slides,
    "parse_gleason": cohort.parse_gleason,
    "attach_patients": cohort.attach_patients,
    "marker_flag": cohort.marker_flag,
    "drop_excluded": cohort.drop_excluded,
    "attach_tile_counts": cohort.attach_tile_counts,
    "exact_subsample": cohort.exact_subsample,
    "subset_filter": cohort.subset_filter,
    "min_tiles_filter": cohort.min_tiles_filter,
    "build_cohort": cohort.build_cohort,
    "head_fraction": cohort.head_fraction,
    "ingest_slide_labels": cohort.ingest_slide_labels,
    "image_ids_from_paths": tiling.image_ids_from_paths,
}
for module in (cohort, evaluation, features, history, models, samples, sampling, splits, tiling):
    for name in reference_sql_names():
        if name not in QUERIES and hasattr(module, name):
            QUERIES[name] = getattr(module, name)


def test_every_reference_sql_has_a_query():
    assert set(reference_sql_names()) <= set(QUERIES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, data_dir, scale, name):
    root = os.path.join(data_dir, scale)
    compare(QUERIES[name](spark, root), duck(root), reference_sql(name))
