"""The command-line runner finds queries by name and writes their result."""

from __future__ import annotations

import os

import pytest

from tilegrade.__main__ import find_query, main
from tilegrade.plans import cohort


def test_find_query_by_name():
    assert find_query("build_cohort") is cohort.build_cohort
    with pytest.raises(SystemExit):
        find_query("no_such_query")


def test_main_writes_the_result(spark, tiny_root, scratch_dir):
    out = os.path.join(scratch_dir, "kappa")
    assert main(["quadratic_kappa", tiny_root, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["model", "fold", "n", "kappa"]
