"""Typed readers: CSV and Parquet give the same rows; malformed CSV fails the read."""

from __future__ import annotations

import os

import pytest

from tilegrade.sources.tables import read_table


def test_csv_tables_read_like_parquet(spark, tiny_root, scratch_dir):
    for name in ("slides", "patients", "marked_slides"):
        rows = read_table(spark, tiny_root, name).toPandas()
        rows.to_csv(os.path.join(scratch_dir, f"{name}.csv"), index=False)
        got = read_table(spark, scratch_dir, name)
        assert got.schema == read_table(spark, tiny_root, name).schema
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(
            map(tuple, read_table(spark, tiny_root, name).collect()), key=repr
        )


def test_malformed_csv_fails(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "patients.csv"), "w") as fh:
        fh.write("image_id,patient_id\nabc,12\ndef,not-a-number\n")  # made up for the test: a bad id
    with pytest.raises(Exception):
        read_table(spark, scratch_dir, "patients").collect()


def test_nested_tables_refuse_csv(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "slide_images.csv"), "w") as fh:
        fh.write("image_id\nabc\n")
    with pytest.raises(ValueError):
        read_table(spark, scratch_dir, "slide_images")
