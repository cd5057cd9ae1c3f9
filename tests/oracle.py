"""Helpers to run reference SQL in DuckDB over the sample tables and compare with Spark rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = [
    "slides", "patients", "marked_slides", "excluded_slides", "slide_images",
    "tile_features", "predictions", "train_history", "checkpoint_files",
]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    return v


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 2e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


DUCK_TYPES = {
    "INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double", "VARCHAR": "string", "BOOLEAN": "boolean",
    "FLOAT": "float", "TIMESTAMP": "timestamp", "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def spark_type_of(duck_type) -> str:
    text = str(duck_type)
    if text.endswith("[]"):
        return f"array<{spark_type_of(text[:-2])}>"
    return DUCK_TYPES.get(text, text)


def compare(spark_df, con, sql: str) -> None:
    got_cols = spark_df.columns
    rel = con.sql(sql)
    want_types = [spark_type_of(t) for t in rel.types]
    got_types = [f.dataType.simpleString() for f in spark_df.schema.fields]
    assert got_types == want_types, (got_types, want_types)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    assert got_cols == want_cols, (got_cols, want_cols)
    want = sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=sort_key)
    got = sorted((tuple(norm(x) for x in r) for r in spark_df.collect()), key=sort_key)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w)]
    assert not bad, bad[:5]
