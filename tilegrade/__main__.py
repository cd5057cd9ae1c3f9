"""Run one query or job from the command line.

    python -m tilegrade QUERY ROOT [--out PATH] [--show N] [--master URL]

QUERY is the name of a function in ``tilegrade.plans`` (for instance
``build_cohort`` or ``tile_slides_job``), ROOT the folder of input tables.
With ``--out`` the result is written there as Parquet; otherwise its first
rows are shown. Under ``spark-submit`` the session comes from the submit
settings; ``--master`` is for local runs.
"""

from __future__ import annotations

import argparse
import sys

from tilegrade.plans import cohort, evaluation, features, history, models, samples, sampling, splits, tiling

MODULES = (cohort, splits, tiling, samples, sampling, features, models, evaluation, history)


def find_query(name: str):
    """The (spark, root) function called ``name`` in the plan modules."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tilegrade", description=__doc__.splitlines()[0])
    parser.add_argument("query")
    parser.add_argument("root")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master for a local run, such as local[8]")
    args = parser.parse_args(argv)
    fn = find_query(args.query)

    from pyspark.sql import SparkSession

    from tilegrade.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    result = fn(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
