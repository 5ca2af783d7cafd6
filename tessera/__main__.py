"""Run one named job over a folder of Parquet tables and save its result.

    python -m tessera list
    python -m tessera JOB ROOT OUTPUT [--format parquet|json|csv] [--show N]

JOB is a function name from ``tessera.plans`` (for example ``department_terms``), ROOT
the folder holding ``<table>.parquet`` and OUTPUT the folder to write (replaced).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tessera.plans import books, creatures, kennel, landed, reviews, weather

MODULES = (creatures, reviews, books, weather, kennel, landed)


def jobs() -> dict:
    """Every public job of the plan modules that runs from ``(spark, root)`` alone."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            runnable = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "root"] and runnable:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("root", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=0, help="also print the first N rows")
    parser.add_argument("--shuffle-partitions", type=int, default=None,
                        help="initial shuffle width (adaptive execution coalesces it)")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.job == "list":
        for name, fn in sorted(catalog.items()):
            doc = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in catalog or not args.root or not args.output:
        parser.error("give a job from 'list', a table folder and an output folder")
    from pyspark.sql import SparkSession

    from tessera.session import configure_for_scale
    spark = SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    configure_for_scale(spark, args.shuffle_partitions)
    df = catalog[args.job](spark, args.root)
    df.write.mode("overwrite").format(args.format).option("header", "true").save(args.output)
    if args.show:
        spark.read.format(args.format).option("header", "true").load(args.output).show(args.show, False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
