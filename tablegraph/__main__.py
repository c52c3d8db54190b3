"""Run one named job from the command line.

    python -m tablegraph <job> <tables_dir> [--out PATH] [--show N]

``job`` is a function name from ``tablegraph.plans`` (for example
``incident_graph_export`` or ``bundle_load_check``). The result is written
as Parquet to ``--out`` when given, else its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

from pyspark.sql import SparkSession

import tablegraph.plans


def find_job(name: str):
    for mod in pkgutil.iter_modules(tablegraph.plans.__path__):
        module = importlib.import_module(f"tablegraph.plans.{mod.name}")
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r} in tablegraph.plans")


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m tablegraph")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args()
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"tablegraph-{args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
