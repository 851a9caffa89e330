"""Run one job from the command line.

    python -m nordlys matches.standings_worst /data/tables --show 20
    python -m nordlys words.word_counts /data/tables --out /data/out/word_counts

The job is ``<module>.<function>`` from ``nordlys.plans`` (matches, sales, words, places).
Its result is shown, or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PLAN_MODULES = ("matches", "sales", "words", "places")


def resolve(job: str):
    module, _, name = job.partition(".")
    if module not in PLAN_MODULES or not name:
        raise SystemExit(f"job must be one of {', '.join(PLAN_MODULES)} followed by .<function>, not {job!r}")
    fn = getattr(importlib.import_module(f"nordlys.plans.{module}"), name, None)
    if fn is None or name.startswith("_") or not callable(fn):
        raise SystemExit(f"no job {name!r} in nordlys.plans.{module}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m nordlys", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function>, e.g. matches.standings")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)
    fn = resolve(args.job)
    spark = SparkSession.builder.appName(f"nordlys {args.job}").getOrCreate()
    result = fn(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
