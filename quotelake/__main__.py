"""Run one job from the command line.

    spark-submit --py-files quotelake.zip -m quotelake rank_returns s3a://lake/tables
    python -m quotelake hourly_distribution /data/lake --out /data/gold/hourly

    python -m quotelake load --history /landing/historico --intraday /landing/cripto --lake /lake

Without --out the result is printed (first --show rows); with --out it is
written as Parquet. Job names are the functions of quotelake.plans.gold,
quality, collection and maintenance. `load` runs the incremental
landing-to-silver load once (new files only) and prints the silver row count.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from quotelake.plans import collection, gold, loads, maintenance, quality
from quotelake.sources.sinks import write_parquet

MODULES = (gold, quality, collection, loads, maintenance)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def load(argv: list[str]) -> int:
    from quotelake.streaming.ingest import LandingToSilver

    parser = argparse.ArgumentParser(prog="quotelake load", description="Load new landing files into silver.")
    parser.add_argument("--history", required=True, help="folder of history landing documents")
    parser.add_argument("--intraday", required=True, help="folder of intraday landing documents")
    parser.add_argument("--lake", required=True, help="folder for bronze, silver, quarantine and checkpoints")
    parser.add_argument("--prefix", default="", help="name the store gives the landing folders, for lineage")
    parser.add_argument("--validate", action="store_true", help="quarantine rows that break the load rules")
    parser.add_argument("--table", help="also keep silver as this catalog table")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("quotelake-load").config("spark.ui.enabled", "false").getOrCreate()
    pipeline = LandingToSilver(
        spark, args.history, args.intraday, args.lake, path_prefix=args.prefix, validate=args.validate, table=args.table
    )
    pipeline.run()
    print(f"silver rows: {pipeline.silver_table().count()}")
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["load"]:
        return load(argv[1:])
    parser = argparse.ArgumentParser(prog="quotelake", description="Run one quotelake job.")
    parser.add_argument("job", help="job name, e.g. rank_returns")
    parser.add_argument("root", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"quotelake-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = find_job(args.job)(spark, args.root)
    if args.out:
        write_parquet(result, args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
