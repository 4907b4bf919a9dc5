"""Standalone entry points for the export and load jobs.

Run with ``spark-submit`` (or ``python -m loomwork.cli`` for a local session)::

    python -m loomwork.cli genre-counts   --input TABLES --output FOLDER
    python -m loomwork.cli movie-ratings  --input TABLES --output FOLDER
    python -m loomwork.cli masked-feeds   --input TABLES --output FOLDER
    python -m loomwork.cli hospital-load  --input TABLES --output FOLDER [--batch N]

``TABLES`` is a folder holding one ``<name>.parquet`` per input table. Exports append
to ``FOLDER``. The hospital load is insert-only by (hospital, day) and can be rerun
or restarted after a stop: keys already in the target are never written again.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _session(name: str) -> SparkSession:
    return SparkSession.builder.appName(f"loomwork-{name}").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loomwork", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("genre-counts", "movie-ratings", "masked-feeds", "hospital-load"):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True, help="folder of input Parquet tables")
        p.add_argument("--output", required=True, help="target folder")
        if name == "hospital-load":
            p.add_argument("--batch", type=int, help="load only this extract number")
    args = parser.parse_args(argv)
    spark = _session(args.job)

    if args.job == "genre-counts":
        from loomwork.plans.movies import export_genre_counts

        rows = export_genre_counts(spark, args.input, args.output).count()
    elif args.job == "movie-ratings":
        from loomwork.plans.movies import export_rating_summary

        rows = export_rating_summary(spark, args.input, args.output).count()
    elif args.job == "masked-feeds":
        from loomwork.plans.holdings import export_masked_feeds

        rows = export_masked_feeds(spark, args.input, args.output).count()
    else:
        from loomwork.plans.hospital import hospital_days, load_hospital_reports

        source = hospital_days(spark, args.input)
        if args.batch is not None:
            source = source.where(F.col("extract_batch") == args.batch)
        rows = load_hospital_reports(source, args.output)
    print(f"{args.job}: {rows} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
