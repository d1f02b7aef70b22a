"""Command line: refresh the layers from raw folders, or print the raw trip schema.

Run with ``spark-submit tripflow/cli.py ...`` (or ``python -m tripflow.cli``)::

    refresh --trips s3a://raw/trips --weather s3a://raw/weather \\
            --zones s3a://lookups/taxi_zones.parquet --codes s3a://lookups/weather_codes.parquet \\
            --warehouse s3a://warehouse/taxi [--stage all|silver|gold] [--database taxi]
    schema  --trips s3a://raw/trips

The session is whatever ``spark-submit`` configures (master, memory, the
shared ``spark.checkpoint.dir``); the jobs pin the session time zone to UTC.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tripflow.plans.layers import STAGES, load_raw_trips, refresh_layers
from tripflow.sources.tables import TableStore


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild bronze, silver and gold tables")
    refresh.add_argument("--trips", help="raw trip folder (Parquet and CSV)")
    refresh.add_argument("--weather", help="raw weather folder (Parquet and CSV)")
    refresh.add_argument("--zones", help="zone lookup (Parquet)")
    refresh.add_argument("--codes", help="weather-code lookup (Parquet)")
    refresh.add_argument("--warehouse", required=True, help="folder that holds the tables")
    refresh.add_argument("--stage", default="all", choices=STAGES)
    refresh.add_argument("--database", help="also register the tables in this catalog database")
    schema = sub.add_parser("schema", help="print the schema of a raw trip folder")
    schema.add_argument("--trips", required=True, help="raw trip folder (Parquet and CSV)")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tripflow-{args.command}").getOrCreate()
    if args.command == "schema":
        load_raw_trips(spark, args.trips).printSchema()
        return 0
    zones = spark.read.parquet(args.zones) if args.zones else None
    codes = spark.read.parquet(args.codes) if args.codes else None
    report = refresh_layers(
        spark, TableStore(spark, args.warehouse, args.database), args.trips, args.weather, zones, codes, args.stage
    )
    report.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
