"""Command line: run the full refresh and exit with the checks' status.

    python -m waitlens refresh --input /landing/extract.csv --format csv \\
        --lookups /landing/tables --warehouse /warehouse/wait_times

(or `spark-submit waitlens/__main__.py refresh ...` on a cluster).

`--lookups` is the folder holding hospital_aliases.parquet and
indicator_labels.parquet. The exit status is 0 only when every check passes;
tables and exports are written either way.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from waitlens.plans.refresh import full_refresh
from waitlens.sources.extracts import FORMATS, load_extract
from waitlens.sources.tables import Landing


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="waitlens", description="Refresh the wait-time model from a landed extract.")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="clean, rebuild all tables, check and export")
    refresh.add_argument("--input", required=True, help="landed extract file or folder")
    refresh.add_argument("--format", choices=FORMATS, default="csv")
    refresh.add_argument("--lookups", required=True, help="folder with hospital_aliases.parquet and indicator_labels.parquet")
    refresh.add_argument("--warehouse", required=True, help="folder for tables, check results and exports")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("waitlens-refresh").getOrCreate()
    land = Landing(spark, args.lookups)
    result = full_refresh(spark, load_extract(spark, args.input, args.format), land.aliases, land.labels, args.warehouse)
    for row in result.checks.orderBy("check_order").collect():
        print(f"{row.check_name:<32} {row.status:<6} {row.detail or ''}")
    return result.exit_code


if __name__ == "__main__":
    sys.exit(main())
