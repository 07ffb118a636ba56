"""Command-line entry point: ingest a feed file, then optionally run the reports.

    python -m ridewise.plans.cli --file rides.csv --warehouse /shared/rides [--analyze]

The file is opened as CSV or JSON lines by its extension. Core tables live in
the warehouse folder; ``--base`` names an optional read-only folder of tables
from earlier loads that the warehouse extends.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from ridewise.plans.ingest import ingest
from ridewise.plans.report_suite import run_report_suite
from ridewise.schemas import CORE_LOAD_ORDER
from ridewise.sources.feed import scan_by_extension
from ridewise.sources.tables import TableStore


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Ingest a ride-booking feed and report on it.")
    parser.add_argument("--file", help="feed file (.csv, .json or .jsonl)")
    parser.add_argument("--warehouse", required=True, help="folder of the staging and core tables")
    parser.add_argument("--base", default=None, help="read-only folder of earlier tables to extend")
    parser.add_argument("--analyze", action="store_true", help="run the report suite afterwards")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("ridewise").getOrCreate()
    store = TableStore(spark, args.warehouse, base_dir=args.base)
    if args.file:
        summary = ingest(scan_by_extension(spark, args.file), store).first().asDict()
        print(json.dumps({"ingest": summary}))
    if args.analyze:
        suite = run_report_suite({t: store.read(t) for t in CORE_LOAD_ORDER})
        print(json.dumps({"reports": {name: [json.loads(row) for row in rows] for name, rows in suite.figures.items()},
                          "failed": suite.errors}))
        if suite.errors:
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
