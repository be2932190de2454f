"""Command line: run the daily job, or any single job, over a folder of tables.

    python -m sellerpulse daily --tables /data/orders --out /data/reports \\
        --as-of 2026-05-22 --statement-url jdbc:mysql://db/sales

    python -m sellerpulse show salesperson_scorecard --tables /data/orders
"""

from __future__ import annotations

import argparse
import datetime as dt
from dataclasses import replace

from sellerpulse import config as C
from sellerpulse import jobs
from sellerpulse.session import build_session
from sellerpulse.sinks.outputs import Outputs, folder_outputs
from sellerpulse.sinks.statement import JdbcTable
from sellerpulse.sources.tables import TableSource


def _config(args) -> C.RunConfig:
    config = C.DEFAULT_CONFIG
    if args.as_of:
        config = config.with_as_of(dt.date.fromisoformat(args.as_of))
    if args.platforms:
        config = replace(config, platforms=tuple(args.platforms.split(",")))
    if args.ebay_sites:
        pairs = tuple(tuple(item.split("=", 1)) for item in args.ebay_sites.split(","))
        config = replace(config, ebay_sites=pairs)
    return config


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="sellerpulse")
    parser.add_argument("command", choices=["daily", "show"])
    parser.add_argument("job", nargs="?", help="job name for 'show'")
    parser.add_argument("--tables", required=True, help="folder of the input tables")
    parser.add_argument("--format", default="parquet", help="parquet, orc or csv")
    parser.add_argument("--out", help="output folder of the daily run")
    parser.add_argument("--as-of", help="run date, YYYY-MM-DD")
    parser.add_argument("--platforms", help="comma-separated platforms")
    parser.add_argument("--ebay-sites", help="SITE=owner_column pairs, comma-separated")
    parser.add_argument("--statement-url", help="JDBC URL of the statement table's database")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    tables = TableSource(args.tables, args.format)
    config = _config(args)
    if args.command == "daily":
        if not args.out:
            parser.error("daily needs --out")
        outputs = Outputs(args.out, JdbcTable(args.statement_url)) if args.statement_url else folder_outputs(args.out)
        result = jobs.daily_performance_run(spark, tables, config, outputs)
    else:
        if not args.job or not hasattr(jobs, args.job):
            parser.error("show needs the name of a job")
        result = getattr(jobs, args.job)(spark, tables, config)
    result.show(200, truncate=False)


if __name__ == "__main__":
    main()
