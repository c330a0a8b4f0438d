"""Command line: run the jobs on a cluster (``spark-submit -m clinigrid ...``) or locally.

    python -m clinigrid conform     --tables DIR --out DIR [--format csv]
    python -m clinigrid conform     --exports DIR --out DIR [--format csv]
    python -m clinigrid extract     --tables DIR --out DIR
    python -m clinigrid refresh     --tables DIR --out DIR
    python -m clinigrid consolidate --tables DIR --out DIR
    python -m clinigrid consolidate --workbooks DIR --out DIR

``--tables`` is a folder of ``<table>.parquet`` (the raw sheets and ``sheet_rows``);
``--exports`` the output folder of ``extract``; ``--workbooks`` a folder of ``.xlsx`` files.
``refresh`` exports and conforms in one run. Every output is overwritten. ``conform`` also writes the rows that it drops, to ``rejects``.
"""

from __future__ import annotations

import argparse
import sys
from functools import partial

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("clinigrid").getOrCreate()
    for key, value in {"spark.sql.adaptive.enabled": "true", "spark.sql.adaptive.skewJoin.enabled": "true"}.items():
        spark.conf.set(key, value)
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clinigrid", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("conform", "extract", "refresh", "consolidate"):
        p = sub.add_parser(name)
        p.add_argument("--tables", help="folder of <table>.parquet files")
        p.add_argument("--out", required=True, help="output folder (overwritten)")
        if name == "conform":
            p.add_argument("--exports", help="folder of raw CSV exports instead of tables")
            p.add_argument("--format", choices=("parquet", "csv"), default="parquet", help="format of the datasets")
        if name == "consolidate":
            p.add_argument("--workbooks", help="folder of .xlsx workbooks instead of sheet_rows")
    args = parser.parse_args(argv)

    from clinigrid.operators.history import WorkbookHistory
    from clinigrid.plans import jobs
    from clinigrid.plans.queries import RAW_TABLES
    from clinigrid.sources.csv import read_raw_csv_if_exists
    from clinigrid.sources.sinks import write_table
    from clinigrid.sources.tables import read_table, read_table_if_exists
    from clinigrid.sources.workbook import scan_workbooks, split_scan

    spark = _session()
    if args.command == "conform":
        raws = {d: partial(read_raw_csv_if_exists, spark, f"{args.exports.rstrip('/')}/{d}") if args.exports
                else partial(read_table_if_exists, spark, args.tables, t) for d, t in RAW_TABLES.items()}
        jobs.conform_all_datasets(spark, raws, args.out, fmt=args.format).show(truncate=False)
        jobs.write_rejects(raws, f"{args.out.rstrip('/')}/rejects", args.format)
    elif args.command == "extract":
        jobs.extract_worksheets(spark, read_table(spark, args.tables, "sheet_rows"), args.out).show(truncate=False)
    elif args.command == "refresh":
        jobs.refresh_tracking_data(spark, read_table(spark, args.tables, "sheet_rows"), args.out).show(truncate=False)
    else:
        if args.workbooks:
            rows, failures = split_scan(scan_workbooks(spark, args.workbooks))
            write_table(failures, f"{args.out.rstrip('/')}/scan_failures")
        else:
            rows = read_table(spark, args.tables, "sheet_rows")
        paths = jobs.consolidate_workbooks(WorkbookHistory(rows), args.out)
        spark.read.parquet(paths["run_summary"]).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
