"""Jobs that write their outputs: conform runs, the raw export and the workbook consolidation.

Every output is written with ``mode("overwrite")``, so rerunning a job after a stop
replaces its outputs whole instead of appending twice. A target that holds anything other
than a Spark-written dataset is refused (see :mod:`clinigrid.sources.sinks`). Row counts come from metrics
observed during the write (``DataFrame.observe``) rather than from a second pass.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinigrid.operators.history import HISTORY_COLUMNS, WorkbookHistory, run_summary, top_errors
from clinigrid.plans.datasets import DATASET_JOBS, EVENT_COLUMNS, EVENT_DATASETS
from clinigrid.plans.reports import conform_rejects
from clinigrid.sources.csv import read_raw_csv, write_csv
from clinigrid.sources.grid import SHEET_CATALOG, TRACKING_WORKBOOK, catalog_headers, grid_to_table, header_names, sheet_catalog
from clinigrid.sources.sinks import write_table, write_text_report
from clinigrid.sources.tables import read_raw_sheet

log = logging.getLogger(__name__)

COUNTS_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_written", T.LongType()),
])


def write_observed(df: DataFrame, path: str, name: str, fmt: str = "parquet") -> int:
    """Overwrite ``path`` with ``df`` and return the number of rows written."""
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if fmt == "csv":
        write_csv(observed, path)
    else:
        write_table(observed, path, fmt=fmt)
    return int(obs.get.get("rows", 0))


def conform_dataset(dataset: str, raw: DataFrame | None, out_path: str, fmt: str = "parquet") -> tuple[int, int]:
    """Run one conform job: read as text, skip empty input, overwrite the processed table.

    Returns ``(rows_read, rows_written)``, both observed during the one write (columns
    are still pruned at the scan; filters stay above the input count). A missing or
    empty input writes nothing. ``fmt`` is ``parquet`` or ``csv``.
    """
    if raw is None or raw.isEmpty():
        return 0, 0
    _, job = DATASET_JOBS[dataset]
    read = Observation(f"read_{dataset}_{uuid.uuid4().hex[:8]}")
    observed = raw.observe(read, F.count(F.lit(1)).alias("rows"))
    written = write_observed(job(read_raw_sheet(observed)), out_path, f"conform_{dataset}_{uuid.uuid4().hex[:8]}", fmt)
    return int(read.get.get("rows", 0)), written


def _rows_of(raw: DataFrame | None) -> int:
    """Rows of an input whose job failed; 0 when the input itself cannot be read."""
    try:
        return raw.count() if raw is not None else 0
    except Exception as exc:
        log.error("the input cannot be read: %s", exc)
        return 0


def conform_all_datasets(spark: SparkSession, raw_tables: dict[str, DataFrame | Callable | None], out_dir: str,
                         parallel: int = 4, fmt: str = "parquet") -> DataFrame:
    """Run the nine conform jobs independently and report rows read and written.

    ``raw_tables`` maps a dataset name (``pmp2025``, ``ae``...) to its raw table, ``None`` or a
    function that opens it, so that a table which cannot be opened fails alone. The jobs are submitted from ``parallel`` threads, so small datasets share
    the cluster instead of waiting for each other. A failing dataset is logged and
    reported with the rows it read and no rows written; the others still run. Outputs go
    to ``<out_dir>/<dataset>``.
    """

    def run(dataset: str) -> tuple[str, int, int]:
        raw = None
        try:
            raw = raw_tables.get(dataset)
            if callable(raw):
                opened, raw = raw, None
                raw = opened()
            read, written = conform_dataset(dataset, raw, f"{out_dir.rstrip('/')}/{dataset}", fmt)
        except Exception as exc:  # one dataset's failure must not stop the others
            log.error("conform %s failed: %s", dataset, exc)
            read, written = _rows_of(raw), 0
        return dataset, read, written

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(run, DATASET_JOBS))
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


def write_rejects(raw_tables: dict[str, Callable], out_path: str, fmt: str = "parquet") -> None:
    """Write the rows that the event jobs drop, with the reason. Tables that are missing or
    cannot be opened are left out; the conform run has reported them."""
    raws = {}
    for dataset in EVENT_DATASETS:
        try:
            raw = raw_tables[dataset]()
        except Exception as exc:
            log.error("no rejects of %s: %s", dataset, exc)
            continue
        if raw is not None:
            raws[dataset] = read_raw_sheet(raw)
    if raws:
        write_observed(conform_rejects(raws), out_path, f"rejects_{uuid.uuid4().hex[:8]}", fmt)


EXTRACT_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("rows_in", T.LongType()),
    T.StructField("rows_out", T.LongType()),
])


def extract_worksheets(spark: SparkSession, sheet_rows: DataFrame | None, out_dir: str,
                       workbook: str = TRACKING_WORKBOOK, catalog: dict[str, str] | None = None,
                       parallel: int = 4) -> DataFrame:
    """Export each catalogued sheet with records as a raw CSV table under its header names.

    Cell text is kept exactly (NA tokens included). Missing or header-only sheets write
    nothing, and no ``sheet_rows`` at all counts as no sheets. A sheet whose first row is
    absent gets generated names. Returns one row per catalogued dataset: dataset, rows_in (records in the
    sheet), rows_out (records written, 0 when skipped).
    """
    catalog = SHEET_CATALOG if catalog is None else catalog
    if sheet_rows is None:
        return spark.createDataFrame([(dataset, 0, 0) for dataset in catalog.values()], EXTRACT_SCHEMA)
    records = sheet_catalog(sheet_rows, workbook, catalog).persist()
    try:
        headers = catalog_headers(sheet_rows, workbook, catalog)
        present = {r["dataset"]: r for r in records.groupBy("dataset").agg(
            F.count(F.lit(1)).alias("n"), F.max(F.size("cells")).alias("width")).collect()}

        def export(dataset: str) -> tuple[str, int, int]:
            n_in, n_out = 0, 0
            if dataset in present:
                n_in = present[dataset]["n"]
                names = headers.get(dataset) or header_names([None] * present[dataset]["width"])
                table = grid_to_table(records.filter(F.col("dataset") == dataset), names)
                try:
                    n_out = write_observed(table, f"{out_dir.rstrip('/')}/{dataset}", f"extract_{dataset}", fmt="csv")
                except Exception as exc:  # one sheet's failure must not stop the others
                    log.error("export of %s failed: %s", dataset, exc)
            return dataset, n_in, n_out

        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            rows = list(pool.map(export, catalog.values()))
    finally:
        records.unpersist()
    return spark.createDataFrame(rows, EXTRACT_SCHEMA)


def refresh_tracking_data(spark: SparkSession, sheet_rows: DataFrame, out_dir: str,
                          workbook: str = TRACKING_WORKBOOK) -> DataFrame:
    """Export the tracking spreadsheet's sheets, then conform the exports, all as CSV.

    Writes ``raw/<dataset>``, ``processed/<dataset>`` and ``counts`` (rows read and written per
    dataset, also returned). Only sheets exported by this run are conformed: what an earlier
    run left of a sheet that is now missing or empty is not read again.
    """
    base = out_dir.rstrip("/")
    exported = extract_worksheets(spark, sheet_rows, f"{base}/raw", workbook)
    raws = {r["dataset"]: partial(read_raw_csv, spark, f"{base}/raw/{r['dataset']}")
            for r in exported.filter("rows_out > 0").collect()}
    counts = conform_all_datasets(spark, raws, f"{base}/processed", fmt="csv")
    write_table(counts, f"{base}/counts")
    return counts


def read_refreshed_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """All events of the last :func:`refresh_tracking_data` into ``out_dir``, tagged with their dataset."""
    base = out_dir.rstrip("/")
    written = {r["dataset"] for r in spark.read.parquet(f"{base}/counts").filter("rows_written > 0").collect()}
    schema = "dataset string, FECHA timestamp_ntz, TIPO string, REPORTE string, DOCUMENTO string, SERIE string, id_unico string"
    parts = [spark.createDataFrame([], schema)]
    for dataset in EVENT_DATASETS:
        if dataset in written:
            events = read_raw_csv(spark, f"{base}/processed/{dataset}", keep_empty=True)
            parts.append(events.select(F.lit(dataset).alias("dataset"), F.col("FECHA").cast("timestamp_ntz").alias("FECHA"),
                                       *EVENT_COLUMNS[1:]))
    return reduce(DataFrame.unionByName, parts)


def consolidate_workbooks(history: WorkbookHistory, out_dir: str) -> dict[str, str]:
    """Write the consolidated history and its diagnostics; returns the output paths.

    Outputs: ``history`` (in type order within each workbook), ``rejects`` (maintenance rows that
    do not reach it, with the reason), ``index_status`` (whether each workbook's device index is
    usable, and what it lacks), ``asset_status``, ``run_summary``,
    ``top_errors`` and ``error_report`` (one text file of ``NIC <raw>: <reason>`` lines per
    workbook with errors, in index order across its part files).
    """
    base = out_dir.rstrip("/")
    paths = {name: f"{base}/{name}" for name in
             ("history", "rejects", "index_status", "asset_status", "run_summary", "top_errors", "error_report")}
    history.checkpoint()
    write_table(history.history, paths["history"])
    write_rejected_history(history, base)
    write_table(history.status, paths["asset_status"])
    spark = history.sheet_rows.sparkSession
    written = spark.read.schema(history.history.schema).parquet(paths["history"])
    write_table(run_summary(history.requirements, written, history.status, history.error_lines), paths["run_summary"])
    write_table(top_errors(history.error_lines), paths["top_errors"])
    write_error_report(history.error_lines, paths["error_report"])
    return paths


def write_rejected_history(history: WorkbookHistory, out_dir: str) -> str:
    """Write what the history leaves out: ``rejects`` (rows) and ``index_status`` (each workbook,
    also those without rows). Returns the path of the rows."""
    path = f"{out_dir}/rejects"
    write_table(history.rejects, path)
    write_table(history.requirements.select("workbook", "status", "missing"), f"{out_dir}/index_status")
    return path


def write_error_report(lines: DataFrame, path: str) -> None:
    """Write one text report per workbook with errors, in index order.

    A global sort range-partitions the lines, so a workbook with very many errors spans
    several tasks; its part files, read in name order, are in index order.
    """
    write_text_report(lines.orderBy("workbook", "index_row"), "line", path, partition_by=["workbook"])


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a written history table back in its column order."""
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)
