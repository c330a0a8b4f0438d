"""Named queries over a folder of Parquet tables, one function per query.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds the raw sheet
tables (``loan_sheet.parquet``...) and ``sheet_rows.parquet``, and returns a DataFrame.
Queries that are jobs with outputs write them to a fresh folder under the session's
shared folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from clinigrid.functions import (
    coerce_year as _coerce_year,
    map_category as _map_category,
    normalize_text as _normalize_text,
    split_serials as _split_serials,
    standardize_keys as _standardize_keys,
    work_order_report as _work_order_report,
    event_key as _event_key,
)
from clinigrid.functions.dates import with_standard_date
from clinigrid.operators import assets, sheets
from clinigrid.operators import history as hist
from clinigrid.operators.conform import explode_serials as _explode_serials
from clinigrid.operators.history import WorkbookHistory
from clinigrid.operators.repairs import similar_past_repairs as _similar_past_repairs
from clinigrid.plans import datasets as ds
from clinigrid.plans.drift import export_drift as _export_drift
from clinigrid.operators.date_order import resolve_ambiguous_dates as _resolve_ambiguous_dates
from clinigrid.plans import devices, jobs, recovery, reliability, reports
from clinigrid.session import checkpointed, run_folder
from clinigrid.sources.grid import sheet_catalog as _sheet_catalog
from clinigrid.sources.sinks import write_table
from clinigrid.sources.tables import (
    as_text,
    null_na_columns,
    read_raw_sheet,
    read_table,
    read_table_if_exists,
    table_path,
)

# Last day that the sheets cover in full.
LAST_DAY = dt.date(2025, 12, 31)

# Raw table of each dataset.
RAW_TABLES = {name: table for name, (table, _) in ds.DATASET_JOBS.items()}


def _raw(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return read_raw_sheet(read_table(spark, base_dir, table))


def _conformed(spark: SparkSession, base_dir: str, dataset: str) -> DataFrame:
    table, job = ds.DATASET_JOBS[dataset]
    return job(_raw(spark, base_dir, table))


def _workbooks(spark: SparkSession, base_dir: str) -> WorkbookHistory:
    return WorkbookHistory(read_table(spark, base_dir, "sheet_rows"))


def _workbooks_shared(spark: SparkSession, base_dir: str) -> WorkbookHistory:
    """Consolidation whose per-sheet facts are checkpointed, for results built from many branches."""
    return _workbooks(spark, base_dir).checkpoint()


def _history_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return _workbooks(spark, base_dir).dated


def _histories(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Dated events of the device workbooks and of the high-index history sheet."""
    return checkpointed(_history_events(spark, base_dir).select("workbook", "NIC", "SERIE", "FECHA", "TIPO")), _conformed(spark, base_dir, "hdv_im")


def _event_logs(spark: SparkSession, base_dir: str, with_history: bool = True) -> dict[str, DataFrame]:
    logs = {name: _conformed(spark, base_dir, name) for name in ds.EVENT_DATASETS}
    if with_history:
        logs["hdv"] = _history_events(spark, base_dir)
    return logs


# ---- column functions -------------------------------------------------------------

def null_na_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan sheet read as text with not-available tokens as null."""
    return null_na_columns(as_text(read_table(spark, base_dir, "loan_sheet")))


def normalize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inventory serials and their comparison form."""
    raw = _raw(spark, base_dir, "inventory_sheet")
    return raw.select(F.col("SERIE").alias("raw"), _normalize_text("SERIE").alias("norm"))


def standardize_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct sheet names of all workbooks and their join keys."""
    names = read_table(spark, base_dir, "sheet_rows").select(F.col("sheet").alias("name")).distinct()
    return names.select("name", _standardize_keys("name").alias("key"))


def standardize_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """History-sheet date texts and their parsed timestamps."""
    raw = _raw(spark, base_dir, "history_sheet").select(F.col("FECHA").alias("raw"))
    return with_standard_date(raw, F.col("raw"), "fecha")


def split_serials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan-sheet serial cells and the serials they list."""
    raw = _raw(spark, base_dir, "loan_sheet")
    return raw.select(F.col("SN_EQUIPO_EN_PRESTAMO").alias("raw"),
                      _split_serials("SN_EQUIPO_EN_PRESTAMO").alias("serials"))


def explode_serials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dispatch rows fanned out to one row per listed serial."""
    raw = _raw(spark, base_dir, "dispatch_sheet").filter(F.col("SERIE").isNotNull())
    return _explode_serials(raw.select("N", "FECHA", "EQUIPO", "EMPRESA", "SERIE"), "SERIE")


def map_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan category codes and their labels."""
    raw = _raw(spark, base_dir, "plan_sheet")
    return raw.select(F.col("CATEGORIA").alias("raw"), _map_category("CATEGORIA").alias("CATEGORIA"))


def coerce_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inventory acquisition-year texts and their whole-number values."""
    raw = _raw(spark, base_dir, "inventory_sheet")
    return raw.select(F.col("ANIO_DE_ADQUISICION").alias("raw"), _coerce_year("ANIO_DE_ADQUISICION").alias("year"))


def work_order_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report text of every work order."""
    raw = _raw(spark, base_dir, "work_order_sheet")
    return raw.select("OT", _work_order_report("OBS_CLINICA", "OBS_EEMM").alias("REPORTE"))


def event_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record keys of the dated high-index history rows, from raw serial and type."""
    raw = _raw(spark, base_dir, "history_sheet").select("FECHA", "SERIE", "DOCUMENTO", "TIPO")
    dated = with_standard_date(raw.withColumnRenamed("FECHA", "_raw_date"), F.col("_raw_date"), "FECHA",
                               dated_only=True)
    return dated.select("FECHA", "SERIE", "DOCUMENTO", "TIPO",
                        _event_key(F.col("FECHA"), F.col("SERIE"), F.col("DOCUMENTO"), F.col("TIPO")).alias("id_unico"))


# ---- flat-sheet conform jobs ----------------------------------------------------------

def _run_dataset(spark: SparkSession, base_dir: str, dataset: str) -> DataFrame:
    """Run one conform job with its output written, and return the written table.

    A missing or empty input writes nothing; the result is then empty, with the job's
    columns when the input exists.
    """
    raw = read_table_if_exists(spark, base_dir, RAW_TABLES[dataset])
    if raw is None:
        raise FileNotFoundError(table_path(base_dir, RAW_TABLES[dataset]))
    out = f"{run_folder(spark, 'conform')}/{dataset}"
    _, written = jobs.conform_dataset(dataset, raw, out)
    if written == 0:
        return _conformed(spark, base_dir, dataset).limit(0)
    return spark.read.parquet(out)


def handover_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run_dataset(spark, base_dir, "ae")


def loan_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run_dataset(spark, base_dir, "ap")


def service_dispatch_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run_dataset(spark, base_dir, "cs")


def work_order_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run_dataset(spark, base_dir, "ot2025")


def high_index_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run_dataset(spark, base_dir, "hdv_im")


def risk_register(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run_dataset(spark, base_dir, "amfe")


def maintenance_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run_dataset(spark, base_dir, "pmp2025")


def high_index_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run_dataset(spark, base_dir, "pmp_im")


def equipment_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run_dataset(spark, base_dir, "catastro")


def conform_all_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all nine conform jobs; rows read and written per dataset."""
    raws = {name: partial(read_table_if_exists, spark, base_dir, table) for name, table in RAW_TABLES.items()}
    return jobs.conform_all_datasets(spark, raws, run_folder(spark, "conform"))


def conform_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw event rows that the conform jobs drop, with the reason (written, then returned)."""
    raws = {name: _raw(spark, base_dir, RAW_TABLES[name]) for name in ds.EVENT_DATASETS}
    out = run_folder(spark, "rejects")
    write_table(reports.conform_rejects(raws), out)
    return spark.read.parquet(out)


def open_work_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.open_work_orders(_raw(spark, base_dir, "work_order_sheet"))


def date_format_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    raws = {name: _raw(spark, base_dir, RAW_TABLES[name]) for name in reports.DATE_COLUMNS}
    return reports.date_format_profile(raws)


def key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    outputs = {name: _conformed(spark, base_dir, name) for name in ds.DATASET_JOBS}
    return reports.key_collisions(outputs)


# ---- timeline reports -------------------------------------------------------------

def device_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event log in one timeline (written, then returned)."""
    timeline = reports.device_timeline(_event_logs(spark, base_dir))
    out = run_folder(spark, "timeline")
    write_table(timeline, out)
    return spark.read.parquet(out)


def device_last_event(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.device_last_event(reports.device_timeline(_event_logs(spark, base_dir)))


def device_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.device_activity_summary(reports.device_timeline(_event_logs(spark, base_dir)))


def approx_distinct_serials(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_distinct_serials(reports.device_timeline(_event_logs(spark, base_dir)))


def events_without_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    events = reduce(DataFrame.unionByName,
                    [df.select(*ds.EVENT_COLUMNS) for df in _event_logs(spark, base_dir, False).values()])
    return reports.events_without_inventory(events, _conformed(spark, base_dir, "catastro"))


def plan_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    plans = [_conformed(spark, base_dir, "pmp2025"), _conformed(spark, base_dir, "pmp_im")]
    return reports.plan_coverage(_conformed(spark, base_dir, "catastro"), plans)


def loan_events_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.loan_events_by_year(_conformed(spark, base_dir, "ap"))


def unit_loan_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.unit_loan_flows(_conformed(spark, base_dir, "ap"))


def top_lent_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_lent_devices(_conformed(spark, base_dir, "ap"))


def device_card(spark: SparkSession, base_dir: str) -> DataFrame:
    """The equipment viewer's record of each inventoried device (written, then returned)."""
    plans = [_conformed(spark, base_dir, name) for name in ("pmp2025", "pmp_im")]
    cards = devices.device_card(
        _conformed(spark, base_dir, "catastro"), plans, _conformed(spark, base_dir, "amfe"),
        _raw(spark, base_dir, "work_order_sheet"), reports.device_timeline(_event_logs(spark, base_dir)))
    out = run_folder(spark, "cards")
    write_table(cards, out)
    return spark.read.parquet(out)


def device_whereabouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each device has been, from loans, handovers and dispatches to technical service."""
    return devices.device_whereabouts(*[_raw(spark, base_dir, RAW_TABLES[name]) for name in ("ap", "ae", "cs")])


def preventive_compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preventive visits of 2025, the year of the plans: called for and carried out."""
    plans = [_raw(spark, base_dir, RAW_TABLES[name]) for name in ("pmp2025", "pmp_im")]
    return devices.preventive_compliance(plans, _history_events(spark, base_dir), _conformed(spark, base_dir, "hdv_im"), 2025)


def identify_unknown_serials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inventoried devices that event serials missing from the inventory may stand for."""
    unknown = checkpointed(events_without_inventory(spark, base_dir).select("SERIE", "n_events"))
    return devices.identify_unknown_serials(unknown, _conformed(spark, base_dir, "catastro"),
                                            reports.identity_edges(*_identity_registers(spark, base_dir)))


def repairs_by_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repairs per year and place where the device was; every repair is written beside the counts."""
    out = run_folder(spark, "repairs")
    placed = reliability.placed_repairs(reliability.repairs(*_histories(spark, base_dir)), device_whereabouts(spark, base_dir))
    write_table(placed, f"{out}/repairs")
    write_table(reliability.repairs_by_unit(spark.read.schema(placed.schema).parquet(f"{out}/repairs")), f"{out}/counts")
    return spark.read.parquet(f"{out}/counts")


def failure_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of devices of each kind that still run so many days after a preventive visit."""
    return reliability.failure_survival(_history_events(spark, base_dir), _workbooks(spark, base_dir).index, LAST_DAY)


def failure_rate_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices that began to fail more often, and since when."""
    histories = _histories(spark, base_dir)
    return reliability.failure_rate_changes(reliability.repairs(*histories), *histories, LAST_DAY)


def service_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stays of devices at outside technical services, per company and year."""
    return reliability.service_turnaround(_raw(spark, base_dir, "dispatch_sheet"), device_whereabouts(spark, base_dir))


def work_order_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Work orders opened, closed and still open, per unit and month."""
    return reliability.work_order_backlog(_raw(spark, base_dir, "work_order_sheet"), LAST_DAY)


def preventive_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months of 2026 in which the preventive visits missed in 2025 are made up for."""
    plans = [_raw(spark, base_dir, RAW_TABLES[name]) for name in ("pmp2025", "pmp_im")]
    return reliability.preventive_schedule(preventive_compliance(spark, base_dir), plans)


def export_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records in which the raw exports and the tracking spreadsheet's sheets differ."""
    exports = {name: read_table(spark, base_dir, table) for name, table in RAW_TABLES.items()}
    return _export_drift(read_table(spark, base_dir, "sheet_rows"), exports)


def similar_past_repairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Work done on the three closed orders most similar to each open one."""
    orders = _raw(spark, base_dir, "work_order_sheet")
    return _similar_past_repairs(orders, reports.open_work_orders(orders))


def work_order_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated chance that a device needs a work order in 2025."""
    from clinigrid.operators.forecast import work_order_forecast as forecast

    return forecast(reports.device_timeline(_event_logs(spark, base_dir, with_history=False)), 2025)


# ---- tracking spreadsheet -----------------------------------------------------------

def sheet_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return _sheet_catalog(read_table(spark, base_dir, "sheet_rows"))


def extract_worksheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the catalogued sheets as raw tables; one row per dataset written."""
    counts = jobs.extract_worksheets(spark, read_table(spark, base_dir, "sheet_rows"), run_folder(spark, "extract"))
    return counts.filter(F.col("rows_out") > 0).select("dataset", F.col("rows_out").alias("rows"))


def refresh_tracking_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export and conform the whole tracking spreadsheet as CSV; all its events."""
    out = run_folder(spark, "refresh")
    jobs.refresh_tracking_data(spark, read_table(spark, base_dir, "sheet_rows"), out)
    return jobs.read_refreshed_events(spark, out)


def dataset_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in and out of the raw export and of the conform jobs, per dataset."""
    extract = jobs.extract_worksheets(
        spark, read_table_if_exists(spark, base_dir, "sheet_rows"), run_folder(spark, "extract"))
    conform = conform_all_datasets(spark, base_dir)
    return (
        extract.select(F.lit("extract").alias("stage"), "dataset", "rows_in", "rows_out")
        .unionByName(conform.select(F.lit("conform").alias("stage"), "dataset",
                                    F.col("rows_read").alias("rows_in"), F.col("rows_written").alias("rows_out")))
    )


# ---- device-history workbooks -------------------------------------------------------

def resolve_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    return _workbooks(spark, base_dir).resolved


def drop_blank_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = read_table(spark, base_dir, "sheet_rows")
    return sheets.drop_blank_margin(rows).select("workbook", "sheet_idx", "row_idx", "cells")


def detect_header(spark: SparkSession, base_dir: str) -> DataFrame:
    return _workbooks(spark, base_dir).headers.select("workbook", "sheet_idx", "header_row")


def normalize_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return sheets.normalize_headers(_workbooks(spark, base_dir).headers)


def resolve_document(spark: SparkSession, base_dir: str) -> DataFrame:
    return sheets.resolve_document(_workbooks(spark, base_dir).layouts)


def maintenance_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return _workbooks(spark, base_dir).maintenance_log


def classify_maintenance(spark: SparkSession, base_dir: str) -> DataFrame:
    return _workbooks(spark, base_dir).maintenance_log.select("workbook", "sheet_idx", "row_idx", "TIPO")


def activity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _workbooks(spark, base_dir).maintenance_log.select("workbook", "sheet_idx", "row_idx", "REPORTE")


def stack_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _workbooks(spark, base_dir)
    return sheets.stack_sheets(run.grid, run.layouts)


def require_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return _workbooks(spark, base_dir).requirements.select("workbook", "status", "missing")


def asset_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return _workbooks(spark, base_dir).index


def validate_asset_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return assets.validate_asset_codes(_workbooks(spark, base_dir).index)


def missing_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _workbooks(spark, base_dir)
    return assets.missing_sheets(run.index, run.resolved)


def unusable_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _workbooks_shared(spark, base_dir)
    return assets.unusable_sheets(run.index, run.resolved, run.headers)


def attach_asset(spark: SparkSession, base_dir: str) -> DataFrame:
    return _workbooks(spark, base_dir).attached


def dedupe_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return _workbooks(spark, base_dir).deduped


def order_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.order_by_type(_workbooks(spark, base_dir).dated)


def asset_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return _workbooks_shared(spark, base_dir).status


def error_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error lines of every workbook, written as one text report each, then returned in order."""
    lines = _workbooks_shared(spark, base_dir).error_lines
    jobs.write_error_report(lines, run_folder(spark, "errors"))
    return lines.orderBy("workbook", "index_row")


def error_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.error_frequencies(_workbooks_shared(spark, base_dir).error_lines)


def top_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.top_errors(_workbooks_shared(spark, base_dir).error_lines)


def unprocessed_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.unprocessed_sample(_workbooks_shared(spark, base_dir).status)


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return _workbooks_shared(spark, base_dir).summary


def equipment_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consolidate every workbook, write the history and diagnostics, return the history."""
    paths = jobs.consolidate_workbooks(_workbooks(spark, base_dir), run_folder(spark, "history"))
    return jobs.read_history(spark, paths["history"])


def history_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maintenance rows that do not reach the history, with the reason (written, then returned)."""
    return spark.read.parquet(jobs.write_rejected_history(_workbooks_shared(spark, base_dir), run_folder(spark, "history")))


def resolve_ambiguous_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates of all device-sheet rows, day and month in the order that fits the rows around them."""
    return _resolve_ambiguous_dates(_workbooks(spark, base_dir).maintenance_log)


def match_missing_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each listed device without a sheet, the unlisted sheet that is probably its own."""
    return recovery.match_missing_sheets(_workbooks_shared(spark, base_dir))


def recover_unusable_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events of devices whose sheet is reported as missing or unusable (written, then returned)."""
    run, out = _workbooks_shared(spark, base_dir), f"{run_folder(spark, 'history')}/recovered"
    events = recovery.recover_unusable_sheets(run, recovery.match_missing_sheets(run))
    write_table(events, out)
    return spark.read.schema(events.schema).parquet(out)


# ---- streams --------------------------------------------------------------------------

def _single_file_glob(base_dir: str, name: str) -> str:
    """A glob matching exactly ``<name>.parquet`` (file sources need a folder or a glob)."""
    path = table_path(base_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read written Parquet with a known schema; an output that was never written is empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _run_event_stream(spark: SparkSession, base_dir: str, table: str, starter) -> DataFrame:
    from clinigrid.plans.datasets import EVENT_COLUMNS

    raw = read_table(spark, base_dir, table)
    events_schema = ds.DATASET_JOBS[{v: k for k, v in RAW_TABLES.items()}[table]][1](read_raw_sheet(raw)).schema
    root = run_folder(spark, f"stream-{table}")
    query = starter(spark, _single_file_glob(base_dir, table), raw.schema, f"{root}/events", f"{root}/checkpoint")
    query.awaitTermination()
    return _read_or_empty(spark, f"{root}/events", events_schema).select(*EVENT_COLUMNS)


def _identity_registers(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[DataFrame]]:
    """The device indexes and the sheets that name both asset code and serial."""
    registers = [_raw(spark, base_dir, t) for t in ("history_sheet", "plan_sheet", "high_index_plan_sheet")]
    return _workbooks(spark, base_dir).index, registers


def device_identity_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Asset codes and serials grouped into physical-device identities."""
    return reports.device_identity_components(*_identity_registers(spark, base_dir))


def maintenance_type_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted maintenance type of every device-sheet row, trained on even sheets only."""
    from clinigrid.operators.classifier import maintenance_type_classifier as classify

    log = _workbooks(spark, base_dir).maintenance_log
    return classify(log, (F.col("sheet_idx") % 2) == 0)


def maintenance_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days between consecutive preventive visits of each device in the consolidated history."""
    return hist.maintenance_intervals(_workbooks(spark, base_dir).dated)
