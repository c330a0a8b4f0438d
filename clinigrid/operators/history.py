"""Consolidation of device-history workbooks into one maintenance history.

:class:`WorkbookHistory` wires the steps over a ``sheet_rows`` table holding any number
of workbooks. Each attribute is a lazily planned DataFrame, so a caller that needs only
one output plans only its inputs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinigrid.functions.codes import event_key
from clinigrid.functions.dates import with_standard_date
from clinigrid.operators import assets, sheets
from clinigrid.operators.conform import keep_rows
from clinigrid.operators.ranking import rank_within_groups
from clinigrid.session import checkpointed
from clinigrid.sources.grid import TRACKING_WORKBOOK

HISTORY_COLUMNS = ["workbook", "FECHA", "TIPO", "REPORTE", "DOCUMENTO", "NIC", "SERIE", "id_unico"]
ATTACHED_COLUMNS = ["workbook", "index_row", "sheet_idx", "row_idx", "fecha_raw", "TIPO", "REPORTE",
                    "DOCUMENTO", "NIC", "SERIE"]


def type_rank(tipo) -> F.Column:
    """1-based position of a type in :data:`sheets.TYPE_ORDER` (0 for anything else)."""
    return F.array_position(F.array(*[F.lit(t) for t in sheets.TYPE_ORDER]), tipo).cast("int")


def dedupe_events(attached: DataFrame) -> DataFrame:
    """Keep the first row (smallest index_row, row_idx) per (workbook, NIC, fecha_raw, REPORTE).

    All rows of a device come from one sheet (see :func:`clinigrid.operators.assets.attach_asset`), so
    the sheet is part of the key: large inputs are joined sheet by sheet, and the texts then stay where
    they are instead of moving once more. Written as an aggregate of the minimum struct, so partial
    aggregation runs first wherever rows do move.
    """
    keys = ["workbook", "sheet_idx", "NIC", "fecha_raw", "REPORTE"]
    rest = ["index_row", "row_idx", "TIPO", "DOCUMENTO", "SERIE"]
    return (
        attached.groupBy(*keys)
        .agg(F.min(F.struct(*rest)).alias("_first"))
        .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest])
        .select(*ATTACHED_COLUMNS)
    )


def dated_history(deduped: DataFrame) -> DataFrame:
    """Parse the raw dates, drop undated rows and key the events.

    Keeps ``index_row`` and ``row_idx`` for ordering.
    """
    dated = with_standard_date(deduped, F.col("fecha_raw"), "FECHA", dated_only=True)
    return dated.select(
        "workbook", "index_row", "row_idx", "FECHA", "TIPO", "REPORTE", "DOCUMENTO", "NIC", "SERIE",
        event_key(F.col("FECHA"), F.col("SERIE"), F.col("DOCUMENTO"), F.col("TIPO")).alias("id_unico"),
    )


def history_rejects(log: DataFrame, headers: DataFrame, requirements: DataFrame, listed: DataFrame) -> DataFrame:
    """Maintenance rows that give no history row, with the first reason that holds.

    ``rejected_workbook``: its device index is unusable; ``not_listed``: no valid listed
    device has this sheet; ``repeated``: an earlier row says the same; ``bad_date``: the date
    cannot be read. Per workbook these rows and the history add up to the log.

    ``headers`` names the sheets of the log. All rows of a device come from one sheet, so what
    :func:`dedupe_events` keeps is the first of equal rows there, and the log, joined sheet by sheet,
    stays where it is.
    """
    by_sheet = (
        headers.select("workbook", "sheet_idx")
        .join(requirements.select("workbook", "status"), "workbook")
        .join(listed.withColumn("_listed", F.lit(True)), ["workbook", "sheet_idx"], "left")
    )
    same = Window.partitionBy("workbook", "sheet_idx", "fecha_raw", "REPORTE").orderBy("row_idx")
    rows = (
        log.select("workbook", "sheet_idx", "row_idx", "fecha_raw", "REPORTE")
        .join(by_sheet.hint("shuffle_hash"), ["workbook", "sheet_idx"])
        .withColumn("_nth", F.rank().over(same))
    )
    reason = (
        F.when(F.col("status") != "ok", "rejected_workbook")
        .when(F.col("_listed").isNull(), "not_listed")
        .when(F.col("_nth") > 1, "repeated")
        .when(F.col("_fecha").isNull(), "bad_date")
    )
    dated = with_standard_date(rows, F.col("fecha_raw"), "_fecha")
    found = dated.select("workbook", "sheet_idx", "row_idx", reason.alias("reason"), "fecha_raw", "REPORTE")
    return keep_rows(found, F.col("reason").isNotNull())


def order_by_type(history: DataFrame) -> DataFrame:
    """Rank history rows within each workbook: preventive, corrective, untyped, unknown,
    then index_row, row_idx. Columns: workbook, index_row, row_idx, TIPO, type_rank, seq."""
    ranked = history.select("workbook", "index_row", "row_idx", "TIPO", type_rank(F.col("TIPO")).alias("type_rank"))
    return rank_within_groups(ranked, ["workbook"], ["type_rank", "index_row", "row_idx"], "seq").select(
        "workbook", "index_row", "row_idx", "TIPO", "type_rank", F.col("seq").cast("bigint"))


def error_frequencies(lines: DataFrame) -> DataFrame:
    """Error lines counted by reason per workbook: workbook, reason, n."""
    return (
        lines.groupBy("workbook", assets.error_reason(F.col("line")).alias("reason"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_errors(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent reasons per workbook; ties go to the earliest first line."""
    freq = (
        lines.groupBy("workbook", assets.error_reason(F.col("line")).alias("reason"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("index_row").alias("_first"))
    )
    w = Window.partitionBy("workbook").orderBy(F.desc("n"), F.asc("_first"), F.asc("reason"))
    return (
        freq.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("workbook", F.col("rank").cast("int"), "reason", "n")
    )


def unprocessed_sample(status: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` distinct unprocessed NIC spellings per workbook, in binary order."""
    distinct = status.filter(F.col("status") != "processed").select("workbook", "nic_raw").distinct()
    w = Window.partitionBy("workbook").orderBy(F.col("nic_raw").cast("binary"))
    return (
        distinct.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("workbook", F.col("rank").cast("int"), "nic_raw")
    )


def run_summary(requirements: DataFrame, history: DataFrame, status: DataFrame,
                lines: DataFrame) -> DataFrame:
    """Per valid workbook: history rows, distinct processed / unprocessed NIC spellings, errors."""
    ok = requirements.filter(F.col("status") == "ok").select("workbook")
    rows = history.groupBy("workbook").agg(F.count(F.lit(1)).alias("rows_out"))
    nics = status.groupBy("workbook").agg(
        F.count_distinct(F.when(F.col("status") == "processed", F.col("nic_raw"))).alias("processed_nics"),
        F.count_distinct(F.when(F.col("status") != "processed", F.col("nic_raw"))).alias("unprocessed_nics"),
    )
    errors = lines.groupBy("workbook").agg(F.count(F.lit(1)).alias("errors"))
    return (
        ok.join(rows, "workbook", "left").join(nics, "workbook", "left").join(errors, "workbook", "left")
        .select("workbook", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                              for c in ("rows_out", "processed_nics", "unprocessed_nics", "errors")])
    )


class WorkbookHistory:
    """All steps of the consolidation over one ``sheet_rows`` table.

    ``exclude_workbooks`` names workbooks that are not device histories (the tracking
    spreadsheet); they still take part in sheet-level steps such as
    :attr:`maintenance_log`, which covers every sheet of every workbook.
    """

    def __init__(self, sheet_rows: DataFrame, exclude_workbooks: tuple[str, ...] = (TRACKING_WORKBOOK,),
                 header_rows: tuple[int, int] = (sheets.HEADER_FIRST_ROW, sheets.HEADER_LAST_ROW)):
        self.sheet_rows = sheet_rows
        self.exclude_workbooks = exclude_workbooks
        self.header_rows = header_rows
        self._checkpointed = False

    def checkpoint(self) -> "WorkbookHistory":
        """Compute the per-sheet facts once and keep them in the shared checkpoint folder.

        They are one small row per sheet, and every step but the log starts from them. The
        grid and the maintenance log are not copied: rereading the pruned columns costs less.
        """
        if not self._checkpointed:
            for name in ("resolved", "margin_free", "headers", "layouts", "maintenance_log"):
                self.__dict__.pop(name, None)
            self.__dict__["facts"] = checkpointed(self.facts)
            self._checkpointed = True
        return self

    @cached_property
    def grid(self) -> DataFrame:
        """The cell grid as written; each step nulls not-available tokens where it reads cells."""
        return self.sheet_rows.select("workbook", "sheet", "sheet_idx", "row_idx", "cells")

    @cached_property
    def facts(self) -> DataFrame:
        """One small row per sheet (name, last row, margin flag, candidate header rows)."""
        return sheets.sheet_facts(self.grid, *self.header_rows)

    @cached_property
    def resolved(self) -> DataFrame:
        return sheets.resolve_sheets(self.facts)

    @cached_property
    def margin_free(self) -> DataFrame:
        return sheets.drop_blank_margin(self.grid, self.facts)

    @cached_property
    def headers(self) -> DataFrame:
        return sheets.detect_header(self.facts, *self.header_rows)

    @cached_property
    def layouts(self) -> DataFrame:
        return sheets.sheet_layouts(self.headers)

    @cached_property
    def maintenance_log(self) -> DataFrame:
        below = self.grid.filter(F.col("row_idx") > min(self.header_rows))  # data is below a header
        return sheets.maintenance_log(below, self.layouts)

    @cached_property
    def requirements(self) -> DataFrame:
        return assets.require_columns(self.facts, self.resolved, exclude_workbooks=self.exclude_workbooks)

    @cached_property
    def index(self) -> DataFrame:
        return assets.asset_index(self.grid, self.requirements)

    @cached_property
    def attached(self) -> DataFrame:
        return assets.attach_asset(self.index, self.resolved, self.maintenance_log)

    @cached_property
    def deduped(self) -> DataFrame:
        return dedupe_events(self.attached)

    @cached_property
    def dated(self) -> DataFrame:
        return dated_history(self.deduped)

    @cached_property
    def rejects(self) -> DataFrame:
        return history_rejects(self.maintenance_log, self.headers, self.requirements,
                               assets.listed_sheets(self.index, self.resolved))

    @cached_property
    def history(self) -> DataFrame:
        """The consolidated history, in type order within each workbook."""
        return (
            self.dated.orderBy("workbook", type_rank(F.col("TIPO")), "index_row", "row_idx")
            .select(*HISTORY_COLUMNS)
        )

    @cached_property
    def status(self) -> DataFrame:
        return assets.asset_status(self.index, self.resolved, self.headers)

    @cached_property
    def error_lines(self) -> DataFrame:
        return assets.error_lines(self.status)

    @cached_property
    def summary(self) -> DataFrame:
        return run_summary(self.requirements, self.dated, self.status, self.error_lines)


def maintenance_intervals(dated: DataFrame, tipo: str = sheets.PREVENTIVE) -> DataFrame:
    """Days between consecutive maintenance visits of one type, per device (``NIC``).

    One row per device and day with a visit: NIC, FECHA (the day's earliest time),
    previous_visit (null for the first) and gap_days. The previous visit comes from an equi-join on (NIC, position) with the position shifted by one, not a
    window over the device, so a device with a very long history is never sorted in
    one task.
    """
    visits = dated.filter(F.col("TIPO") == tipo).groupBy("NIC", F.col("FECHA").cast("date").alias("_day")).agg(
        F.min("FECHA").alias("FECHA"))
    ranked = rank_within_groups(visits, ["NIC"], ["FECHA"], "seq")
    previous = ranked.select("NIC", (F.col("seq") + 1).alias("seq"), F.col("FECHA").alias("previous_visit"))
    return ranked.join(previous, ["NIC", "seq"], "left").select(
        "NIC", "FECHA", "previous_visit",
        F.datediff(F.col("FECHA").cast("date"), F.col("previous_visit").cast("date")).alias("gap_days"),
    )
