"""What can still be got for listed devices whose sheet is missing or unusable.

A missing sheet may be there under a slightly different name; an unusable one may have its
header on another row or spelt differently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinigrid.functions.codes import event_key
from clinigrid.functions.dates import with_standard_date
from clinigrid.functions.text import is_valid_asset_code, normalize_text, null_na_token_cells, standardize_keys, strip
from clinigrid.operators.assets import INDEX_SHEET
from clinigrid.operators.history import WorkbookHistory
from clinigrid.operators.sheets import GRID_KEY, maintenance_log, sheet_layouts
from clinigrid.plans.devices import one_edit_apart
from clinigrid.session import checkpointed


def accept_in_order(pairs: DataFrame, left: list[str], right: list[str], order: list[str]) -> DataFrame:
    """Pairs that a greedy pass in the given order accepts: each side at most once.

    ``order`` must tell all pairs that share a side apart. Instead of one pass over all pairs, every
    round accepts the pairs that come first for both of their sides, and removes what they exclude; such
    a pair would be accepted by the single pass too, so the result is the same.
    """
    open_, accepted = checkpointed(pairs), []
    rank = F.struct(*order)
    while not open_.isEmpty():
        best_left = open_.groupBy(*left).agg(F.min(rank).alias("_left"))
        best_right = open_.groupBy(*right).agg(F.min(rank).alias("_right"))
        won = checkpointed(open_.join(best_left, left).join(best_right, right).filter(
            (rank == F.col("_left")) & (rank == F.col("_right"))).select(*pairs.columns))
        accepted.append(won)
        open_ = checkpointed(open_.join(won.select(*left).distinct(), left, "left_anti").join(
            won.select(*right).distinct(), right, "left_anti"))
    return reduce(DataFrame.unionByName, accepted, pairs.limit(0))


def match_missing_sheets(run: WorkbookHistory) -> DataFrame:
    """For each valid listed device without a sheet, the unlisted sheet that is probably its own.

    Names are compared by their letters and numerals alone and may differ by one of them. The closest pairs
    are accepted first, then by device and by place of the sheet; no device and no sheet is used twice.
    Columns: workbook, nic_key, sheet_idx, sheet, distance.
    """
    letters = F.regexp_replace("key", r"[^\p{L}\p{N}]", "")
    listed = run.index.select("workbook", "nic_key").distinct()
    found = run.resolved.select("workbook", F.col("sheet_key").alias("key"))
    devices = checkpointed(listed.filter(is_valid_asset_code("nic_key")).withColumn("key", F.col("nic_key")).join(
        found, ["workbook", "key"], "left_anti").withColumn("a", letters).filter("a != ''").drop("key"))
    sheets = checkpointed(run.resolved.filter(F.col("sheet_key") != standardize_keys(F.lit(INDEX_SHEET))).withColumn(
        "key", F.col("sheet_key")).join(listed.withColumnRenamed("nic_key", "key"), ["workbook", "key"], "left_anti").select(
        "workbook", "sheet_idx", "sheet", letters.alias("b")).filter("b != ''"))
    near = one_edit_apart(devices.select("a").distinct(), sheets.select("b").distinct()).withColumn("distance", F.lit(1))
    alike = devices.withColumn("b", F.col("a")).withColumn("distance", F.lit(0))
    pairs = alike.unionByName(devices.join(near, "a")).join(sheets, ["workbook", "b"]).select(
        "workbook", "nic_key", "sheet_idx", "sheet", "distance")
    return accept_in_order(pairs, ["workbook", "nic_key"], ["workbook", "sheet_idx"], ["distance", "nic_key", "sheet_idx"])


def recoverable_sheets(run: WorkbookHistory, matches: DataFrame) -> DataFrame:
    """Sheets that may hold the history of a device reported as missing or unusable.

    An unusable device may have several sheets under its key; a missing one has the sheet that matches it
    exactly but for signs and spaces. Columns: workbook, sheet_idx, index_row, NIC, SERIE.
    """
    failed = run.index.withColumnRenamed("NIC", "nic_raw").join(
        run.status.filter(F.col("status").isin("missing_sheet", "unusable_sheet")).select("workbook", "index_row", "status"),
        ["workbook", "index_row"]).select("workbook", "index_row", "nic_key", normalize_text("SERIE").alias("SERIE"), "status")
    named = run.facts.select("workbook", "sheet_idx", standardize_keys("sheet").alias("nic_key"))
    matched = matches.filter("distance = 0").select("workbook", "sheet_idx", "nic_key")
    both = failed.filter("status = 'unusable_sheet'").join(named, ["workbook", "nic_key"]).unionByName(
        failed.filter("status = 'missing_sheet'").join(matched, ["workbook", "nic_key"]))
    return both.select("workbook", "sheet_idx", "index_row", F.col("nic_key").alias("NIC"), "SERIE")


def lenient_headers(grid: DataFrame, sheets: DataFrame) -> DataFrame:
    """First row of each sheet with ``FECHA`` (any case, padded) above a readable date in that column.

    ``sheets`` has ``workbook``, ``sheet_idx`` and ``blank_margin``. Of several such cells in a row the
    first counts. The result has the columns of :func:`clinigrid.operators.sheets.detect_header`.
    """
    cells = null_na_token_cells(F.when(F.col("blank_margin"), F.filter("cells", lambda x, i: i > 0)).otherwise(F.col("cells")))
    rows = grid.join(sheets, GRID_KEY).select(*GRID_KEY, "row_idx", "blank_margin", cells.alias("cells"))
    named = F.transform("cells", lambda c: F.coalesce(F.upper(strip(c)) == "FECHA", F.lit(False)))
    heads = checkpointed(rows.withColumn("fecha_pos", (F.array_position(named, True) - 1).cast("int")).filter("fecha_pos >= 0"))
    columns = heads.select(*GRID_KEY, "fecha_pos").distinct()
    below = rows.join(columns, GRID_KEY).select(*GRID_KEY, "row_idx", "fecha_pos", F.get("cells", "fecha_pos").alias("cell"))
    last = with_standard_date(below.filter("cell is not null"), F.col("cell"), "_date", dated_only=True).groupBy(
        *GRID_KEY, "fecha_pos").agg(F.max("row_idx").alias("last"))
    return heads.join(last, [*GRID_KEY, "fecha_pos"]).filter("last > row_idx").groupBy(*GRID_KEY).agg(
        F.min(F.struct("row_idx", "fecha_pos", "cells", "blank_margin")).alias("h")).select(
        *GRID_KEY, F.col("h.row_idx").alias("header_row"), "h.fecha_pos", F.col("h.cells").alias("header_cells"), "h.blank_margin")


def recover_unusable_sheets(run: WorkbookHistory, matches: DataFrame) -> DataFrame:
    """Dated events of listed devices whose sheet is reported as missing or unusable, keyed like the history.

    ``matches`` is the result of :func:`match_missing_sheets`. Of rows of a device with the same raw date and
    report the first stays. None of these devices has a row in the consolidated history.
    """
    targets = checkpointed(recoverable_sheets(run, matches))
    flags = run.facts.select(*GRID_KEY, "blank_margin").join(targets.select(*GRID_KEY).distinct(), GRID_KEY)
    # Few sheets are concerned, and their rows are read three times: the rest of the grid moves only once.
    grid = checkpointed(run.grid.select(*GRID_KEY, "row_idx", "cells").join(flags, GRID_KEY, "left_semi"))
    layouts = sheet_layouts(checkpointed(lenient_headers(grid, flags)))
    log = with_standard_date(maintenance_log(grid, layouts), F.col("fecha_raw"), "FECHA", dated_only=True)
    rest = ["index_row", "sheet_idx", "row_idx", "FECHA", "TIPO", "DOCUMENTO", "SERIE"]
    keys = ["workbook", "NIC", "fecha_raw", "REPORTE"]
    first = log.join(targets, GRID_KEY).groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_first")).select(*keys, "_first.*")
    return first.select(
        "workbook", "sheet_idx", "row_idx", "FECHA", "TIPO", "REPORTE", "DOCUMENTO", "NIC", "SERIE",
        event_key(F.col("FECHA"), F.col("SERIE"), F.col("DOCUMENTO"), F.col("TIPO")).alias("id_unico"))
