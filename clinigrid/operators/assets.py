"""Device index sheets of history workbooks and the outcome of each listed device."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinigrid.functions.text import is_valid_asset_code, normalize_text, null_na_tokens, standardize_keys, strip
from clinigrid.sources.grid import TRACKING_WORKBOOK

INDEX_SHEET = "EQUIPOSCRITICOS2019"
INDEX_HEADER_ROW = 6
INDEX_COLUMNS = ("EQUIPO", "NIC", "SERIE")

MISSING_SHEET_REASON = "Hoja no encontrada"
UNUSABLE_SHEET_REASON = "Estructura de datos no válida o vacía"


def require_columns(facts: DataFrame, resolved: DataFrame, index_sheet: str = INDEX_SHEET,
                    header_row: int = INDEX_HEADER_ROW,
                    exclude_workbooks: tuple[str, ...] = (TRACKING_WORKBOOK,)) -> DataFrame:
    """Validate each workbook's index sheet: present, reaching the header row, with the columns.

    Input: per-sheet facts (:func:`clinigrid.operators.sheets.sheet_facts`) and the
    resolved sheets. Columns: workbook, status (``ok``, ``missing_sheet``,
    ``too_short``, ``missing_columns``), missing (absent column names, in order),
    index_idx, labels.
    """
    workbooks = (
        resolved.select("workbook").distinct()
        .filter(~F.col("workbook").isin(*exclude_workbooks))
    )
    key = standardize_keys(F.lit(index_sheet))
    index = resolved.filter(F.col("sheet_key") == key).select("workbook", F.col("sheet_idx").alias("index_idx"))
    header = F.get(F.filter("head_rows", lambda r: r["row_idx"] == header_row), 0)
    stats = facts.select(
        "workbook", F.col("sheet_idx").alias("index_idx"), F.col("max_row").alias("_max_row"),
        F.transform(header["cells"], lambda c: normalize_text(c)).alias("labels"),
    )
    labels = F.coalesce(F.col("labels"), F.array().cast("array<string>"))
    required = F.array(*[F.lit(c) for c in INDEX_COLUMNS])
    missing = F.filter(required, lambda c: ~F.array_contains(labels, c))
    status = (
        F.when(F.col("index_idx").isNull(), "missing_sheet")
        .when(F.col("_max_row") < header_row, "too_short")
        .when(F.size(missing) > 0, "missing_columns")
        .otherwise("ok")
    )
    return (
        workbooks.join(index, "workbook", "left")
        .join(stats, ["workbook", "index_idx"], "left")
        .select(
            "workbook", status.alias("status"),
            F.when(status == "missing_columns", missing).otherwise(F.array().cast("array<string>")).alias("missing"),
            "index_idx", F.col("labels"),
        )
    )


def asset_index(grid: DataFrame, requirements: DataFrame, header_row: int = INDEX_HEADER_ROW,
                index_sheet: str = INDEX_SHEET) -> DataFrame:
    """Devices listed on the index sheet of every valid workbook: one row per non-null NIC.

    Only rows of sheets whose name standardises to the index sheet's key are joined, so
    the rest of the grid never moves for this step.
    Columns: workbook, index_row, EQUIPO, NIC, SERIE (raw text), nic_key.
    """
    ok = requirements.filter(F.col("status") == "ok").select(
        "workbook", F.col("index_idx").alias("sheet_idx"),
        *[(F.array_position("labels", c) - 1).cast("int").alias(f"_{c}") for c in INDEX_COLUMNS],
    )
    candidates = grid.filter((F.col("row_idx") > header_row)
                             & (standardize_keys("sheet") == standardize_keys(F.lit(index_sheet))))
    rows = candidates.join(ok, ["workbook", "sheet_idx"])
    return (
        rows
        .select("workbook", F.col("row_idx").alias("index_row"),
                *[null_na_tokens(F.get("cells", F.col(f"_{c}"))).alias(c) for c in INDEX_COLUMNS])
        .filter(F.col("NIC").isNotNull())
        .withColumn("nic_key", standardize_keys("NIC"))
    )


def validate_asset_codes(index: DataFrame) -> DataFrame:
    """Flag listed codes: columns workbook, index_row, nic_raw, nic_key, valid."""
    return index.select("workbook", "index_row", F.col("NIC").alias("nic_raw"), "nic_key",
                        is_valid_asset_code("nic_key").alias("valid"))


def _valid(index: DataFrame) -> DataFrame:
    return index.filter(is_valid_asset_code("nic_key"))


def _by_key(resolved: DataFrame) -> DataFrame:
    """Resolved sheets keyed for a join with index rows on (workbook, nic_key)."""
    return resolved.select("workbook", F.col("sheet_key").alias("nic_key"), "sheet_idx")


def missing_sheets(index: DataFrame, resolved: DataFrame) -> DataFrame:
    """Valid listed devices with no sheet under their key: workbook, index_row, nic_raw, reason."""
    valid = _valid(index)
    return (
        valid.join(_by_key(resolved), ["workbook", "nic_key"], "left_anti")
        .select("workbook", "index_row", F.col("NIC").alias("nic_raw"),
                F.lit(MISSING_SHEET_REASON).alias("reason"))
    )


def _resolved_for(index: DataFrame, resolved: DataFrame) -> DataFrame:
    """Valid index rows with the ``sheet_idx`` of the sheet their key resolves to."""
    valid = _valid(index)
    return valid.join(_by_key(resolved), ["workbook", "nic_key"]).select(
        "workbook", "index_row", "NIC", "nic_key", "SERIE", "sheet_idx")


def listed_sheets(index: DataFrame, resolved: DataFrame) -> DataFrame:
    """Sheets that a valid listed device resolves to: workbook, sheet_idx."""
    return _resolved_for(index, resolved).select("workbook", "sheet_idx").distinct()


def _log_sheets(log: DataFrame) -> DataFrame:
    return log.select("workbook", "sheet_idx").distinct()


def unusable_sheets(index: DataFrame, resolved: DataFrame, log: DataFrame) -> DataFrame:
    """Valid listed devices whose resolved sheet gives no maintenance rows.

    ``log`` is the maintenance log, or the detected headers: a sheet has log rows exactly
    when it has a header, and there is only one header row per sheet to read.
    """
    matched = _resolved_for(index, resolved)
    return (
        matched.join(_log_sheets(log), ["workbook", "sheet_idx"], "left_anti")
        .select("workbook", "index_row", F.col("NIC").alias("nic_raw"),
                F.lit(UNUSABLE_SHEET_REASON).alias("reason"))
    )


def attach_asset(index: DataFrame, resolved: DataFrame, log: DataFrame) -> DataFrame:
    """Stamp each valid listed device's key and serial on the maintenance rows of its sheet.

    A device listed twice attaches its sheet twice, once per index row.
    """
    matched = _resolved_for(index, resolved).select(
        "workbook", "index_row", "sheet_idx", F.col("nic_key").alias("NIC"),
        normalize_text("SERIE").alias("SERIE"))
    return matched.hint("shuffle_hash").join(log, ["workbook", "sheet_idx"]).select(
        "workbook", "index_row", "sheet_idx", "row_idx", "fecha_raw", "TIPO", "REPORTE", "DOCUMENTO",
        "NIC", "SERIE")


def asset_status(index: DataFrame, resolved: DataFrame, log: DataFrame) -> DataFrame:
    """Exactly one outcome per listed device (non-null NIC) of each valid workbook.

    ``log`` is as in :func:`unusable_sheets`. Outcomes:
    ``invalid_nic`` (not an error), ``missing_sheet``, ``unusable_sheet`` or ``processed``.
    Columns: workbook, index_row, nic_raw, status, reason.
    """
    with_sheet = index.join(_by_key(resolved), ["workbook", "nic_key"], "left")
    used = _log_sheets(log).withColumn("_has_rows", F.lit(True))
    full = with_sheet.join(used, ["workbook", "sheet_idx"], "left")
    valid = is_valid_asset_code("nic_key")
    status = (
        F.when(~valid, "invalid_nic")
        .when(F.col("sheet_idx").isNull(), "missing_sheet")
        .when(F.col("_has_rows").isNull(), "unusable_sheet")
        .otherwise("processed")
    )
    reason = (
        F.when(status == "missing_sheet", MISSING_SHEET_REASON)
        .when(status == "unusable_sheet", UNUSABLE_SHEET_REASON)
    )
    return full.select("workbook", "index_row", F.col("NIC").alias("nic_raw"),
                       status.alias("status"), reason.alias("reason"))


def error_lines(status: DataFrame) -> DataFrame:
    """``NIC <raw>: <reason>`` for each missing or unusable sheet: workbook, index_row, line."""
    return (
        status.filter(F.col("status").isin("missing_sheet", "unusable_sheet"))
        .select("workbook", "index_row",
                F.concat(F.lit("NIC "), F.col("nic_raw"), F.lit(": "), F.col("reason")).alias("line"))
    )


def error_reason(line: Column) -> Column:
    """Text after an error line's last ``:``, stripped."""
    return strip(F.substring_index(line, ":", -1))
