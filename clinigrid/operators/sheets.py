"""Layout detection on free-form device sheets held as cell grids.

Every sheet has its own layout, so layouts are data: one small row per sheet (header
row, positions of the date, type marks, activity, observation and document columns)
that is joined back to the grid on (``workbook``, ``sheet_idx``). Nothing loops over
sheets on the driver, and every per-sheet summary is an aggregate with map-side
combining, so a very large sheet never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinigrid.functions.text import normalize_text, null_na_token_cells, null_na_tokens, standardize_keys, strip

GRID_KEY = ["workbook", "sheet_idx"]

# Rows on which a device sheet's header may sit (1-based spreadsheet rows).
HEADER_FIRST_ROW, HEADER_LAST_ROW = 7, 12

CORRECTIVE = "MANTENIMIENTO_CORRECTIVO"
PREVENTIVE = "MANTENIMIENTO_PREVENTIVO"
UNTYPED = "SIN_TIPO"
UNKNOWN_TYPE = "TIPO_DESCONOCIDO"
# Order in which consolidated types are listed.
TYPE_ORDER = (PREVENTIVE, CORRECTIVE, UNTYPED, UNKNOWN_TYPE)


# Row on which the device index sheet has its header; its labels are kept per sheet too.
INDEX_HEADER_ROW = 6


def sheet_facts(grid: DataFrame, first_row: int = HEADER_FIRST_ROW, last_row: int = HEADER_LAST_ROW,
                index_header_row: int = INDEX_HEADER_ROW) -> DataFrame:
    """One small row per sheet, from one pass over the grid.

    Columns: workbook, sheet_idx, sheet, max_row, blank_margin (first column null on
    every row from row 2 on), head_rows (the rows that may hold a header, as
    ``(row_idx, cells)`` structs; at most a handful per sheet) and last_filled (map from
    column position to the last row with a non-null cell there).

    Both parts are aggregates combined map-side: per-sheet partial results, never a
    sheet's rows, cross the shuffle.
    """
    lo, hi = min(first_row, index_header_row), max(last_row, index_header_row)
    # Cells are cleaned only where they are used: on the few candidate header rows, and
    # one at a time in the exploded branch, never as an array pass over every row.
    head = F.struct("row_idx", null_na_token_cells("cells").alias("cells"))
    # With many sheets Spark sorts what it collects lists from, so all other cells are left out first.
    slim = grid.select(
        *GRID_KEY, "sheet", "row_idx", null_na_tokens(F.get("cells", 0)).isNull().alias("_blank"),
        F.when(F.col("row_idx").between(lo, hi), head).alias("_head"))
    facts = slim.groupBy(*GRID_KEY, "sheet").agg(
        F.max("row_idx").alias("max_row"),
        F.bool_and((F.col("row_idx") < 2) | F.col("_blank")).alias("blank_margin"),
        F.collect_list("_head").alias("head_rows"),
    )
    cells = grid.select(*GRID_KEY, "row_idx", F.posexplode("cells").alias("pos", "cell"))
    per_pos = (
        cells.filter(null_na_tokens(F.col("cell")).isNotNull())
        .groupBy(*GRID_KEY, "pos").agg(F.max("row_idx").alias("last_row"))
    )
    filled = per_pos.groupBy(*GRID_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("pos", "last_row"))).alias("last_filled"))
    return facts.join(filled, GRID_KEY, "left")


def resolve_sheets(facts: DataFrame) -> DataFrame:
    """One row per (``workbook``, ``sheet_key``): the sheet with the largest ``sheet_idx`` wins.

    ``sheet_key`` is :func:`standardize_keys` of the sheet name, so case, padding and
    inner ASCII spaces do not matter. Input: :func:`sheet_facts` (or any table with
    workbook, sheet, sheet_idx). Columns: workbook, sheet_key, sheet, sheet_idx.
    """
    return (
        facts.select("workbook", "sheet", "sheet_idx").withColumn("sheet_key", standardize_keys("sheet"))
        .groupBy("workbook", "sheet_key")
        .agg(F.max(F.struct("sheet_idx", "sheet")).alias("_w"))
        .select("workbook", "sheet_key", "_w.sheet", "_w.sheet_idx")
    )


def _without_margin(cells: Column, blank: Column) -> Column:
    return F.when(blank, F.filter(cells, lambda x, i: i > 0)).otherwise(cells)


def drop_blank_margin(grid: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Remove a sheet's first column when it is null on every row from row 2 on.

    Not-available tokens count as null, so the grid may be raw or cleaned. At most one
    column is removed; row 1 loses its first cell too.
    """
    if facts is None:
        flags = grid.groupBy(*GRID_KEY).agg(
            F.bool_and((F.col("row_idx") < 2) | null_na_tokens(F.get("cells", 0)).isNull()).alias("blank_margin"))
    else:
        flags = facts.select(*GRID_KEY, "blank_margin")
    return (
        grid.join(flags, GRID_KEY)
        .withColumn("cells", _without_margin(F.col("cells"), F.col("blank_margin")))
        .drop("blank_margin")
    )


def _labels(cells: Column) -> Column:
    """Header labels: stripped, upper-cased, null written ``NAN``."""
    return F.transform(cells, lambda c: normalize_text(c))


def detect_header(facts: DataFrame, first_row: int = HEADER_FIRST_ROW,
                  last_row: int = HEADER_LAST_ROW) -> DataFrame:
    """Header row of each sheet: the first row in ``first_row..last_row`` that qualifies.

    Positions are those of the sheet without its blank margin. A row qualifies when
    (1) some upper-cased cell contains ``FECHA`` and some contains ``MC`` or ``MP``;
    (2) some cell equals ``FECHA`` exactly; (3) a later row has a non-null cell under
    the first such cell. Input: :func:`sheet_facts`. Columns: workbook, sheet_idx,
    header_row, fecha_pos (0-based), header_cells, blank_margin.
    """
    shift = F.col("blank_margin").cast("int")

    def qualifies(r: Column) -> Column:
        cells = _without_margin(r["cells"], F.col("blank_margin"))
        up = F.transform(cells, lambda c: F.upper(F.coalesce(c, F.lit(""))))
        fpos = F.array_position(cells, "FECHA")
        last = F.try_element_at(F.col("last_filled"), (fpos - 1 + shift).cast("int"))
        return (
            r["row_idx"].between(first_row, last_row)
            & F.exists(up, lambda c: c.contains("FECHA"))
            & F.exists(up, lambda c: c.contains("MC") | c.contains("MP"))
            & (fpos > 0)
            & F.coalesce(last > r["row_idx"], F.lit(False))
        )

    first = F.get(F.array_sort(F.filter("head_rows", qualifies)), 0)
    found = facts.select(*GRID_KEY, "blank_margin", first.alias("_h")).filter(F.col("_h").isNotNull())
    header_cells = _without_margin(F.col("_h.cells"), F.col("blank_margin"))
    return found.select(
        *GRID_KEY, F.col("_h.row_idx").alias("header_row"),
        (F.array_position(header_cells, "FECHA") - 1).cast("int").alias("fecha_pos"),
        header_cells.alias("header_cells"), "blank_margin",
    )


def normalize_headers(headers: DataFrame) -> DataFrame:
    """One row per kept label of each detected header (the first of repeated labels).

    Columns: workbook, sheet_idx, position (0-based), label.
    """
    labels = _labels(F.col("header_cells"))
    kept = F.filter(
        F.sequence(F.lit(0), F.size(labels) - 1),
        lambda i: F.array_position(labels, F.get(labels, i)) == i + 1,
    )
    return (
        headers.select(*GRID_KEY, labels.alias("_labels"), kept.alias("_kept"))
        .select(*GRID_KEY, "_labels", F.explode("_kept").alias("position"))
        .select(*GRID_KEY, F.col("position").cast("int"), F.get("_labels", F.col("position")).alias("label"))
    )


def sheet_layouts(headers: DataFrame) -> DataFrame:
    """Per-sheet column positions used to read maintenance rows (-1 when absent).

    Columns: workbook, sheet_idx, header_row, fecha_pos, mc_pos, mp_pos, act_pos,
    obs_pos, doc_label, doc_pos, kept (array of (position, label) structs).
    """
    labels = _labels(F.col("header_cells"))
    distinct = F.array_distinct(labels)

    def pos(label: str) -> Column:
        return (F.array_position(labels, label) - 1).cast("int")

    doc_label = F.coalesce(
        F.get(F.filter(distinct, lambda l: l.contains("DOCUMENTO") | l.contains("LINK")), 0),
        F.get(distinct, 1),
    )
    kept = F.filter(
        F.transform(labels, lambda l, i: F.struct(i.alias("position"), l.alias("label"))),
        lambda s: F.array_position(labels, s["label"]) == s["position"] + 1,
    )
    return headers.select(
        *GRID_KEY, "header_row", "fecha_pos", "blank_margin",
        pos("MC").alias("mc_pos"), pos("MP").alias("mp_pos"),
        pos("ACTIVIDAD").alias("act_pos"), pos("OBS").alias("obs_pos"),
        doc_label.alias("doc_label"),
        F.when(doc_label.isNotNull(), (F.array_position(labels, doc_label) - 1).cast("int"))
        .otherwise(F.lit(-1)).alias("doc_pos"),
        kept.alias("kept"),
    )


def resolve_document(layouts: DataFrame) -> DataFrame:
    """Document column of each sheet: first label with DOCUMENTO or LINK, else the second label."""
    return layouts.filter(F.col("doc_label").isNotNull()).select(
        *GRID_KEY, "doc_label", F.col("doc_pos").alias("position"))


def _cell(pos: str) -> Column:
    return F.when(F.col(pos) >= 0, F.get("cells", F.col(pos)))


def _mark(pos: str) -> Column:
    """Type mark under a label: stripped, upper-cased, NAN when null, '' when no such label."""
    return F.when(F.col(pos) < 0, F.lit("")).otherwise(normalize_text(F.get("cells", F.col(pos))))


def classify_maintenance(mc_mark: Column, mp_mark: Column) -> Column:
    """Corrective when the MC mark is X, else preventive when the MP mark is X, else untyped."""
    return F.when(mc_mark == "X", CORRECTIVE).when(mp_mark == "X", PREVENTIVE).otherwise(UNTYPED)


def activity_report() -> Column:
    """Report text: ACTIVIDAD cell (``nan`` if null, '' if no such label), then a space and
    the OBS cell when the sheet has an OBS label; stripped."""
    activity = F.when(F.col("act_pos") < 0, F.lit("")).otherwise(F.coalesce(_cell("act_pos"), F.lit("nan")))
    obs = F.coalesce(_cell("obs_pos"), F.lit("nan"))
    text = F.when((F.col("obs_pos") < 0) | (obs == ""), activity).otherwise(F.concat(activity, F.lit(" "), obs))
    return strip(text)


def _data_rows(grid: DataFrame, layouts: DataFrame) -> DataFrame:
    """Rows below each header whose date cell is not null, with the sheet's layout.

    The grid holds cells as written (raw or cleaned). The blank margin is removed and
    not-available tokens are nulled here, only on the rows that are kept. This is the
    one join of the whole grid with a per-sheet table; the table is hashed, so that the grid
    is not sorted for it.
    """
    date_cell = null_na_tokens(F.get("cells", F.col("fecha_pos") + F.col("blank_margin").cast("int")))
    return (
        grid.join(layouts.hint("shuffle_hash"), GRID_KEY)
        .filter((F.col("row_idx") > F.col("header_row")) & date_cell.isNotNull())
        .withColumn("cells", null_na_token_cells(_without_margin(F.col("cells"), F.col("blank_margin"))))
    )


def maintenance_log(grid: DataFrame, layouts: DataFrame) -> DataFrame:
    """Raw date, type, report and document of every data row of every sheet with a header.

    Columns: workbook, sheet_idx, row_idx, fecha_raw, TIPO, REPORTE, DOCUMENTO.
    """
    return _data_rows(grid, layouts).select(
        *GRID_KEY, "row_idx",
        F.get("cells", F.col("fecha_pos")).alias("fecha_raw"),
        classify_maintenance(_mark("mc_pos"), _mark("mp_pos")).alias("TIPO"),
        activity_report().alias("REPORTE"),
        F.when(F.col("doc_pos") < 0, F.lit("")).otherwise(F.coalesce(_cell("doc_pos"), F.lit("nan")))
        .alias("DOCUMENTO"),
    )


def stack_sheets(grid: DataFrame, layouts: DataFrame) -> DataFrame:
    """Long form of all sheets' maintenance tables: one row per (data row, kept label).

    Columns: workbook, sheet_idx, row_idx, label, value.
    """
    return (
        _data_rows(grid, layouts)
        .select(*GRID_KEY, "row_idx", "cells", F.explode("kept").alias("_k"))
        .select(*GRID_KEY, "row_idx", F.col("_k.label").alias("label"),
                F.get("cells", F.col("_k.position")).alias("value"))
    )
