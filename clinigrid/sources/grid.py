"""Cell grids of spreadsheets (``sheet_rows``) and the tracking spreadsheet's catalogue.

``sheet_rows`` holds one row per spreadsheet row: ``workbook``, ``sheet``, ``sheet_idx``,
``row_idx`` (1-based) and ``cells`` (texts left to right, padded with nulls to the
sheet's width). Many workbooks live in one table, so every job keys on ``workbook``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The shared tracking spreadsheet; it is a source of flat sheets, not a history workbook.
TRACKING_WORKBOOK = "EEMM seguimiento.gsheet"

# Sheet name (exact, case- and space-sensitive) -> dataset name.
SHEET_CATALOG = {
    "PMP2025": "pmp2025",
    "PMP IM>12": "pmp_im",
    "AE": "ae",
    "AP": "ap",
    "CS": "cs",
    "CATASTRO": "catastro",
    "OT2025": "ot2025",
    "HDV IM≥12": "hdv_im",
    "AMFE EQUIPOS": "amfe",
}

GRID_KEY = ["workbook", "sheet_idx"]


def _dataset_of(sheet_col, catalog: dict[str, str]):
    expr = None
    for name, dataset in catalog.items():
        cond = sheet_col == F.lit(name)
        expr = F.when(cond, dataset) if expr is None else expr.when(cond, dataset)
    return expr


def sheet_catalog(sheet_rows: DataFrame, workbook: str = TRACKING_WORKBOOK,
                  catalog: dict[str, str] | None = None, header_row: int = 1) -> DataFrame:
    """Route a workbook's catalogued sheets to datasets: one row per record.

    Records are the rows below ``header_row``; ``cells`` are kept exactly as written.
    Columns: ``dataset``, ``row_idx``, ``cells``.
    """
    catalog = SHEET_CATALOG if catalog is None else catalog
    return (
        sheet_rows
        .filter((F.col("workbook") == workbook) & F.col("sheet").isin(*catalog) & (F.col("row_idx") > header_row))
        .select(_dataset_of(F.col("sheet"), catalog).alias("dataset"), "row_idx", "cells")
    )


def header_names(cells: list[str | None]) -> list[str]:
    """Column names from a header row: blank labels get ``_c<i>``, repeats a ``_<i>`` suffix."""
    names: list[str] = []
    seen: set[str] = set()
    for i, cell in enumerate(cells):
        name = cell if cell is not None and cell.strip() != "" else f"_c{i}"
        if name.lower() in seen:
            name = f"{name}_{i}"
        seen.add(name.lower())
        names.append(name)
    return names


def catalog_headers(sheet_rows: DataFrame, workbook: str = TRACKING_WORKBOOK,
                    catalog: dict[str, str] | None = None, header_row: int = 1) -> dict[str, list[str]]:
    """Header names of each catalogued sheet (one small row per sheet reaches the driver)."""
    catalog = SHEET_CATALOG if catalog is None else catalog
    rows = (
        sheet_rows
        .filter((F.col("workbook") == workbook) & F.col("sheet").isin(*catalog) & (F.col("row_idx") == header_row))
        .select("sheet", "cells")
        .collect()
    )
    return {catalog[r["sheet"]]: header_names(list(r["cells"])) for r in rows}


def grid_to_table(records: DataFrame, names: list[str]) -> DataFrame:
    """Project ``cells`` of record rows into named text columns (missing cells are null)."""
    return records.select(*[F.get(F.col("cells"), i).alias(n) for i, n in enumerate(names)])
