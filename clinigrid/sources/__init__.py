"""Reading raw tables, CSV exports and cell grids; writing processed outputs."""

from clinigrid.sources.tables import (
    read_table,
    read_table_if_exists,
    as_text,
    null_na_columns,
    plain_columns,
    read_raw_sheet,
)
from clinigrid.sources.csv import read_raw_csv, read_raw_csv_if_exists, write_csv
from clinigrid.sources.grid import (
    TRACKING_WORKBOOK,
    SHEET_CATALOG,
    grid_to_table,
    sheet_catalog,
)
from clinigrid.sources.sinks import write_table, write_text_report

__all__ = [
    "read_table",
    "read_table_if_exists",
    "as_text",
    "null_na_columns",
    "plain_columns",
    "read_raw_sheet",
    "read_raw_csv",
    "read_raw_csv_if_exists",
    "write_csv",
    "TRACKING_WORKBOOK",
    "SHEET_CATALOG",
    "grid_to_table",
    "sheet_catalog",
    "write_table",
    "write_text_report",
]
