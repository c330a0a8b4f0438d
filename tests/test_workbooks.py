"""Workbook consolidation on small hand-built grids covering the layout cases.

All sheets, devices and texts below are made up for the tests.
"""

import re

import pytest
from pyspark.sql import functions as F

from clinigrid.operators import sheets
from clinigrid.operators.history import WorkbookHistory, order_by_type, top_errors, unprocessed_sample

SCHEMA = "workbook string, sheet string, sheet_idx bigint, row_idx bigint, cells array<string>"
WB = "HDV TEST 01.xlsx"
BANNER = {1: ["HOJA DE VIDA", None, None, None, None, None]}


def index_sheet(rows):
    grid = {1: ["LISTADO", None, None, None, None, None]}
    grid[6] = ["N°", "EQUIPO", "MARCA", "NIC", "SERIE", "SERVICIO"]
    for i, (nic, serie) in enumerate(rows):
        grid[7 + i] = [str(i + 1), "Monitor", "M", nic, serie, "UCI"]
    return grid


def device_sheet(header_row, header, data, blank_rows=()):
    grid = dict(BANNER)
    grid[header_row] = header
    for i, row in enumerate(data):
        grid[header_row + 1 + i] = row
    return grid


def build(spark, workbooks):
    rows = []
    for wb, sheet_list in workbooks.items():
        for idx, (name, grid) in enumerate(sheet_list):
            width = max(len(c) for c in grid.values())
            for r, cells in grid.items():
                rows.append((wb, name, idx, r, list(cells) + [None] * (width - len(cells))))
    return spark.createDataFrame(rows, SCHEMA)


HDR = ["FECHA", "MC", "MP", "ACTIVIDAD", "OBS", "DOCUMENTO"]


@pytest.fixture(scope="module")
def run(spark):
    wb = [
        ("EQUIPOSCRITICOS2019", index_sheet([
            ("UCI-1", "s1"), ("UCI-2", "s2"), ("uci-3 ", "s3"), ("UCI-4", "s4"), ("0", "s5"),
            (None, "s6"), ("UCI-7", "s7"), ("UCI-8", "s8"), ("UCI-1", "s1b"), ("LAB-01", "s9"), ("UCI-10", "s10"),
            ("UCI-11", "s11"),
        ])),
        # header on row 7, two MC columns, one row with X under both marks, one row with null texts
        ("UCI-1", device_sheet(7, ["FECHA", "MC", "MP", "ACTIVIDAD", "OBS", "DOCUMENTO", "MC"], [
            ["05-06-2019", "X", "X", "Cambio", "ok", "OT-1", None],
            ["06-06-2019", None, " x ", None, None, None, "X"],
            ["07-06-2019", "XX", "✓", "Revision", None, "OT-3", None],
            ["15-06-2019", "X", None, "Igual", "o", "OT-4", None],
            ["15/06/2019", "X", None, "Igual", "o", "OT-4", None],
            ["15-06-2019", None, "X", "Igual", "o", "OT-5", None],
            ["pendiente", "X", None, "sin fecha", "o", "OT-6", None],
        ])),
        # header on row 12 with a banner FECHA DE COMPRA on row 7
        ("UCI-2", {**BANNER, 7: ["FECHA DE COMPRA", "MP 2019", None, None],
                   12: ["FECHA", "MP", "N°", "ACTIVIDAD"], 13: ["2020-01-02", "X", "D-1", "a"]}),
        # header on row 13: outside the search rows, so the sheet is unusable
        ("UCI-3", device_sheet(13, HDR, [["2020-01-02", "X", None, "a", None, "d"]])),
        # header written "Fecha": unusable
        ("UCI-4", device_sheet(8, ["Fecha", "MC", "MP", "ACTIVIDAD"], [["2020-01-02", "X", None, "a"]])),
        # blank first column; document taken from the second label N°
        ("UCI-7", {**{1: [None, "HOJA", None, None, None]}, 9: [None, "FECHA", "N°", "MC", "MP"],
                   10: [None, "01-02-2021", "R-9", None, "X"]}),
        # header with no dated row below it: unusable
        ("UCI-8", device_sheet(7, HDR, [[None, "X", None, "a", None, "d"]])),
        # colliding sheet names: the later one wins
        ("lab-01", device_sheet(7, HDR, [["01-01-2020", "X", None, "old", None, "d"]])),
        ("LAB - 01", device_sheet(7, HDR, [["02-01-2020", None, "X", "new", None, "d"]])),
        # a sheet nobody lists
        ("OTRA", device_sheet(7, HDR, [["01-01-2020", "X", None, "a", None, "d"]])),
        # a sheet whose only data row has an unparseable date: still processed
        ("UCI-11", device_sheet(7, HDR, [["31/02/2021", "X", None, "a", None, "d"]])),
    ]
    other = [("EQUIPOSCRITICOS2019", index_sheet([("UCI-1", "z1")])),
             ("UCI-1", device_sheet(6, HDR, [["01-01-2020", "X", None, "a", None, "d"]]))]
    no_index = [("UCI-1", device_sheet(7, HDR, [["01-01-2020", "X", None, "a", None, "d"]]))]
    bad_index = [("EQUIPOSCRITICOS2019", {6: ["N°", "EQUIPO", "NIC", "N° SERIE"], 7: ["1", "M", "UCI-1", "x"]})]
    grid = build(spark, {WB: wb, "HDV OTHER.xlsx": other, "HDV NOINDEX.xlsx": no_index, "HDV BAD.xlsx": bad_index})
    return WorkbookHistory(grid)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_require_columns(run):
    got = {r["workbook"]: (r["status"], list(r["missing"])) for r in run.requirements.collect()}
    assert got == {WB: ("ok", []), "HDV OTHER.xlsx": ("ok", []), "HDV NOINDEX.xlsx": ("missing_sheet", []),
                   "HDV BAD.xlsx": ("missing_columns", ["SERIE"])}


def test_headers_found_and_missed(run):
    names = {r["sheet_idx"]: r["header_row"] for r in run.headers.filter(F.col("workbook") == WB).collect()}
    assert names[1] == 7 and names[2] == 12 and names[5] == 9
    assert 3 not in names and 4 not in names and 6 not in names


def test_log_types_reports_documents(run):
    log = run.maintenance_log.filter((F.col("workbook") == WB) & (F.col("sheet_idx") == 1))
    got = rows(log, "row_idx", "fecha_raw", "TIPO", "REPORTE", "DOCUMENTO")
    assert got[0] == (8, "05-06-2019", "MANTENIMIENTO_CORRECTIVO", "Cambio ok", "OT-1")
    assert got[1] == (9, "06-06-2019", "MANTENIMIENTO_PREVENTIVO", "nan nan", "nan")
    assert got[2] == (10, "07-06-2019", "SIN_TIPO", "Revision nan", "OT-3")
    blank_margin = run.maintenance_log.filter((F.col("workbook") == WB) & (F.col("sheet_idx") == 5)).first()
    assert blank_margin["DOCUMENTO"] == "R-9" and blank_margin["TIPO"] == "MANTENIMIENTO_PREVENTIVO"
    assert blank_margin["REPORTE"] == ""


def test_status_and_errors(run):
    got = {r["index_row"]: (r["nic_raw"], r["status"], r["reason"])
           for r in run.status.filter(F.col("workbook") == WB).collect()}
    assert got[7] == ("UCI-1", "processed", None)
    assert got[8] == ("UCI-2", "processed", None)
    assert got[9] == ("uci-3 ", "unusable_sheet", "Estructura de datos no válida o vacía")
    assert got[10][1] == "unusable_sheet"
    assert got[11] == ("0", "invalid_nic", None)
    assert 12 not in got  # null NIC
    assert got[14][1] == "unusable_sheet"
    assert got[15] == ("UCI-1", "processed", None)
    assert got[16][1] == "processed"  # LAB-01 resolves to the later sheet
    assert got[17] == ("UCI-10", "missing_sheet", "Hoja no encontrada")
    assert got[18][1] == "processed"  # every row loses its date, still processed
    lines = rows(run.error_lines.filter(F.col("workbook") == WB), "index_row", "line")
    assert lines[0] == (9, "NIC uci-3 : Estructura de datos no válida o vacía")
    assert lines[-1] == (17, "NIC UCI-10: Hoja no encontrada")


def test_history_dedup_and_serials(run):
    hist = run.dated.filter(F.col("workbook") == WB)
    uci1 = rows(hist.filter(F.col("NIC") == "UCI-1"), "FECHA", "TIPO", "REPORTE", "SERIE", "index_row")
    dates = [r[0].strftime("%Y-%m-%d") for r in uci1]
    # 15-06-2019 and 15/06/2019 are different raw texts: both kept; the repeated raw text keeps its first type
    assert dates.count("2019-06-15") == 2
    assert all(r[3] == "S1" and r[4] == 7 for r in uci1)
    assert ("2019-06-15", "MANTENIMIENTO_CORRECTIVO") in [(d, r[1]) for d, r in zip(dates, uci1)]
    lab = rows(hist.filter(F.col("NIC") == "LAB-01"), "REPORTE")
    assert lab == [("new nan",)]
    assert hist.filter(F.col("NIC") == "UCI-11").count() == 0


def test_other_workbook_has_no_history_but_diagnostics(run):
    summary = {r["workbook"]: r for r in run.summary.collect()}
    assert summary["HDV OTHER.xlsx"]["rows_out"] == 0
    assert summary["HDV OTHER.xlsx"]["errors"] == 1
    assert summary[WB]["processed_nics"] == 5  # UCI-1 listed twice counts once
    assert summary[WB]["unprocessed_nics"] == 5
    assert set(summary) == {WB, "HDV OTHER.xlsx"}


def test_dedupe_is_idempotent(run):
    from clinigrid.operators.history import dedupe_events

    once = dedupe_events(run.attached)
    twice = dedupe_events(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_dedupe_keeps_rows_where_their_sheet_is(run):
    from clinigrid.operators.history import dedupe_events

    by_sheet = run.attached.localCheckpoint().repartition(8, "workbook", "sheet_idx")
    plan = dedupe_events(by_sheet)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_log_joins_layouts_without_sorting_the_grid(run):
    layouts = run.layouts.localCheckpoint()
    assert "Sort" not in plan_of(sheets.maintenance_log(run.grid, layouts))


def test_rejects_move_no_row_by_itself(run):
    assert not re.search(r"Exchange hashpartitioning\([^)]*row_idx", plan_of(run.rejects))


def test_order_and_samples(run):
    ranked = order_by_type(run.dated).filter(F.col("workbook") == WB).orderBy("seq").collect()
    assert [r["seq"] for r in ranked] == list(range(1, len(ranked) + 1))
    keys = [(r["type_rank"], r["index_row"], r["row_idx"]) for r in ranked]
    assert keys == sorted(keys)
    sample = unprocessed_sample(run.status).filter(F.col("workbook") == WB).orderBy("rank").collect()
    assert [r["nic_raw"] for r in sample] == sorted({"uci-3 ", "UCI-4", "0", "UCI-8", "UCI-10", "UCI-11"} - {"UCI-11"})
    top = top_errors(run.error_lines).filter(F.col("workbook") == WB).orderBy("rank").collect()
    assert top[0]["reason"] == "Estructura de datos no válida o vacía" and top[0]["n"] == 3


def test_stack_and_headers(run):
    headers = sheets.normalize_headers(run.headers).filter((F.col("workbook") == WB) & (F.col("sheet_idx") == 1))
    assert rows(headers, "position", "label") == [(0, "FECHA"), (1, "MC"), (2, "MP"), (3, "ACTIVIDAD"), (4, "OBS"),
                                                  (5, "DOCUMENTO")]
    stacked = sheets.stack_sheets(run.grid, run.layouts).filter(
        (F.col("workbook") == WB) & (F.col("sheet_idx") == 1) & (F.col("row_idx") == 8))
    assert dict(rows(stacked, "label", "value")) == {"FECHA": "05-06-2019", "MC": "X", "MP": "X", "ACTIVIDAD": "Cambio",
                                                     "OBS": "ok", "DOCUMENTO": "OT-1"}
