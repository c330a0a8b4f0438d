"""Devices whose sheet is missing or unusable: matching by name, and what their sheets still hold."""

import unicodedata

import pytest

from clinigrid.operators.history import WorkbookHistory
from clinigrid.plans import queries, recovery
from clinigrid.sources.tables import read_table


def letters(key):
    return "".join(c for c in key if unicodedata.category(c)[0] in "LN")


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def one_pass(devices, sheets):
    """Matches of one workbook by a single greedy pass over all pairs; ``sheets`` maps keys to places."""
    pairs = sorted((distance(letters(d), letters(s)), d, place) for d in devices for s, place in sheets.items() if letters(d) and letters(s))
    used, out = set(), set()
    for apart, device, place in pairs:
        if apart <= 1 and device not in used and place not in used:
            used |= {device, place}
            out.add((device, place, apart))
    return out


def key(name):
    return name.strip().replace(" ", "").upper()


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_matches_equal_one_greedy_pass(spark, data_dir, folder):
    run = WorkbookHistory(read_table(spark, f"{data_dir}/{folder}", "sheet_rows")).checkpoint()
    listed, missing, sheets = {}, {}, {}
    for r in run.index.collect():
        listed.setdefault(r["workbook"], set()).add(r["nic_key"])
    for r in queries.missing_sheets(spark, f"{data_dir}/{folder}").collect():
        missing.setdefault(r["workbook"], set()).add(key(r["nic_raw"]))
    for r in run.resolved.collect():
        if r["sheet_key"] not in listed.get(r["workbook"], ()) and r["sheet_key"] != "EQUIPOSCRITICOS2019":
            sheets.setdefault(r["workbook"], {})[r["sheet_key"]] = r["sheet_idx"]
    expected = {(w, *m) for w, devices in missing.items() for m in one_pass(devices, sheets.get(w, {}))}
    found = recovery.match_missing_sheets(run).collect()
    assert {(r["workbook"], r["nic_key"], r["sheet_idx"], r["distance"]) for r in found} == expected and len(found) == len(expected)


def test_chains_of_near_names(spark):
    pairs = [("w", d, s, (d * 7 + s * 3) % 2) for d in range(12) for s in range(12) if abs(d - s) <= 2]
    found = recovery.accept_in_order(spark.createDataFrame(pairs, "workbook string, d int, s int, apart int"), ["workbook", "d"],
                                     ["workbook", "s"], ["apart", "d", "s"]).collect()
    used, expected = set(), set()
    for apart, d, s in sorted((a, d, s) for _, d, s, a in pairs):
        if ("d", d) not in used and ("s", s) not in used:
            used |= {("d", d), ("s", s)}
            expected.add((d, s))
    assert {(r["d"], r["s"]) for r in found} == expected and len(found) == len(expected)


def grid(spark, sheets):
    """Cell grids of one workbook; shorter rows are padded."""
    rows = []
    for idx, (name, cells) in enumerate(sheets):
        width = max(map(len, cells.values()), default=0)
        rows += [("HDV A.xlsx", name, idx, k, [*c, *[None] * (width - len(c))]) for k, c in cells.items()]
    return spark.createDataFrame(rows, "workbook string, sheet string, sheet_idx long, row_idx long, cells array<string>")


def test_recovers_odd_headers_and_renamed_sheets(spark):
    # Made-up device sheets with headers that the consolidation does not accept.
    index = {6: ["EQUIPO", "NIC", "SERIE"], 7: ["Monitor", "UCI-1", "s1"], 8: ["Monitor", "UCI-2", "s2"], 9: ["Bomba", "UCI-3", "s3"],
             10: ["Bomba", "UCI-4", "s4"], 11: ["Bomba", "UCI-2", "s9"]}
    good = {7: ["FECHA", "MC", "MP", "ACTIVIDAD"], 8: ["01-02-2020", "X", None, "cambio"]}
    padded = {2: ["FECHA", "sin fechas"], 3: ["NA", "x"], 15: [None, None, "Fecha ", "MC", "ACTIVIDAD", "DOCUMENTO"], 16: [None, None, "13-02-2020", "x", "ajuste", "OT-1"],
              17: [None, None, "pendiente", "X", "ajuste", None], 18: [None, None, "13-02-2020", None, "ajuste", "OT-2"], 19: [None, None, "14-02-2020", None, None, None]}
    earlier = {4: ["fecha"], 5: ["01-01-2019"]}
    renamed = {7: ["MP", "FECHA"], 8: ["X", "2021-01-01 10:00:00"]}
    run = WorkbookHistory(grid(spark, [("EQUIPOSCRITICOS2019", index), ("UCI-1", good), ("uci - 2", earlier), ("UCI-2", padded), ("UCI 3", renamed),
                                       ("UCI4X", good)])).checkpoint()
    matches = recovery.match_missing_sheets(run)
    assert {tuple(r)[1:] for r in matches.collect()} == {("UCI-3", 4, "UCI 3", 0), ("UCI-4", 5, "UCI4X", 1)}
    found = recovery.recover_unusable_sheets(run, matches)
    assert sorted(((r["sheet_idx"], r["row_idx"], str(r["FECHA"]), r["TIPO"], r["REPORTE"], r["DOCUMENTO"], r["NIC"], r["SERIE"]) for r in found.collect())) == [
        (2, 5, "2019-01-01 00:00:00", "SIN_TIPO", "", "", "UCI-2", "S2"),
        (3, 16, "2020-02-13 00:00:00", "MANTENIMIENTO_CORRECTIVO", "ajuste", "OT-1", "UCI-2", "S2"),
        (3, 19, "2020-02-14 00:00:00", "SIN_TIPO", "nan", "nan", "UCI-2", "S2"),
        (4, 8, "2021-01-01 10:00:00", "MANTENIMIENTO_PREVENTIVO", "", "2021-01-01 10:00:00", "UCI-3", "S3")]


def test_recovered_devices_have_no_history(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = queries.recover_unusable_sheets(spark, folder).select("workbook", "NIC").distinct()
    history = queries.equipment_history(spark, folder).select("workbook", "NIC").distinct()
    assert found.count() and not found.join(history, ["workbook", "NIC"]).count()
