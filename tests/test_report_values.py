"""Reports and event jobs on a few made-up rows, with the expected rows written out."""

import datetime as dt

from clinigrid.operators import assets, history
from clinigrid.plans import datasets, reports

D = dt.datetime
EVENTS = "FECHA timestamp_ntz, TIPO string, REPORTE string, DOCUMENTO string, SERIE string, id_unico string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_event_jobs(spark):
    hand = spark.createDataFrame([
        ("AE-001-21", "15-06-2021", "s1 / S2", "Monitor", "UCI", "con cable"), ("AE-002-21", "x", "S3", "Bomba", "UCI", None)],
        "N string, FECHA string, SERIE string, EQUIPO string, SERVICIO string, OBSERVACION string")
    got = [(r["FECHA"], r["SERIE"], r["DOCUMENTO"]) for r in datasets.handover_events(hand).collect()]
    assert sorted(got) == [(D(2021, 6, 15), "S1", "AE-001-21"), (D(2021, 6, 15), "S2", "AE-001-21")]
    sent = spark.createDataFrame([("CS-001-21", "2021-06-15", "S9", "Monitor", "M", "UCI", "Acme", "falla")],
                                 "N string, FECHA string, SERIE string, EQUIPO string, MARCA string, SERVICIO string, "
                                 "EMPRESA string, OBSERVACION string")
    event = datasets.service_dispatch_events(sent).first()
    assert (event["FECHA"], event["SERIE"], event["DOCUMENTO"]) == (D(2021, 6, 15), "S9", "CS-001-21")
    plan = datasets.high_index_plan(spark.createDataFrame([(" s1 ", "uci-1", "FUNCIONANDO")], "SERIE string, NIC string, ESTADO string"))
    assert plan.first().asDict() == {"SERIE": "S1", "NIC": "UCI-1", "CATEGORIA": datasets.HIGH_INDEX_CATEGORY,
                                     "ESTADO": "FUNCIONANDO", "id_unico": "S1"}


def test_loan_reports(spark):
    loans = spark.createDataFrame([
        (D(2020, 1, 1), "PRESTAMO", "UCI A UTI", "AP-1", "S1", "k"), (D(2020, 5, 1), "PRESTAMO", "uci a uti", "AP-1", "S1", "k"),
        (D(2021, 1, 1), "PRESTAMO", "UCI A UTI", "AP-2", "NAN", "n"), (D(2021, 1, 1), "PRESTAMO", "BODEGA", None, "S2", None)], EVENTS)
    assert rows(reports.loan_events_by_year(loans)) == [(2020, 2, 1), (2021, 2, 1)]
    assert rows(reports.unit_loan_flows(loans)) == [("BODEGA", None, 1, 1), ("UCI", "UTI", 3, 1)]
    assert [(r["SERIE"], r["n"]) for r in reports.top_lent_devices(loans).select("SERIE", "n").collect()] == [("S1", 2), ("S2", 1)]
    assert rows(reports.key_collisions({"ap": loans.unionByName(loans.limit(1))})) == [("ap", "k", 3, 2)]


def test_device_reports(spark):
    events = spark.createDataFrame([
        (D(2020, 1, 1), "T", "r", "A", "S1", "k"), (D(2020, 3, 1), "T", "r", "A", "S1", "k"), (D(2020, 3, 1), "T", "r", None, "NAN", "k")], EVENTS)
    stock = spark.createDataFrame([("S2", "Monitor"), ("S2", "Bomba"), ("S3", None), ("NAN", "x")], "SERIE string, EQUIPO string")
    assert rows(reports.device_activity_summary(reports.device_timeline({"ae": events}))) == [("NAN", "ae", 2020, 1, 0), ("S1", "ae", 2020, 2, 1)]
    assert rows(reports.events_without_inventory(events, stock)) == [("S1", 2, D(2020, 1, 1), D(2020, 3, 1))]
    assert rows(reports.plan_coverage(stock, [stock.filter("SERIE = 'S3'")])) == [("S2", "Bomba")]


def test_open_orders_and_rejects(spark):
    orders = spark.createDataFrame([
        ("OT-1", "02-01-2021", None, "S1"), ("OT-1", "01-01-2021", "pendiente", "S1"), ("OT-2", "01-01-2021", None, "S2"),
        ("OT-2", "01-01-2021", "05-01-2021", "S2"), (None, "01-01-2021", None, None)],
        "OT string, FECHA_APERTURA string, FECHA_CIERRE string, IDENTIFICACION_DEL_EQUIPO string")
    assert rows(reports.open_work_orders(orders)) == [("OT-1", D(2021, 1, 1), 2)]
    assert rows(reports.conform_rejects({"ot2025": orders})) == [
        ("ot2025", "bad_date", "S1", "pendiente"), ("ot2025", "bad_date", "S1", None), ("ot2025", "bad_date", "S2", None),
        ("ot2025", "null_serial", None, None)]


def test_visits_on_one_day_count_once(spark):
    kind = "MANTENIMIENTO_PREVENTIVO"
    dated = spark.createDataFrame([
        ("UCI-1", D(2020, 1, 1, 9), kind), ("UCI-1", D(2020, 1, 1, 12), kind), ("UCI-1", D(2020, 3, 1), kind),
        ("UCI-1", D(2020, 2, 1), "MANTENIMIENTO_CORRECTIVO"), ("UCI-2", D(2020, 1, 1), kind)], "NIC string, FECHA timestamp_ntz, TIPO string")
    assert rows(history.maintenance_intervals(dated)) == [
        ("UCI-1", D(2020, 1, 1, 9), None, None), ("UCI-1", D(2020, 3, 1), D(2020, 1, 1, 9), 60), ("UCI-2", D(2020, 1, 1), None, None)]


def test_outcomes_and_error_frequencies(spark):
    index = spark.createDataFrame([("b", 7, "UCI-1", "UCI-1", "S1"), ("b", 8, " uci-2", "UCI-2", "S2"), ("b", 9, "UCI-3", "UCI-3", "S3"),
                                   ("b", 10, "0", "0", None)], "workbook string, index_row long, NIC string, nic_key string, SERIE string")
    resolved = spark.createDataFrame([("b", "UCI-1", 1), ("b", "UCI-2", 2)], "workbook string, sheet_key string, sheet_idx long")
    headers = spark.createDataFrame([("b", 1)], "workbook string, sheet_idx long")
    assert [r[1:3] for r in rows(assets.missing_sheets(index, resolved))] == [(9, "UCI-3")]
    assert [r[1:3] for r in rows(assets.unusable_sheets(index, resolved, headers))] == [(8, " uci-2")]
    status = assets.asset_status(index, resolved, headers)
    assert {r["index_row"]: r["status"] for r in status.collect()} == {
        7: "processed", 8: "unusable_sheet", 9: "missing_sheet", 10: "invalid_nic"}
    assert rows(history.error_frequencies(assets.error_lines(status))) == sorted([
        ("b", assets.MISSING_SHEET_REASON, 1), ("b", assets.UNUSABLE_SHEET_REASON, 1)], key=str)


def test_identity_edges_need_valid_codes_and_serials(spark):
    index = spark.createDataFrame([("uci-1", "UCI-1", "s1"), ("0", "0", "S2"), ("UCI-3", "UCI-3", None)],
                                  "NIC string, nic_key string, SERIE string")
    register = spark.createDataFrame([("UCI 9", "S1"), (None, "S4")], "NIC string, SERIE string")
    found = rows(reports.identity_edges(index, [register]))
    assert ("N:UCI-1", "S:S1") in found and all(a.startswith("N:UCI") and b == "S:S1" for a, b in found)
