"""Device reports on a few made-up rows, with the expected rows written out or found by brute force."""

import datetime as dt
import random

import pytest

from clinigrid.operators.forecast import work_order_forecast
from clinigrid.operators.history import WorkbookHistory
from clinigrid.operators.repairs import similar_past_repairs
from clinigrid.plans import datasets, devices, jobs, reports
from clinigrid.sources.csv import read_raw_csv
from clinigrid.sources.grid import TRACKING_WORKBOOK

D, DAY = dt.datetime, dt.date
EVENTS = "FECHA timestamp_ntz, TIPO string, REPORTE string, DOCUMENTO string, SERIE string, id_unico string"
ORDERS = "OT string, FECHA_APERTURA string, FECHA_CIERRE string, IDENTIFICACION_DEL_EQUIPO string, OBS_CLINICA string, OBS_EEMM string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_device_card(spark):
    inventory = spark.createDataFrame([
        ("S1", "Monitor", "UTI", D(2020, 1, 1)), ("S1", "Monitor", "UCI", D(2021, 1, 1)), ("S1", "Bomba", None, D(2021, 1, 1)),
        ("S1", "Bomba", "UCI", D(2021, 1, 1)), ("S1", "Aspirador", "UCI", None), ("S2", None, None, None), ("NAN", "x", "x", None)],
        "SERIE string, EQUIPO string, RECINTO string, FECHA timestamp_ntz")
    plan = spark.createDataFrame([("S1", "Equipo relevante"), ("S1", "Equipo crítico"), ("S1", "Equipo crítico")], "SERIE string, CATEGORIA string")
    risks = spark.createDataFrame([("S1", " alta"), ("S1", "ALTA"), ("S1", None)], "SERIE string, CRITICIDAD string")
    orders = spark.createDataFrame([
        ("1", None, None, "s1 / S2", None, None), ("1", None, None, "S1", None, None), ("2", None, "01-01-2021", "S1", None, None),
        ("2", None, None, "S1", None, None), ("3", None, "pendiente", "S1", None, None), (None, None, None, "S1", None, None)], ORDERS)
    events = spark.createDataFrame([(D(2020, 1, 1), "ENTREGA", None, None, "S1", "k"), (D(2021, 1, 1), None, None, None, "S1", "k")], EVENTS)
    card = devices.device_card(inventory, [plan], risks, orders, reports.device_timeline({"ae": events}))
    assert rows(card) == [
        ("S1", "Bomba", "UCI", D(2021, 1, 1), ["Equipo crítico", "Equipo relevante"], ["ALTA"], 2, 2, D(2021, 1, 1), "ae", None),
        ("S2", None, None, None, [], [], 1, 0, None, None, None)]


def test_whereabouts_follow_each_other(spark):
    loans = spark.createDataFrame([("01-01-2021 10:00", "S1", "uci a uti"), ("01-01-2021", "S1", "UCI A BODEGA"), ("05-01-2021", "S1", "UCI")],
                                  "FECHA string, SN_EQUIPO_EN_PRESTAMO string, UNIDAD_QUE_ENTREGA string")
    handovers = spark.createDataFrame([("03-01-2021", "s1 / S2", " uci "), ("x", "S1", "UCI")], "FECHA string, SERIE string, SERVICIO string")
    dispatches = spark.createDataFrame([("04-01-2021", "S2", "  "), ("04-01-2021", "S2", "  ")], "FECHA string, SERIE string, EMPRESA string")
    assert rows(devices.device_whereabouts(loans, handovers, dispatches)) == [
        ("S1", DAY(2021, 1, 1), DAY(2021, 1, 3), ["BODEGA", "UTI"]), ("S1", DAY(2021, 1, 3), DAY(2021, 1, 5), ["UCI"]),
        ("S1", DAY(2021, 1, 5), None, []), ("S2", DAY(2021, 1, 3), DAY(2021, 1, 4), ["UCI"]), ("S2", DAY(2021, 1, 4), None, [])]


def test_preventive_visits_against_plan(spark):
    plan = spark.createDataFrame([("s1", "Semestral "), ("S1", "ANUAL"), ("S2", "a veces"), ("S3", "ANUAL"), (None, "ANUAL")], "SERIE string, FRECUENCIA string")
    history = spark.createDataFrame([
        ("S1", "MANTENIMIENTO_PREVENTIVO", D(2025, 2, 1, 9)), ("S1", "MANTENIMIENTO_PREVENTIVO", D(2024, 2, 1)),
        ("S1", "MANTENIMIENTO_CORRECTIVO", D(2025, 3, 1))], "SERIE string, TIPO string, FECHA timestamp_ntz")
    high = spark.createDataFrame([("S1", "mp", D(2025, 2, 1)), ("S3", "Preventivo", D(2025, 2, 1)), ("S3", "MP", D(2025, 12, 31))],
                                 "SERIE string, TIPO string, FECHA timestamp_ntz")
    assert rows(devices.preventive_compliance([plan], history, high, 2025)) == [
        ("S1", 2, 1, DAY(2025, 2, 1), 1), ("S2", None, 0, None, None), ("S3", 1, 2, DAY(2025, 12, 31), 0)]


def test_pairs_one_edit_apart_match_brute_force(spark):
    rng = random.Random(5)
    words = sorted({"".join(rng.choice("aÑ0-") for _ in range(rng.randrange(5))) for _ in range(90)} | {"x" * 400, "x" * 401})

    def edits(w):
        signs = "aÑ0-x"
        return ({w[:i] + w[i + 1:] for i in range(len(w))} | {w[:i] + c + w[i:] for i in range(len(w) + 1) for c in signs}
                | {w[:i] + c + w[i + 1:] for i in range(len(w)) for c in signs}) - {w}

    frame = spark.createDataFrame([(w,) for w in words], "a string")
    found = devices.one_edit_apart(frame, frame.withColumnRenamed("a", "b")).collect()
    expected = {(a, b) for a in words for b in edits(a) & set(words)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_near_pairs_are_not_broadcast(spark):
    frame = spark.range(100).selectExpr("concat('KN', id) as a")
    pairs = devices.one_edit_apart(frame, frame.withColumnRenamed("a", "b"))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_unknown_serials(spark):
    unknown = spark.createDataFrame([("UCI - 1", 3), ("S12", 1), ("ZZZZ", 1)], "SERIE string, n_events long")
    stock = spark.createDataFrame([("S1",), ("S1",), ("S13",), ("NAN",)], "SERIE string")
    edges = spark.createDataFrame([("N:UCI-1", "S:S1"), ("N:UCI-1", "S:S99")], "a string, b string")
    assert rows(devices.identify_unknown_serials(unknown, stock, edges)) == [
        ("S12", "S1", "typo", 1), ("S12", "S13", "typo", 1), ("UCI - 1", "S1", "nic", 3)]


def test_similar_repairs_match_brute_force(spark):
    rng = random.Random(3)
    words = ["no", "enciende", "alarma", "ruido", "motor", "pantalla", "batería", "fuga"]

    def text():
        return rng.choice([None, "...", " ".join(rng.choices(words, k=rng.randrange(1, 6)))])

    data = [(f"o{i}", None, None, None, text(), None) for i in range(80)]
    data += [(f"c{rng.randrange(60)}", None, f"0{rng.randrange(1, 4)}-01-2021", None, text(), rng.choice(["a", "b", None])) for _ in range(150)]
    orders = spark.createDataFrame(data + data[:100], ORDERS)
    repairs = {(r[0], r[2], r[4], r[5]) for r in data if None not in (r[2], r[4], r[5])}
    expected = set()
    for ot, problem in {(r[0], r[4]) for r in data if r[2] is None and r[4]}:
        asked, scored = set(problem.split()) - {"..."}, []
        for past, closed, other, done in repairs:
            seen = set(other.split()) - {"..."}
            if asked & seen:
                scored.append((-len(asked & seen) / len(asked | seen), -int(closed[:2]), past, done))
        expected |= {(ot, problem, k, past, -day, done, -sim) for k, (sim, day, past, done) in enumerate(sorted(scored)[:3], 1)}
    found = similar_past_repairs(orders, reports.open_work_orders(orders)).collect()
    assert len(found) == len(expected) > 50
    assert {(r[0], r[1], r[2], r[3], r[4].day, r[5], r[6]) for r in found} == expected


def test_forecast_ignores_later_events(spark):
    rng = random.Random(1)
    past = []
    for i in range(200):
        busy = i % 4 == 0
        for year in range(2020, 2026):
            if year == 2020 or rng.random() < (0.8 if busy else 0.1):
                past.append(("ot2025", f"S{i}", D(year, 3, 1)))
    past += [("ae", "only handed over", D(2020, 1, 1)), ("ot2025", "NAN", D(2020, 1, 1)), ("ot2025", "new", D(2025, 1, 1))]
    schema = "source string, SERIE string, FECHA timestamp_ntz"
    scored = {r["SERIE"]: r for r in work_order_forecast(spark.createDataFrame(past, schema), 2025).collect()}
    assert len(scored) == 200 and all(0 <= r["score"] <= 1 for r in scored.values())
    yes, no = [[r["score"] for r in scored.values() if r["ordered"] is kind] for kind in (True, False)]
    assert sum((a > b) + (a == b) / 2 for a in yes for b in no) / len(yes) / len(no) > 0.7
    before = spark.createDataFrame([r for r in past if r[2].year < 2025], schema)
    again = {r["SERIE"]: r["score"] for r in work_order_forecast(before, 2025).collect()}
    assert again == pytest.approx({k: r["score"] for k, r in scored.items()})
    assert work_order_forecast(spark.createDataFrame([], schema), 2025).count() == 0


def test_rejects_and_history_add_up_to_the_log(spark, data_dir):
    run = WorkbookHistory(spark.read.parquet(f"{data_dir}/sf0.001/sheet_rows.parquet")).checkpoint()
    rejects = run.rejects.toPandas()
    log = run.maintenance_log.filter(f"workbook <> '{TRACKING_WORKBOOK}'").toPandas().groupby("workbook").size()
    kept = run.dated.toPandas().groupby("workbook").size()
    total = rejects.groupby("workbook").size().add(kept, fill_value=0)
    assert total.astype(int).to_dict() == log.to_dict()
    assert not rejects.duplicated(["workbook", "sheet_idx", "row_idx"]).any()


def test_refresh_keeps_cells_and_forgets_missing_sheets(spark, scratch):
    odd = ' a "b", \\ \t0\r\nx\ry\n '  # made up: signs that a CSV file must quote

    def sheet(name, idx, *cells):
        return [(TRACKING_WORKBOOK, name, idx, n, list(c)) for n, c in enumerate(cells, 1)]

    schema = "workbook string, sheet string, sheet_idx long, row_idx long, cells array<string>"
    handed = sheet("AE", 1, ("N° ", " FECHA", "SERIE", "OBSERVACIÓN"), (" 007", "01-02-2021", "0012", odd), (" 007", "01-02-2021", "0012", odd))
    lent = sheet("AP", 2, ("N° AP ", "FECHA", "SN EQUIPO EN PRÉSTAMO", "UNIDAD QUE ENTREGA"), ("AP-1", "01-02-2021", "S1", "UCI A UTI"))
    empty = sheet("CS", 3, ("N°", "FECHA", "SERIE"))
    jobs.refresh_tracking_data(spark, spark.createDataFrame(handed + lent + empty, schema), scratch + "/out")
    assert {r["N° "] + r["OBSERVACIÓN"] for r in read_raw_csv(spark, f"{scratch}/out/raw/ae").collect()} == {" 007" + odd}
    found = jobs.read_refreshed_events(spark, scratch + "/out").select("dataset", *datasets.EVENT_COLUMNS[:5])
    event = ("ae", D(2021, 2, 1), "ENTREGA", odd, " 007", "0012")
    assert rows(found) == [event, event, ("ap", D(2021, 2, 1), "PRESTAMO", "UCI A UTI", "AP-1", "S1")]
    jobs.refresh_tracking_data(spark, spark.createDataFrame(lent, schema), scratch + "/out")
    assert [r["dataset"] for r in jobs.read_refreshed_events(spark, scratch + "/out").collect()] == ["ap"]


def test_refresh_tells_empty_texts_from_nulls(spark, scratch):
    grid = [(TRACKING_WORKBOOK, "HDV IM≥12", 7, n, cells) for n, cells in enumerate((["FECHA", "SERIE", "ACTIVIDAD"], ["01-02-2021", "S1", "x"], ["02-02-2021", "S1", None]), 1)]
    jobs.refresh_tracking_data(spark, spark.createDataFrame(grid, "workbook string, sheet string, sheet_idx long, row_idx long, cells array<string>"), scratch + "/out")
    found = jobs.read_refreshed_events(spark, scratch + "/out").orderBy("FECHA").collect()
    assert [(r["TIPO"], r["DOCUMENTO"], r["REPORTE"]) for r in found] == [("", "", "x"), ("", "", None)]
