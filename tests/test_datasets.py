"""Flat-sheet jobs on small made-up sheets, with every expected row written out."""

import datetime as dt

from clinigrid.plans.datasets import (
    equipment_inventory,
    high_index_history,
    loan_events,
    maintenance_plan,
    risk_register,
    work_order_events,
)
from clinigrid.sources import read_raw_sheet

D = dt.datetime
LOAN_COLS = ["N", "N_AP", "FECHA", "ANIO", "EQUIPO", "SN_EQUIPO_EN_PRESTAMO", "UNIDAD_QUE_ENTREGA"]


def sheet(spark, cols, rows):
    return read_raw_sheet(spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols)))


def test_loan_events_odd_rows(spark):
    # made-up loan records imitating the shapes of a hand-kept loan sheet
    rows = [
        ("1.-", "AP-001-21", "17-01-21", "2021", "Cuna", "NN01 / DP02", "PEDIATRÍA A EEMM"),
        ("2.-", "AP-001-21", "17-01-21", "2021", "Cuna", "NA", "PEDIATRÍA A EEMM"),
        ("1.-", "AP-002-22", "05/06/2022", "2022", "Bomba", " 0123 ", None),
        ("1.-", "AP-003-22", "0512-2025", "2022", "Bomba", "X1", "A A B"),
        ("1.-", "AP-004-23", "2023-02-01 10:30", "2023", "Monitor", "(21) 4417.", "UCI A BODEGA"),
        ("1.-", "AP-005-23", "01.02.2023", "2023", "Monitor", "/", "UCI A BODEGA"),
        ("1.-", "AP-006-23", "20230201", "2023", "Monitor", "10-11-12", None),
        ("1.-", "AP-006-23", "20230201", "2023", "Monitor", "10-11-12", None),
        ("1.-", None, "01-02-2023", "2023", "Monitor", "k:1/2", "X"),
        ("1.-", "AP-007-23", "", "2023", "Monitor", "Z9", "X"),
    ]
    got = sorted((tuple(r) for r in loan_events(sheet(spark, LOAN_COLS, rows)).collect()), key=repr)
    expected = sorted([
        (D(2021, 1, 17), "PRESTAMO", "PEDIATRÍA A EEMM", "AP-001-21", "NN01", "2021-01-17_NN01_AP-001-21_PRESTAMO"),
        (D(2021, 1, 17), "PRESTAMO", "PEDIATRÍA A EEMM", "AP-001-21", "DP02", "2021-01-17_DP02_AP-001-21_PRESTAMO"),
        (D(2022, 6, 5), "PRESTAMO", None, "AP-002-22", "0123", "2022-06-05_0123_AP-002-22_PRESTAMO"),
        (D(2023, 2, 1, 10, 30), "PRESTAMO", "UCI A BODEGA", "AP-004-23", "(21)", "2023-02-01_(21)_AP-004-23_PRESTAMO"),
        (D(2023, 2, 1, 10, 30), "PRESTAMO", "UCI A BODEGA", "AP-004-23", "4417", "2023-02-01_4417_AP-004-23_PRESTAMO"),
        (D(2023, 2, 1), "PRESTAMO", "UCI A BODEGA", "AP-005-23", "NAN", "2023-02-01_NAN_AP-005-23_PRESTAMO"),
        (D(2023, 2, 1), "PRESTAMO", None, "AP-006-23", "10-11-12", "2023-02-01_10-11-12_AP-006-23_PRESTAMO"),
        (D(2023, 2, 1), "PRESTAMO", None, "AP-006-23", "10-11-12", "2023-02-01_10-11-12_AP-006-23_PRESTAMO"),
        (D(2023, 2, 1), "PRESTAMO", "X", None, "K", "2023-02-01_K_NAN_PRESTAMO"),
        (D(2023, 2, 1), "PRESTAMO", "X", None, "1/2", "2023-02-01_1/2_NAN_PRESTAMO"),
    ], key=repr)
    assert got == expected


def test_work_orders_need_a_closing_date(spark):
    cols = ["OT", "FECHA_APERTURA", "FECHA_CIERRE", "IDENTIFICACION_DEL_EQUIPO", "OBS_CLINICA", "OBS_EEMM"]
    rows = [("OT-2025-000001", "01-01-2025", None, "A1", "No enciende", "Se cambia fusible"),
            ("OT-2025-000002", "01-01-2025", "03-01-2025", "a1:b2", None, "Se limpia\ny lubrica")]
    got = [tuple(r) for r in work_order_events(sheet(spark, cols, rows)).orderBy("SERIE").collect()]
    report = "Problema:  // Trabajo realizado: Se limpia\ny lubrica"
    assert got == [
        (D(2025, 1, 3), "ORDEN DE TRABAJO", report, "OT-2025-000002", "A1", "2025-01-03_A1_OT-2025-000002_ORDEN DE TRABAJO"),
        (D(2025, 1, 3), "ORDEN DE TRABAJO", report, "OT-2025-000002", "B2", "2025-01-03_B2_OT-2025-000002_ORDEN DE TRABAJO"),
    ]


def test_high_index_history_passes_type_and_document_through(spark):
    cols = ["NIC", "SERIE", "FECHA", "TIPO", "ACTIVIDAD", "DOCUMENTO", "REPORTE"]
    rows = [("UCI-1", " s1 ", "05-06-2019", None, "Revision", None, "ignorado"),
            ("UCI-1", None, "06-06-2019", "MC", None, "OT-9", None),
            ("UCI-1", "s1", "pendiente", "MC", "x", "d", None)]
    got = sorted((tuple(r) for r in high_index_history(sheet(spark, cols, rows)).collect()), key=repr)
    assert got == [(D(2019, 6, 5), None, "Revision", None, "S1", None),
                   (D(2019, 6, 6), "MC", None, "OT-9", "NAN", "2019-06-06_NAN_OT-9_MC")]


def test_plan_inventory_and_risk_register(spark):
    plan = sheet(spark, ["CATEGORIA", "SERIE", "NIC", "SITUACION_LPF"], [("EC", " ab1 ", None, "vigente"), ("ec", None, "x", None)])
    got = [tuple(r) for r in maintenance_plan(plan).collect()]
    assert got == [("AB1", "NAN", "Equipo crítico", "VIGENTE", "AB1"), ("NAN", "X", "NO_DEFINIDO", "NAN", "NAN")]
    inv = sheet(spark, ["SERIE", "NOMBRE_EQUIPO", "ANIO_DE_ADQUISICION", "FECHA"],
                [("s1", "Monitor", "2016.0", None), ("s2", "Cuna", "2016.5", "03-04-2020")])
    got = [tuple(r) for r in equipment_inventory(inv).orderBy("SERIE").collect()]
    assert got == [("S1", "Monitor", 2016, None, "S1"), ("S2", "Cuna", None, D(2020, 4, 3), "S2")]
    risk = sheet(spark, ["SERIE", "FECHA", "CRITICIDAD", "Estado"], [("s1", "2020-01-02", "Alta", "ok"), ("s2", "nope", "Baja", None)])
    got = [tuple(r) for r in risk_register(risk).collect()]
    assert got == [("Alta", D(2020, 1, 2), "S1", "ok", "S1_2020-01-02")]
