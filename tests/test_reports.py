"""Timeline reports against brute-force answers on made-up timelines."""

import datetime as dt

from clinigrid.plans.reports import approx_distinct_serials, device_last_event

SCHEMA = "source string, FECHA timestamp_ntz, TIPO string, REPORTE string, DOCUMENTO string, SERIE string, id_unico string"


def test_last_event_with_hot_serial_and_ties(spark):
    base = dt.datetime(2020, 1, 1)
    rows = []
    # one serial with most of the events, the latest date shared by several sources
    for i in range(3000):
        rows.append(("ap", base + dt.timedelta(days=i % 400), "PRESTAMO", None, f"AP-{i}", "HOT", None))
    rows += [("ae", base + dt.timedelta(days=399), "ENTREGA", "r", None, "HOT", None),
             ("ae", base + dt.timedelta(days=399), "ENTREGA", "r", "D-1", "HOT", None),
             ("cs", base + dt.timedelta(days=5), None, None, None, "S2", None),
             ("cs", base + dt.timedelta(days=5), "X", None, None, "S2", None),
             ("ot2025", base, "OT", None, None, "NAN", None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(8)
    got = {r["SERIE"]: (r["source"], r["FECHA"], r["TIPO"], r["DOCUMENTO"], r["n_events"])
           for r in device_last_event(df).collect()}

    def key(r):
        nulls_last = lambda v: (v is None, v or "")
        return (-r[1].timestamp(), r[0], nulls_last(r[2]), nulls_last(r[4]), nulls_last(r[3]))

    expected = {}
    for serie in {r[5] for r in rows if r[5] != "NAN"}:
        mine = [r for r in rows if r[5] == serie]
        best = min(mine, key=key)
        expected[serie] = (best[0], best[1], best[2], best[4], len(mine))
    assert got == expected


def test_distinct_estimate_exact_when_small_and_close_when_large(spark):
    base = dt.datetime(2021, 3, 1)
    rows = [("ap", base, "T", None, None, f"S{i % 20000}", None) for i in range(60000)]
    rows += [("ae", base, "T", None, None, f"S{i % 57}", None) for i in range(500)]
    rows += [("ae", dt.datetime(2022, 1, 1), "T", None, None, "NAN", None)]
    got = {(r["source"], r["year"]): (r["n_rows"], r["serials_est"])
           for r in approx_distinct_serials(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[("ae", 2021)] == (500, 57.0)
    n_rows, est = got[("ap", 2021)]
    assert n_rows == 60000 and abs(est - 20000) / 20000 <= 0.05
    assert ("ae", 2022) not in got
