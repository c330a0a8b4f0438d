"""As-of places, balanced schedules and drift of exports, compared with plain versions on made-up rows."""

import collections
import datetime as dt
import random

import pytest

from clinigrid.operators.asof import latest_known
from clinigrid.plans import drift, reliability

DAY = dt.date(2020, 1, 1)


@pytest.mark.parametrize("block", [10_000, 7])
def test_latest_known_value_with_one_hot_device(spark, block):
    pick = random.Random(1)
    devices = ["hot"] * 50 + [f"S{k}" for k in range(30)]
    moves = {(pick.choice(devices), DAY + dt.timedelta(days=pick.randrange(900))): [str(k)] for k in range(400)}
    asked = {(pick.choice(devices), DAY + dt.timedelta(days=pick.randrange(900))) for _ in range(900)}
    found = latest_known(spark.createDataFrame(sorted(asked), "SERIE string, day date"),
                         spark.createDataFrame([(*k, v) for k, v in moves.items()], "SERIE string, day date, places array<string>"),
                         "SERIE", "day", "places", block).collect()
    expected = {(s, d): max(((when, place) for (o, when), place in moves.items() if o == s and when <= d), default=(None, None))[1] for s, d in asked}
    assert {(r["SERIE"], r["day"]): r["places"] for r in found} == expected and len(found) == len(expected)


def test_survival_by_hand(spark):
    # Runs of pumps: 10 days until failure, 20 censored by the next visit, 5 until failure, 30 censored by the end.
    rows = [("w", "A", DAY, "P"), ("w", "A", DAY, "P"), ("w", "A", dt.date(2020, 1, 11), "C"), ("w", "B", DAY, "P"), ("w", "B", dt.date(2020, 1, 21), "P"),
            ("w", "B", dt.date(2020, 1, 26), "C"), ("w", "C", dt.date(2020, 1, 2), "P"), ("w", "C", dt.date(2020, 2, 3), "C")]
    kinds = {"P": "MANTENIMIENTO_PREVENTIVO", "C": "MANTENIMIENTO_CORRECTIVO"}
    history = spark.createDataFrame([(w, n, dt.datetime(d.year, d.month, d.day, 9), kinds[t]) for w, n, d, t in rows],
                                    "workbook string, NIC string, FECHA timestamp_ntz, TIPO string")
    index = spark.createDataFrame([("w", 8, "x", "A"), ("w", 7, " bomba", "A"), ("w", 9, "Bomba", "B"), ("w", 10, "BOMBA", "C")],
                                  "workbook string, index_row long, EQUIPO string, nic_key string")
    found = sorted(tuple(r) for r in reliability.failure_survival(history, index, dt.date(2020, 2, 1)).collect())
    assert found == [("BOMBA", 5, 4, 1, 0.75), ("BOMBA", 10, 3, 1, pytest.approx(0.5))]


def test_planted_change_is_found(spark):
    steady = [("S1", DAY + dt.timedelta(days=90 * k)) for k in range(1, 20)]
    worse = [("S2", DAY + dt.timedelta(days=300))] + [("S2", dt.date(2024, 1, 1) + dt.timedelta(days=15 * k)) for k in range(30)]
    history = spark.createDataFrame([(s, dt.datetime(d.year, d.month, d.day), "MANTENIMIENTO_CORRECTIVO") for s, d in steady + worse + [("S1", DAY), ("S2", DAY)]],
                                    "SERIE string, FECHA timestamp_ntz, TIPO string")
    high = history.limit(0)
    found = reliability.failure_rate_changes(reliability.repairs(history, high), history, high, dt.date(2025, 3, 31)).collect()
    assert [(r["SERIE"], r["since"], r["repairs_before"], r["repairs_after"]) for r in found] == [("S2", dt.date(2024, 1, 1), 2, 30)]


def test_schedule_is_even_and_complete(spark):
    pick = random.Random(3)
    due = {f"S{k}": pick.randint(1, 12) for k in range(80)}
    compliance = spark.createDataFrame([*due.items(), ("done", 0), ("unknown", None)], "SERIE string, missing long")
    plan = spark.createDataFrame([(s.lower(), " uci" if k % 3 else "Uti") for k, s in enumerate(due) if k % 7] * 2 + [("S0", " "), ("S1", "abc")],
                                 "SERIE string, SERVICIO string")
    found = reliability.preventive_schedule(compliance, [plan, plan]).collect()
    load = collections.defaultdict(collections.Counter)
    for row in found:
        assert len(set(row["months"])) == row["visits"] == due[row["SERIE"]] and row["months"] == sorted(row["months"])
        load[row["unit"]].update(row["months"])
    assert len(found) == len(due) and {r["SERIE"]: r["unit"] for r in found}["S0"] == "NAN" and {r["SERIE"]: r["unit"] for r in found}["S1"] == "ABC"
    assert all(max(c[m] for m in range(1, 13)) - min(c[m] for m in range(1, 13)) <= 1 for c in load.values())


@pytest.mark.parametrize("buckets", [100_000, 3])
def test_drift_counts_copies_on_either_side(spark, buckets):
    pick = random.Random(6)
    rows = [(pick.choice("ab"), [pick.choice(["x", None, "y "]), pick.choice(["1", "2"])], pick.random() < 0.5) for _ in range(200)]
    rows += [("c", ["same", None], side) for side in (True, False)] * 5
    found = drift.multiset_difference(spark.createDataFrame(rows, "dataset string, record array<string>, in_sheet boolean"), buckets).collect()
    counts = collections.defaultdict(lambda: [0, 0])
    for dataset, record, in_sheet in rows:
        counts[dataset, tuple(record)][not in_sheet] += 1
    assert {(r["dataset"], tuple(r["record"])): [r["in_sheet"], r["in_export"]] for r in found} == {k: v for k, v in counts.items() if v[0] != v[1]}


def test_drift_matches_columns_by_header(spark):
    sheet = [("EEMM seguimiento.gsheet", "AP", 3, 1, ["N° AP ", "FECHA", "fecha", "extra"]), ("EEMM seguimiento.gsheet", "AP", 3, 2, ["AP-1", "NA", "z", "e"]),
             ("EEMM seguimiento.gsheet", "AP", 3, 3, ["AP-2", "", "z", "e"])]
    rows = spark.createDataFrame(sheet, "workbook string, sheet string, sheet_idx long, row_idx long, cells array<string>")
    loans = spark.createDataFrame([("NA", "AP-1", None), (None, "AP-2", "x")], "FECHA string, N_AP string, NIC string")
    found = {(r["dataset"], tuple(r["record"]), r["in_sheet"], r["in_export"]) for r in drift.export_drift(rows, {"ap": loans, "ae": loans.limit(0)}).collect()}
    assert found == {("ap", (None, "AP-2", None), 1, 0), ("ap", (None, "AP-2", "x"), 0, 1)}
