"""Write jobs: conform runs, raw exports and consolidation outputs, round trips included."""

import os

from pyspark.sql import functions as F

from clinigrid.operators.history import WorkbookHistory
from clinigrid.plans import jobs
from clinigrid.plans.datasets import loan_events
from clinigrid.sources import read_raw_csv, read_raw_sheet, read_table, write_csv


def test_conform_all_skips_missing_and_empty_and_overwrites(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    raws = {"ap": read_table(spark, base, "loan_sheet"), "ae": read_table(spark, base, "handover_sheet").limit(0),
            "cs": None}
    counts = {r["dataset"]: (r["rows_read"], r["rows_written"])
              for r in jobs.conform_all_datasets(spark, raws, scratch).collect()}
    assert len(counts) == 9
    assert counts["ae"] == (0, 0) and counts["cs"] == (0, 0)
    expected = loan_events(read_raw_sheet(raws["ap"])).count()
    assert counts["ap"] == (raws["ap"].count(), expected)
    assert not os.path.exists(os.path.join(scratch, "ae"))
    again = {r["dataset"]: r["rows_written"] for r in jobs.conform_all_datasets(spark, raws, scratch).collect()}
    assert again["ap"] == expected
    assert spark.read.parquet(os.path.join(scratch, "ap")).count() == expected


def test_failure_in_one_dataset_does_not_stop_others(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    broken = spark.createDataFrame([("x",)], "OTHER string")
    raws = {"ap": read_table(spark, base, "loan_sheet"), "ae": broken}
    counts = {r["dataset"]: (r["rows_read"], r["rows_written"])
              for r in jobs.conform_all_datasets(spark, raws, scratch).collect()}
    assert counts["ae"] == (1, 0)
    assert counts["ap"][1] > 0


def test_csv_round_trip_keeps_text(spark, scratch):
    # made-up cells with quotes, commas, newlines, accents and padded headers
    rows = [("a, \"b\"", "línea 1\nlínea 2", " padded "), ("", None, "NA")]
    df = spark.createDataFrame(rows, "`N° AP ` string, `OBSERVACIÓN` string, ` N°` string")
    write_csv(df, os.path.join(scratch, "t"))
    back = read_raw_csv(spark, os.path.join(scratch, "t"))
    assert back.columns == ["N° AP ", "OBSERVACIÓN", " N°"]
    # an empty cell reads back as null, like every other not-available token
    expected = [tuple(None if v == "" else v for v in r) for r in df.collect()]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(expected, key=str)


def test_extract_then_conform_round_trip(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    rows = read_table(spark, base, "sheet_rows")
    counts = {r["dataset"]: (r["rows_in"], r["rows_out"]) for r in jobs.extract_worksheets(spark, rows, scratch).collect()}
    assert all(i == o for i, o in counts.values())
    loans = read_raw_csv(spark, os.path.join(scratch, "ap"))
    assert loans.count() == counts["ap"][1]
    assert "N° AP " in loans.columns or "N° AP" in loans.columns
    assert loan_events(read_raw_sheet(loans)).count() > 0


def test_consolidation_outputs(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    run = WorkbookHistory(read_table(spark, base, "sheet_rows"))
    paths = jobs.consolidate_workbooks(run, scratch)
    history = jobs.read_history(spark, paths["history"])
    assert history.count() == run.dated.count()
    assert spark.read.parquet(paths["index_status"]).count() == run.requirements.count() > 0
    status = spark.read.parquet(paths["asset_status"])
    assert status.count() == run.index.count()
    lines = spark.read.text(paths["error_report"])
    assert lines.count() == run.error_lines.count()
    assert lines.filter(~F.col("value").startswith("NIC ")).count() == 0


def test_csv_dates_without_time_when_all_at_midnight(spark, scratch):
    import datetime as dt

    df = spark.createDataFrame([(dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 2, 10, 30)),
                                (None, dt.datetime(2021, 5, 6))], "a timestamp_ntz, b timestamp_ntz")
    write_csv(df, os.path.join(scratch, "d"))
    back = sorted(map(tuple, read_raw_csv(spark, os.path.join(scratch, "d")).collect()), key=str)
    assert back == sorted([("2020-01-02", "2020-01-02 10:30:00"), (None, "2021-05-06 00:00:00")], key=str)


def test_missing_csv_is_none(spark, scratch):
    from clinigrid.sources import read_raw_csv_if_exists

    assert read_raw_csv_if_exists(spark, os.path.join(scratch, "absent.csv")) is None


def test_writes_refuse_to_replace_foreign_folders(spark, scratch):
    import pytest

    from clinigrid.sources.sinks import NotADatasetError, write_table

    target = os.path.join(scratch, "notes")
    os.makedirs(target)
    # a made-up personal file that must survive a mistaken output path
    with open(os.path.join(target, "mine.txt"), "w") as fh:
        fh.write("keep me")
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(NotADatasetError):
        write_table(df, target)
    assert open(os.path.join(target, "mine.txt")).read() == "keep me"
    out = os.path.join(scratch, "table")
    write_table(df, out)
    write_table(df, out)
    assert spark.read.parquet(out).count() == 1


FLAT = {"loan_sheet": ("N string, N_AP string, FECHA string, UNIDAD_QUE_ENTREGA string, SN_EQUIPO_EN_PRESTAMO string",
                       [("1.-", "AP-001-21", "15-06-2021", "UCI A UTI", "S1 / S2"), ("2.-", "AP-001-21", "pendiente", "UCI A UTI", "S3")]),
        "handover_sheet": ("N string, FECHA string, SERIE string, EQUIPO string, SERVICIO string, OBSERVACION string",
                           [("AE-001-21", "2021-06-15", "S1", "Monitor", "UCI", "ok"), ("AE-002-21", "2021-06-15", None, "Bomba", "UCI", None)])}


def test_an_unreadable_table_fails_alone(spark, scratch):
    from clinigrid.plans import queries

    base = os.path.join(scratch, "tables")
    for name, (schema, rows) in FLAT.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(base, f"{name}.parquet"))
    with open(os.path.join(base, "dispatch_sheet.parquet"), "wb") as fh:  # deliberately corrupt
        fh.write(b"this is not a table")
    counts = {r["dataset"]: (r["rows_read"], r["rows_written"]) for r in queries.conform_all_datasets(spark, base).collect()}
    assert len(counts) == 9 and counts["cs"] == (0, 0) and counts["ap"] == (2, 2) and counts["ae"] == (2, 1)
    both = {(r["stage"], r["dataset"]): (r["rows_in"], r["rows_out"]) for r in queries.dataset_counts(spark, base).collect()}
    assert len(both) == 18 and both["extract", "ap"] == (0, 0) and both["conform", "ap"] == (2, 2)


def test_a_sheet_without_first_row_is_exported(spark, scratch):
    from clinigrid.sources.grid import TRACKING_WORKBOOK

    rows = spark.createDataFrame([(TRACKING_WORKBOOK, "AP", 0, 2, ["a", None]), (TRACKING_WORKBOOK, "AP", 0, 4, ["b", "c"])],
                                 "workbook string, sheet string, sheet_idx long, row_idx long, cells array<string>")
    counts = {r["dataset"]: (r["rows_in"], r["rows_out"]) for r in jobs.extract_worksheets(spark, rows, scratch).collect()}
    assert counts["ap"] == (2, 2) and counts["ae"] == (0, 0)
    assert sorted(map(tuple, read_raw_csv(spark, os.path.join(scratch, "ap")).collect())) == [("a", None), ("b", "c")]


def test_command_line_extracts_then_conforms(spark, data_dir, scratch):
    from clinigrid.__main__ import main

    exports, out = os.path.join(scratch, "exports"), os.path.join(scratch, "out")
    assert main(["extract", "--tables", os.path.join(data_dir, "sf0.001"), "--out", exports]) == 0
    assert main(["conform", "--exports", exports, "--out", out, "--format", "csv"]) == 0
    loans = read_raw_csv(spark, os.path.join(out, "ap"))
    assert loans.count() == loan_events(read_raw_sheet(read_raw_csv(spark, os.path.join(exports, "ap")))).count() > 0
    assert {r[0] for r in read_raw_csv(spark, os.path.join(out, "rejects")).select("reason").distinct().collect()} == {
        "null_serial", "bad_date"}
