"""Properties and plan checks."""

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinigrid.functions import normalize_text, standardize_keys, with_standard_date
from clinigrid.operators.history import WorkbookHistory
from clinigrid.plans.datasets import DATASET_JOBS
from clinigrid.sources import read_raw_sheet, read_table

TEXT = st.text(alphabet=st.sampled_from(list("aZ -_/.:0\t ñÉ")), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=30))
def test_keys_and_text_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(standardize_keys("v").alias("k"), normalize_text("v").alias("n"))
    again = out.select(standardize_keys("k").alias("k2"), "k", normalize_text("n").alias("n2"), "n")
    for r in again.collect():
        assert r["k2"] == r["k"] and r["n2"] == r["n"]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2200, 12, 31)), min_size=1, max_size=20))
def test_rendered_dates_parse_back(spark, dates):
    layouts = ["%d-%m-%Y", "%Y-%m-%d", "%d/%m/%Y", "%Y/%m/%d", "%Y%m%d", "%d.%m.%Y"]
    rows = [(d.strftime(f), d) for d in dates for f in layouts]
    df = spark.createDataFrame(rows, "raw string, d date")
    got = with_standard_date(df, F.col("raw"), "p").select("d", F.col("p").cast("date").alias("p")).collect()
    assert all(r["d"] == r["p"] for r in got)


def test_results_survive_repartitioning(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    for dataset, (table, job) in DATASET_JOBS.items():
        raw = read_table(spark, base, table)
        a = sorted(map(tuple, job(read_raw_sheet(raw)).collect()), key=repr)
        b = sorted(map(tuple, job(read_raw_sheet(raw.repartition(7))).collect()), key=repr)
        assert a == b, dataset


def test_every_listed_device_has_one_status(spark, data_dir):
    run = WorkbookHistory(read_table(spark, os.path.join(data_dir, "sf0.001"), "sheet_rows"))
    status = run.status
    assert status.count() == run.index.count()
    assert status.groupBy("workbook", "index_row").count().filter(F.col("count") > 1).count() == 0


def test_flat_jobs_have_no_shuffle_and_no_python(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    for dataset, (table, job) in DATASET_JOBS.items():
        plan = job(read_raw_sheet(read_table(spark, base, table)))._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan, dataset
        assert "EvalPython" not in plan and "PythonUDF" not in plan, dataset


def test_workbook_pipeline_has_no_python(spark, data_dir):
    run = WorkbookHistory(read_table(spark, os.path.join(data_dir, "sf0.001"), "sheet_rows"))
    for df in (run.dated, run.status, run.summary):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan
