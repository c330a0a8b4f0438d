"""Column functions checked against literal examples, one value at a time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinigrid.functions import (
    coerce_year,
    event_key,
    is_valid_asset_code,
    map_category,
    normalize_text,
    null_na_tokens,
    plain_header,
    split_serials,
    standardize_keys,
    work_order_report,
)
from clinigrid.functions.dates import with_date_rule, with_standard_date


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


def date_of(spark, raw):
    return with_standard_date(spark.createDataFrame([(raw,)], "v string"), F.col("v"), "out").first()["out"]


D = dt.datetime


@pytest.mark.parametrize("raw", ["2019-06-05", "05/06/2019", "5-6-2019", "2019/06/05", "20190605", "05062019",
                                 "05.06.2019", "05-06-19", " 5/6/2019 ", "05 06 2019"])
def test_dates_day_first(spark, raw):
    assert date_of(spark, raw) == D(2019, 6, 5)


@pytest.mark.parametrize("raw", ["06/25/2019", "06-25-2019"])
def test_dates_month_first_when_day_first_is_impossible(spark, raw):
    assert date_of(spark, raw) == D(2019, 6, 25)


def test_dates_two_digit_year_pivot(spark):
    assert date_of(spark, "15-06-85") == D(1985, 6, 15)
    assert date_of(spark, "15-06-76") == D(2076, 6, 15)
    assert date_of(spark, "15-06-77") == D(1977, 6, 15)


@pytest.mark.parametrize("raw", ["2019-06-05 10:30:00", "05/06/2019 10:30"])
def test_dates_keep_time(spark, raw):
    assert date_of(spark, raw) == D(2019, 6, 5, 10, 30)


@pytest.mark.parametrize("raw", [None, "", "   ", "pendiente", "31/02/2019", "1506-2019", "0512-2025", "s/f",
                                 "01020304", "5/6/19999"])
def test_dates_unparseable(spark, raw):
    assert date_of(spark, raw) is None


def test_undated_rows_can_be_dropped(spark):
    values = ["2019-06-05", "05/06/2019 10:30", "06/25/2019", "15-06-85", "31/02/2019", None, "x", "20190605"]
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    dated = with_standard_date(df, F.col("raw"), "a", dated_only=True)
    assert dated.count() == 5


def test_date_rules(spark):
    df = spark.createDataFrame([("2019-06-05",), ("05/06/2019 10:30",), ("06/25/2019",), ("15-06-85",),
                                ("pendiente",), (None,)], "raw string")
    got = {r["raw"]: (r["rule"], r["with_time"]) for r in with_date_rule(df, F.col("raw")).collect()}
    assert got == {
        "2019-06-05": ("yyyy-M-d", False), "05/06/2019 10:30": ("d/M/yyyy", True), "06/25/2019": ("M/d/yyyy", False),
        "15-06-85": ("fallback_dmy", False), "pendiente": ("unparsed", False), None: ("null_input", False),
    }


@pytest.mark.parametrize("raw,expected", [
    ("A1 / B2", ["A1", "B2"]), ("A1//B2", ["A1", "B2"]), ("A1:B2.", ["A1", "B2"]), ("K:1/2", ["K", "1/2"]),
    ("A//B/C", ["A", "B/C"]), ("1-2-3", ["1-2-3"]), ("A..", ["A."]), ("A A", ["A", "A"]), (None, []), ("/", []),
    ("(21) 4417", ["(21)", "4417"]), ("a,b", ["a,b"]),
])
def test_split_serials(spark, raw, expected):
    assert one(spark, split_serials, raw) == expected


def test_normalize_and_keys(spark):
    assert one(spark, normalize_text, "\t uci-1  ") == "UCI-1"
    assert one(spark, normalize_text, None) == "NAN"
    assert one(spark, standardize_keys, " lab - 01 ") == "LAB-01"
    assert one(spark, standardize_keys, None) == ""
    assert one(spark, standardize_keys, "a b c") == "A BC"


@pytest.mark.parametrize("code,valid", [
    ("LAB-01", True), ("00", True), ("0", False), (",", False), ("", False), ("NAN", False), ("NONE", False),
    ("APA-1", False), ("CAP-7", False), ("ASSET9", False), ("XCODX", False),
])
def test_asset_codes(spark, code, valid):
    assert one(spark, lambda c: is_valid_asset_code(standardize_keys(c)), code) is valid


def test_nan_spelling_is_invalid_once_standardised(spark):
    assert one(spark, lambda c: is_valid_asset_code(standardize_keys(c)), "nan") is False


@pytest.mark.parametrize("raw,label", [("EC", "Equipo crítico"), ("ER", "Equipo relevante"), ("ec", "NO_DEFINIDO"),
                                       ("EC ", "NO_DEFINIDO"), (None, "NO_DEFINIDO")])
def test_map_category(spark, raw, label):
    assert one(spark, map_category, raw) == label


@pytest.mark.parametrize("raw,year", [("2019", 2019), ("2019.0", 2019), (" 2016", 2016), ("16", 16), ("s/i", None),
                                      (None, None), ("2019.5", None), ("1e3", None)])
def test_coerce_year(spark, raw, year):
    assert one(spark, coerce_year, raw) == year


def test_null_na_tokens(spark):
    for token in ["NA", "nan", "", "#N/A", "None", "-1.#QNAN"]:
        assert one(spark, null_na_tokens, token) is None
    for kept in [" NA", "na", "Na", "NAN "]:
        assert one(spark, null_na_tokens, kept) == kept


def test_event_key_and_report(spark):
    df = spark.createDataFrame([(D(2019, 6, 5), "A1", " ap-7 ", "PRESTAMO"), (D(2019, 6, 5), "A1", None, "PRESTAMO"),
                                (D(2019, 6, 5), "A1", "x", None)],
                               "f timestamp_ntz, s string, d string, t string")
    keys = [r[0] for r in df.select(event_key("f", "s", "d", "t")).collect()]
    assert keys == ["2019-06-05_A1_AP-7_PRESTAMO", "2019-06-05_A1_NAN_PRESTAMO", None]
    rep = spark.createDataFrame([("a\n", None)], "p string, w string").select(work_order_report("p", "w")).first()[0]
    assert rep == "Problema: a\n // Trabajo realizado: "


def test_plain_header():
    assert plain_header("N° AP ") == "N_AP"
    assert plain_header("SITUACIÓN (LPF)") == "SITUACION_LPF"
    assert plain_header("AÑO DE ADQUISICIÓN") == "ANIO_DE_ADQUISICION"
    assert plain_header(" N°") == "N"


@pytest.mark.parametrize("raw, year", [
    ("9007199254740993", 9007199254740993), ("2016.00000000000000001", None), ("2016.000", 2016), ("9223372036854775807", 2**63 - 1),
    ("9223372036854775808", None), ("-5.", -5), (".0", 0), (".", None), ("+16", 16), ("1e3", None)])
def test_years_keep_every_digit(spark, raw, year):
    assert one(spark, coerce_year, raw) == year
