"""Reports over the conformed outputs: the device timeline and what is derived from it,
coverage checks, key collisions, rejected rows and date-layout profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinigrid.functions.dates import with_date_rule, with_standard_date
from clinigrid.functions.text import normalize_text, strip
from clinigrid.operators.conform import has, keep_rows, q
from clinigrid.plans.datasets import EVENT_COLUMNS, EVENT_SPECS

TIMELINE_COLUMNS = ["source", *EVENT_COLUMNS]


def device_timeline(logs: dict[str, DataFrame]) -> DataFrame:
    """Multiset union of event logs, tagged with their source dataset name."""
    parts = [df.select(F.lit(src).alias("source"), *EVENT_COLUMNS) for src, df in logs.items()]
    return reduce(DataFrame.unionByName, parts)


def known_serials(df: DataFrame) -> DataFrame:
    """Rows that name a device."""
    return df.filter(F.col("SERIE") != "NAN")


def device_last_event(timeline: DataFrame) -> DataFrame:
    """Each serial's latest event; ties by smallest source, TIPO, DOCUMENTO, REPORTE (nulls last).

    One aggregate with a minimum over a sort key, so a serial with very many events is
    combined map-side instead of sorted in one task.
    """
    age = F.lit("2300-01-01 00:00:00").cast("timestamp_ntz") - F.col("FECHA")
    key = F.struct(
        age.alias("age"), F.col("source"),
        F.col("TIPO").isNull().alias("t0"), F.col("TIPO"),
        F.col("DOCUMENTO").isNull().alias("d0"), F.col("DOCUMENTO"),
        F.col("REPORTE").isNull().alias("r0"), F.col("REPORTE"),
        F.col("FECHA"),
    )
    return (
        known_serials(timeline).groupBy("SERIE")
        .agg(F.min(key).alias("_k"), F.count(F.lit(1)).alias("n_events"))
        .select("SERIE", "_k.source", "_k.FECHA", "_k.TIPO", "_k.DOCUMENTO", "n_events")
    )


def device_activity_summary(timeline: DataFrame) -> DataFrame:
    """Events and distinct documents per (SERIE, source, year); NAN serials form their own group."""
    return timeline.groupBy("SERIE", "source", F.year("FECHA").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("DOCUMENTO").alias("n_docs"))


def events_without_inventory(events: DataFrame, inventory: DataFrame) -> DataFrame:
    """Event serials (other than NAN) absent from the inventory, with counts and date range."""
    per_serial = known_serials(events).groupBy("SERIE").agg(
        F.count(F.lit(1)).alias("n_events"), F.min("FECHA").alias("first_seen"), F.max("FECHA").alias("last_seen"))
    known = inventory.select("SERIE").distinct()
    return per_serial.join(known, "SERIE", "left_anti")


def plan_coverage(inventory: DataFrame, plans: list[DataFrame]) -> DataFrame:
    """Inventoried serials (other than NAN) that no maintenance plan lists."""
    devices = known_serials(inventory).groupBy("SERIE").agg(F.min("EQUIPO").alias("equipo"))
    planned = reduce(DataFrame.unionByName, [p.select("SERIE") for p in plans]).distinct()
    return devices.join(planned, "SERIE", "left_anti")


def key_collisions(outputs: dict[str, DataFrame]) -> DataFrame:
    """Non-null record keys occurring at least twice per dataset, with distinct full rows."""
    parts = []
    for dataset, df in outputs.items():
        rows = df.filter(F.col("id_unico").isNotNull()).groupBy(*[q(c) for c in df.columns]).agg(
            F.count(F.lit(1)).alias("_n"))
        parts.append(
            rows.groupBy("id_unico")
            .agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("n") >= 2)
            .select(F.lit(dataset).alias("dataset"), "id_unico", "n", "distinct_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def loan_events_by_year(loans: DataFrame) -> DataFrame:
    """Loan events and distinct documents per calendar year."""
    return loans.groupBy(F.year("FECHA").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("DOCUMENTO").alias("n_documents"))


def loan_units(report: Column) -> tuple[Column, Column]:
    """Lending and receiving unit of a loan's ``FROM A TO`` text; the latter is null without `` A ``."""
    text = normalize_text(report)
    at = F.locate(" A ", text)
    return (F.when(at > 0, strip(F.substring(text, F.lit(1), at - 1))).otherwise(text),
            F.when(at > 0, strip(F.substring(text, at + 3, F.length(text)))))


def unit_loan_flows(loans: DataFrame) -> DataFrame:
    """Loans per (lending unit, receiving unit)."""
    from_unit, to_unit = loan_units(F.col("REPORTE"))
    return (
        loans.select(from_unit.alias("from_unit"), to_unit.alias("to_unit"), "SERIE")
        .groupBy("from_unit", "to_unit")
        .agg(F.count(F.lit(1)).alias("n"),
             F.count_distinct(F.when(F.col("SERIE") != "NAN", F.col("SERIE"))).alias("serials"))
    )


def top_lent_devices(loans: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most lent serials (ties by serial, binary order) with distinct documents."""
    counts = known_serials(loans).groupBy("SERIE").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("DOCUMENTO").alias("n_documents"))
    top = counts.orderBy(F.desc("n"), F.col("SERIE").cast("binary")).limit(k)
    w = Window.orderBy(F.desc("n"), F.col("SERIE").cast("binary"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "SERIE", "n", "n_documents")


def open_work_orders(raw: DataFrame) -> DataFrame:
    """Orders whose every row lacks a parseable closing date, with their earliest opening date."""
    dated = with_standard_date(raw.filter(q("OT").isNotNull()), q("FECHA_CIERRE"), "_closed")
    dated = with_standard_date(dated, q("FECHA_APERTURA"), "_opened")
    return (
        dated.groupBy("OT")
        .agg(F.bool_and(F.col("_closed").isNull()).alias("_open"),
             F.min("_opened").alias("opened"), F.count(F.lit(1)).alias("n_rows"))
        .filter("_open")
        .select("OT", "opened", "n_rows")
    )


# Raw serial and date columns of the event datasets, for rejected-row reports.
REJECT_COLUMNS = {
    **{name: (spec.serial_col, spec.date_col) for name, spec in EVENT_SPECS.items()},
    "hdv_im": ("SERIE", "FECHA"),
}


def conform_rejects(raw_sheets: dict[str, DataFrame]) -> DataFrame:
    """Raw rows that the event jobs drop, with the reason (``null_serial`` or ``bad_date``).

    ``raw_sheets`` maps an event dataset to its raw table (text, plain column names,
    not-available tokens nulled, as the jobs read it). ``raw_serial`` and ``raw_date``
    are those cells, unparsed and unnormalised.
    """
    parts = []
    for dataset, raw in raw_sheets.items():
        serial_col, date_col = REJECT_COLUMNS[dataset]
        base = raw.select(_text_or_null(raw, serial_col).alias("raw_serial"),
                          _text_or_null(raw, date_col).alias("raw_date"))
        dated = with_standard_date(base, F.col("raw_date"), "_fecha")
        reason = F.when(F.col("_fecha").isNull(), F.lit("bad_date"))
        if dataset != "hdv_im":
            reason = F.when(F.col("raw_serial").isNull(), F.lit("null_serial")).otherwise(reason)
        rows = dated.select(F.lit(dataset).alias("dataset"), reason.alias("reason"), "raw_serial", "raw_date")
        parts.append(keep_rows(rows, F.col("reason").isNotNull()))
    return reduce(DataFrame.unionByName, parts)


def _text_or_null(df: DataFrame, name: str):
    return q(name) if has(df, name) else F.lit(None).cast("string")


# Date columns profiled per dataset.
DATE_COLUMNS = {
    "ae": ["FECHA"], "ap": ["FECHA"], "cs": ["FECHA"], "catastro": ["FECHA"], "hdv_im": ["FECHA"],
    "ot2025": ["FECHA_APERTURA", "FECHA_CIERRE"], "amfe": ["FECHA"],
}


def date_format_profile(raw_sheets: dict[str, DataFrame]) -> DataFrame:
    """Rows per (dataset, column, deciding date rule, time detached)."""
    parts = []
    for dataset, df in raw_sheets.items():
        for column in DATE_COLUMNS.get(dataset, []):
            if not has(df, column):
                continue
            ruled = with_date_rule(df.select(q(column).alias("_raw")), F.col("_raw"))
            parts.append(
                ruled.groupBy("rule", "with_time").agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(dataset).alias("dataset"), F.lit(column).alias("column"), "rule", "with_time", "n")
            )
    return reduce(DataFrame.unionByName, parts)


def approx_distinct_serials(timeline: DataFrame, log_entries: int = 14) -> DataFrame:
    """Estimated distinct serials per (source, year) for monitoring.

    A theta sketch of ``2 ** log_entries`` entries counts exactly as long as it holds all
    values and errs by about one percent beyond that, in one pass with fixed memory per group.
    """
    known = known_serials(timeline).select("source", F.year("FECHA").cast("int").alias("year"), "SERIE")
    return known.groupBy("source", "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.theta_sketch_estimate(F.theta_sketch_agg("SERIE", log_entries)).cast("double").alias("serials_est"))


def identity_edges(index: DataFrame, registers: list[DataFrame]) -> DataFrame:
    """Edges ``N:<nic key>`` - ``S:<serial>`` that the device index and registers assert.

    ``index`` is an asset index (``NIC``, ``SERIE`` raw cells, ``nic_key``); each register
    has raw ``NIC`` and ``SERIE`` columns with not-available tokens nulled. An edge needs
    a non-null NIC whose key is a valid asset code and a serial other than ``NAN``.
    """
    from clinigrid.functions.text import is_valid_asset_code, standardize_keys

    parts = [index.select("NIC", "nic_key", normalize_text("SERIE").alias("serie"))]
    for reg in registers:
        parts.append(reg.select("NIC", standardize_keys("NIC").alias("nic_key"), normalize_text("SERIE").alias("serie")))
    pairs = reduce(DataFrame.unionByName, parts).filter(
        F.col("NIC").isNotNull() & is_valid_asset_code("nic_key") & (F.col("serie") != "NAN"))
    return pairs.select(F.concat(F.lit("N:"), "nic_key").alias("a"), F.concat(F.lit("S:"), "serie").alias("b")).distinct()


def device_identity_components(index: DataFrame, registers: list[DataFrame]) -> DataFrame:
    """Group asset codes and serials linked by any register into one device identity."""
    from clinigrid.operators.components import connected_components

    return connected_components(identity_edges(index, registers))
