"""Device-level reports that combine the registers, the plans and the event logs."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinigrid.functions.text import normalize_text, standardize_keys, strip
from clinigrid.operators.conform import col_or_null, explode_serials, q
from clinigrid.operators.sheets import PREVENTIVE
from clinigrid.plans.datasets import DISPATCH, HANDOVER, LOAN, WORK_ORDER, conform_events
from clinigrid.plans.reports import device_last_event, known_serials, loan_units, open_work_orders

# Visits a year that a plan's frequency calls for.
VISITS_PER_YEAR = {"MENSUAL": 12, "TRIMESTRAL": 4, "CUATRIMESTRAL": 3, "SEMESTRAL": 2, "ANUAL": 1}

# How the high-index history sheet names a preventive visit, in comparison form.
PREVENTIVE_LABELS = ("MANTENIMIENTO PREVENTIVO", "PREVENTIVO", "MP")


def _labels(df: DataFrame, label: Column, name: str) -> DataFrame:
    """Distinct labels of each serial in code-point order; nulls are left out."""
    return df.groupBy("SERIE").agg(F.sort_array(F.collect_set(label)).alias(name))


def _latest_survey(inventory: DataFrame) -> DataFrame:
    """One inventory row per serial: the latest survey, then the smallest name and room, nulls last."""
    age = F.lit("2300-01-01 00:00:00").cast("timestamp_ntz") - F.col("FECHA")
    order = F.struct(age.isNull().alias("a0"), age.alias("a"),
                     F.col("EQUIPO").isNull().alias("e0"), F.col("EQUIPO"),
                     F.col("RECINTO").isNull().alias("r0"), F.col("RECINTO"), F.col("FECHA"))
    return (
        known_serials(inventory).groupBy("SERIE").agg(F.min(order).alias("_k"))
        .select("SERIE", "_k.EQUIPO", "_k.RECINTO", F.col("_k.FECHA").alias("surveyed"))
    )


def device_card(inventory: DataFrame, plans: list[DataFrame], risks: DataFrame, orders: DataFrame,
                timeline: DataFrame) -> DataFrame:
    """The equipment viewer's record of each inventoried device, one row per serial.

    ``inventory``, ``plans`` and ``risks`` are conformed datasets, ``orders`` the raw
    work-order sheet and ``timeline`` every event log. A device without plans or risks has
    empty lists; one without events has 0 events and nulls.
    """
    planned = reduce(DataFrame.unionByName, [p.select("SERIE", "CATEGORIA") for p in plans])
    identified = explode_serials(orders.filter(q(WORK_ORDER.serial_col).isNotNull())
                                 .select("OT", q(WORK_ORDER.serial_col)), WORK_ORDER.serial_col).select("OT", "SERIE")
    still_open = identified.distinct().join(open_work_orders(orders).select("OT"), "OT").groupBy("SERIE").agg(
        F.count(F.lit(1)).alias("open_orders"))
    criticality = F.when(F.col("CRITICIDAD").isNotNull(), normalize_text("CRITICIDAD"))
    last = device_last_event(timeline).select(
        "SERIE", "n_events", F.col("FECHA").alias("last_event"), F.col("source").alias("last_source"),
        F.col("TIPO").alias("last_type"))
    card = _latest_survey(inventory)
    for part in (_labels(planned, F.col("CATEGORIA"), "categories"), _labels(risks, criticality, "criticality"),
                 still_open, last):
        card = card.join(part, "SERIE", "left")
    none = F.array().cast("array<string>")
    return card.select(
        "SERIE", "EQUIPO", "RECINTO", "surveyed",
        F.coalesce("categories", none).alias("categories"), F.coalesce("criticality", none).alias("criticality"),
        F.coalesce("open_orders", F.lit(0)).cast("bigint").alias("open_orders"),
        F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
        "last_event", "last_source", "last_type")


def device_whereabouts(loans: DataFrame, handovers: DataFrame, dispatches: DataFrame) -> DataFrame:
    """Where each device has been: one period per serial and day with a move, the last one open.

    Takes the raw sheets. A loan leads to the receiving unit, a handover to the unit served,
    a dispatch to the company; ``places`` is empty when the sheet does not say.
    """

    def moves(raw: DataFrame, spec, column: str, place: Column) -> DataFrame:
        # the event job with the place cell in the report's position
        events = conform_events(raw, replace(spec, report=lambda df: col_or_null(df, column)))
        return known_serials(events).select("SERIE", F.col("FECHA").cast("date").alias("since"), place.alias("place"))

    named = normalize_text("REPORTE")
    known = F.when(strip("REPORTE") != "", named)
    to_unit = loan_units(F.col("REPORTE"))[1]
    every = (
        moves(loans, LOAN, "UNIDAD_QUE_ENTREGA", F.when(to_unit != "", to_unit))
        .unionByName(moves(handovers, HANDOVER, "SERVICIO", known))
        .unionByName(moves(dispatches, DISPATCH, "EMPRESA", known))
    )
    days = every.groupBy("SERIE", "since").agg(F.sort_array(F.collect_set("place")).alias("places"))
    # a device has at most one row per calendar day here, so its window stays small
    until = F.lead("since").over(Window.partitionBy("SERIE").orderBy("since"))
    return days.select("SERIE", "since", until.alias("until"), "places")


def preventive_compliance(plan_sheets: list[DataFrame], history: DataFrame, high_index: DataFrame,
                          year: int) -> DataFrame:
    """Preventive visits called for and carried out in ``year``, per planned device.

    ``plan_sheets`` are the raw plans, ``history`` the consolidated workbook history and
    ``high_index`` the conformed high-index history. Events on one day are one visit.
    ``expected`` and ``missing`` are null when no plan row names a known frequency.
    """
    frequency = normalize_text("FRECUENCIA")
    visits = F.coalesce(*[F.when(frequency == name, F.lit(n)) for name, n in VISITS_PER_YEAR.items()])
    rows = reduce(DataFrame.unionByName, [
        p.select(normalize_text("SERIE").alias("SERIE"), col_or_null(p, "FRECUENCIA").alias("FRECUENCIA"))
        for p in plan_sheets])
    planned = known_serials(rows).groupBy("SERIE").agg(F.max(visits).cast("bigint").alias("expected"))
    day = F.col("FECHA").cast("date").alias("day")
    done = (
        history.filter(F.col("TIPO") == PREVENTIVE).select("SERIE", day)
        .unionByName(high_index.filter(normalize_text("TIPO").isin(*PREVENTIVE_LABELS)).select("SERIE", day))
        .filter(F.year("day") == year).distinct()
        .groupBy("SERIE").agg(F.count(F.lit(1)).alias("done"), F.max("day").alias("last_visit"))
    )
    n_done = F.coalesce("done", F.lit(0)).cast("bigint")
    return planned.join(done, "SERIE", "left").select(
        "SERIE", "expected", n_done.alias("done"), "last_visit",
        F.when(F.col("expected").isNotNull(), F.greatest(F.col("expected") - n_done, F.lit(0))).cast("bigint").alias("missing"))


def _edit_keys(text: Column, shortened: str, whole: str) -> Column:
    """Keys on which two texts meet when one edit turns one into the other.

    Replacing the character at ``i`` leaves equal texts without it (kind ``replace``, with
    the place); adding one makes the longer text, less one character, equal the shorter.
    The keys are hashes, so a long text needs little memory; matches are verified afterwards.
    """
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))

    def without(i: Column) -> Column:
        return F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))

    return F.array_distinct(F.concat(
        F.transform(places, lambda i: F.xxhash64(F.lit("replace"), i, without(i))),
        F.transform(places, lambda i: F.xxhash64(F.lit(shortened), F.lit(0), without(i))),
        F.array(F.xxhash64(F.lit(whole), F.lit(0), text))))


def one_edit_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of distinct texts that differ by one character added, dropped or replaced.

    An equi-join on the texts with one character left out: only near pairs meet, however
    many rows share a beginning. Each text has about two keys per character, many times its own
    size, so neither side is ever gathered for a broadcast.
    """
    a = left.select("a", F.explode(_edit_keys(F.col("a"), "left longer", "right longer")).alias("_key"))
    b = right.select("b", F.explode(_edit_keys(F.col("b"), "right longer", "left longer")).alias("_key"))
    return a.join(b.hint("merge"), "_key").filter(F.levenshtein("a", "b", 1) == 1).select("a", "b").distinct()


def identify_unknown_serials(unknown: DataFrame, inventory: DataFrame, edges: DataFrame) -> DataFrame:
    """Inventoried devices that an event serial missing from the inventory may stand for.

    ``unknown`` has SERIE and n_events, ``edges`` the identity edges between asset codes and
    serials. Reason ``nic``: the serial is an asset code that a register links to the device;
    ``typo``: the serials are one edit apart. All candidates are returned.
    """
    stock = known_serials(inventory).select(F.col("SERIE").alias("candidate")).distinct()
    by_code = (
        unknown.select("SERIE", F.concat(F.lit("N:"), standardize_keys("SERIE")).alias("a")).join(edges, "a")
        .select("SERIE", F.expr("substring(b, 3)").alias("candidate")).distinct()
        .join(stock, "candidate", "left_semi").select("SERIE", "candidate", F.lit("nic").alias("reason"))
    )
    typos = one_edit_apart(unknown.select(F.col("SERIE").alias("a")), stock.select(F.col("candidate").alias("b"))).select(
        F.col("a").alias("SERIE"), F.col("b").alias("candidate"), F.lit("typo").alias("reason"))
    return by_code.unionByName(typos).join(unknown.select("SERIE", "n_events"), "SERIE").select(
        "SERIE", "candidate", "reason", "n_events")
