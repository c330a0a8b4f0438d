"""How devices fail and are looked after: repairs by place, time to failure, rising failure rates, time at
outside services, open work orders and the schedule of missed visits.

A device has at most one row per calendar day in each of these tables, so a window over one
device stays small; only the as-of join with its places treats devices of any length.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinigrid.functions.dates import with_standard_date
from clinigrid.functions.text import normalize_text, strip
from clinigrid.operators.asof import latest_known
from clinigrid.operators.conform import col_or_null
from clinigrid.operators.ranking import rank_within_groups
from clinigrid.operators.sheets import CORRECTIVE, PREVENTIVE
from clinigrid.plans.datasets import DISPATCH, conform_events
from clinigrid.plans.reports import known_serials

# How the high-index history sheet names a repair, in comparison form.
CORRECTIVE_LABELS = ("MANTENIMIENTO CORRECTIVO", "CORRECTIVO", "MC")

# Evidence that a change of the failure rate must have: the odds of two rates against one.
LEAST_ODDS = 1_000


def repairs(history: DataFrame, high_index: DataFrame) -> DataFrame:
    """``SERIE`` and ``day`` of every repair: the corrective events of a device on one day are one repair.

    ``history`` is the consolidated workbook history, ``high_index`` the conformed high-index history.
    """
    day = F.col("FECHA").cast("date").alias("day")
    both = history.filter(F.col("TIPO") == CORRECTIVE).select("SERIE", day).unionByName(
        high_index.filter(normalize_text("TIPO").isin(*CORRECTIVE_LABELS)).select("SERIE", day))
    return known_serials(both).distinct()


def placed_repairs(repaired: DataFrame, whereabouts: DataFrame) -> DataFrame:
    """Repairs with ``places``, where the device was on that day; null before its first known move."""
    known = whereabouts.select("SERIE", F.col("since").alias("day"), "places")
    return latest_known(repaired, known, "SERIE", "day", "places")


def repairs_by_unit(placed: DataFrame) -> DataFrame:
    """Repairs and distinct devices per place and year; a repair with several places counts for each.

    ``place`` is null where the device's place is unknown.
    """
    somewhere = F.when(F.size("places") > 0, F.col("places")).otherwise(F.array(F.lit(None).cast("string")))
    return placed.select("SERIE", F.year("day").alias("year"), F.explode(somewhere).alias("place")).groupBy("place", "year").agg(
        F.count(F.lit(1)).alias("repairs"), F.count_distinct("SERIE").alias("devices"))


def failure_survival(history: DataFrame, index: DataFrame, until: dt.date) -> DataFrame:
    """Kaplan-Meier estimate, per kind of equipment, of the days from a preventive visit to the next failure.

    A run starts on each day with a visit and ends on the device's next day with a visit or a failure, or
    on ``until``. It is a failure if the device failed on that day, otherwise it is censored: it only
    counts as at risk. One row per length at which a run fails: ``at_risk`` (runs at least that long),
    ``failures`` and ``survival``, the estimated share that outlives this length.
    """
    name = index.groupBy("workbook", F.col("nic_key").alias("NIC")).agg(
        normalize_text(F.min(F.struct("index_row", "EQUIPO"))["EQUIPO"]).alias("equipo"))
    day = F.col("FECHA").cast("date")
    days = history.filter(F.col("TIPO").isin(PREVENTIVE, CORRECTIVE) & (day <= F.lit(until))).groupBy(
        "workbook", "NIC", day.alias("day")).agg(
        F.bool_or(F.col("TIPO") == PREVENTIVE).alias("visit"), F.bool_or(F.col("TIPO") == CORRECTIVE).alias("failed"))
    following = F.lead(F.struct("day", "failed")).over(Window.partitionBy("workbook", "NIC").orderBy("day"))
    runs = days.withColumn("next", following).filter("visit").select(
        "workbook", "NIC", F.datediff(F.coalesce("next.day", F.lit(until)), "day").alias("days"),
        F.coalesce("next.failed", F.lit(False)).alias("fails"))
    lengths = runs.join(name, ["workbook", "NIC"]).groupBy("equipo", "days").agg(
        F.count(F.lit(1)).alias("ended"), F.count_if("fails").alias("failures"))
    # one row per length in days and kind of equipment: small, however many runs there are
    longer = Window.partitionBy("equipo").orderBy(F.desc("days"))
    shorter = Window.partitionBy("equipo").orderBy("days")
    at_risk = lengths.withColumn("at_risk", F.sum("ended").over(longer)).filter("failures > 0")
    return at_risk.withColumn("survival", F.product(1 - F.col("failures") / F.col("at_risk")).over(shorter)).select(
        "equipo", "days", "at_risk", "failures", "survival")


def failure_rate_changes(repaired: DataFrame, history: DataFrame, high_index: DataFrame, until: dt.date,
                         least_odds: float = LEAST_ODDS) -> DataFrame:
    """Devices that began to fail more often, and since when.

    Each repair may split a device's observed days, from its first event of any kind to ``until``, into a
    time before and a time from it on. ``score`` is the logarithm of how much likelier the repairs are with
    a rate for either time than with one for both; the split with the highest score counts, if it reaches
    ``least_odds`` and the later rate is the higher one. Rates are repairs a year.
    """
    day = F.col("FECHA").cast("date").alias("day")
    seen = history.select("SERIE", day).unionByName(high_index.select("SERIE", day)).groupBy("SERIE").agg(
        F.min("day").alias("first"))
    device = Window.partitionBy("SERIE")
    before = F.row_number().over(device.orderBy("day")) - 1
    splits = repaired.filter(F.col("day") <= F.lit(until)).withColumn("b", before).withColumn(
        "a", F.count(F.lit(1)).over(device) - F.col("b")).join(seen, "SERIE").filter(F.col("day") > F.col("first")).select(
        "SERIE", "day", "a", "b", F.datediff("day", "first").alias("p"), (F.datediff(F.lit(until), "day") + 1).alias("q"))

    def fit(n: F.Column, days: F.Column) -> F.Column:
        return F.when(n > 0, n * F.log(n / days)).otherwise(0.0)

    a, b, p, q = (F.col(c) for c in "abpq")
    scored = splits.filter(a * p > b * q).withColumn("score", fit(b, p) + fit(a, q) - fit(a + b, p + q))
    best = scored.groupBy("SERIE").agg(F.max_by(F.struct("*"), F.struct("score", -F.unix_date("day"))).alias("s"))
    return best.filter(F.col("s.score") >= math.log(least_odds)).select(
        "SERIE", F.col("s.day").alias("since"), F.col("s.b").cast("bigint").alias("repairs_before"),
        F.col("s.a").cast("bigint").alias("repairs_after"), (F.col("s.b") / F.col("s.p") * 365).alias("rate_before"),
        (F.col("s.a") / F.col("s.q") * 365).alias("rate_after"), F.col("s.score").alias("score"))


def service_turnaround(dispatches: DataFrame, whereabouts: DataFrame) -> DataFrame:
    """How long outside services keep devices, per company and year of dispatch.

    ``dispatches`` is the raw dispatch sheet. A stay ends when the device next moves; ``median_days`` covers
    the stays that ended, ``still_out`` counts the others.
    """
    events = conform_events(dispatches, replace(DISPATCH, report=lambda df: col_or_null(df, "EMPRESA")))
    stays = known_serials(events).select("SERIE", normalize_text("REPORTE").alias("company"), F.col("FECHA").cast("date").alias("since")).distinct()
    ended = stays.join(whereabouts.select("SERIE", "since", "until"), ["SERIE", "since"])
    return ended.groupBy("company", F.year("since").alias("year")).agg(
        F.count(F.lit(1)).alias("stays"), F.count_if(F.col("until").isNull()).alias("still_out"),
        F.median(F.datediff("until", "since")).alias("median_days"))


def work_order_backlog(orders: DataFrame, until: dt.date) -> DataFrame:
    """Orders opened, closed and still open per unit and month, up to the month of ``until``.

    ``orders`` is the raw work-order sheet. An order counts from the earliest opening to the earliest
    closing of its rows; one that closes before it opens is closed at once. Months without orders are included.
    """
    rows = orders.filter(F.col("OT").isNotNull()).select("OT", "SERVICIO", "FECHA_APERTURA", "FECHA_CIERRE")
    dated = with_standard_date(with_standard_date(rows, F.col("FECHA_APERTURA"), "_opened"), F.col("FECHA_CIERRE"), "_closed")
    named = F.when(strip("SERVICIO") != "", normalize_text("SERVICIO"))
    each = dated.groupBy("OT").agg(F.min("_opened").alias("opened"), F.min("_closed").alias("closed"), F.min(named).alias("unit")).filter(
        "opened is not null").select(F.coalesce("unit", F.lit("NAN")).alias("unit"), F.trunc("opened", "month").alias("opened"),
                                     F.trunc(F.when(F.col("closed").isNotNull(), F.greatest("opened", "closed")), "month").alias("closed"))
    moves = each.select("unit", F.inline(F.array(
        F.struct(F.col("opened").alias("month"), F.lit(1).alias("o"), F.lit(0).alias("c")),
        F.struct(F.col("closed").alias("month"), F.lit(0).alias("o"), F.lit(1).alias("c")))))
    last = F.trunc(F.lit(until), "month")
    counts = moves.filter(F.col("month") <= last).groupBy("unit", "month").agg(F.sum("o").alias("n_opened"), F.sum("c").alias("n_closed"))
    months = counts.groupBy("unit").agg(F.min("month").alias("first")).select(
        "unit", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"))
    return months.join(counts, ["unit", "month"], "left").select(
        "unit", "month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_opened", "n_closed")]).withColumn(
        "backlog", F.sum(F.col("n_opened") - F.col("n_closed")).over(Window.partitionBy("unit").orderBy("month")))


def preventive_schedule(compliance: DataFrame, plan_sheets: list[DataFrame]) -> DataFrame:
    """Months of next year in which the preventive visits that a year missed are made up for.

    ``compliance`` is the year's :func:`clinigrid.plans.devices.preventive_compliance`. The visits of a unit are dealt
    to the months in turn, device by device: every month of a unit gets as many as any other, or one
    more, and no device is visited twice in a month (at most 12 visits are ever missed).
    """
    units = reduce(DataFrame.unionByName, [
        p.select(normalize_text("SERIE").alias("SERIE"), col_or_null(p, "SERVICIO").alias("SERVICIO")) for p in plan_sheets])
    unit = units.filter(strip("SERVICIO") != "").groupBy("SERIE").agg(F.min(normalize_text("SERVICIO")).alias("unit"))
    due = compliance.filter("missing > 0").select("SERIE", F.col("missing").alias("visits")).join(unit, "SERIE", "left").withColumn(
        "unit", F.coalesce("unit", F.lit("NAN")))
    visits = due.withColumn("visit", F.explode(F.sequence(F.lit(1).cast("bigint"), "visits")))
    dealt = rank_within_groups(visits, ["unit"], ["SERIE", "visit"], "turn")
    return dealt.groupBy("SERIE", "unit", "visits").agg(
        F.sort_array(F.collect_list(((F.col("turn") - 1) % 12 + 1).cast("int"))).alias("months"))
