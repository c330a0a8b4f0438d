"""Day-month order of hand-typed dates, decided by the rows around them.

``05/06/2019`` is 5 June or 6 May. Rows of a sheet mostly follow each other in time, so of all ways to
read its ambiguous dates the one with the least travel between neighbouring dates is taken: a shortest path
with two nodes a row. A sheet is cut into blocks; a block is reduced to its shortest paths between
the readings of its first and last row, and these are chained over the sheet. So no sheet has to be read
by one task, and the blocks of a sheet are solved at the same time.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinigrid.functions.dates import with_standard_date
from clinigrid.operators.ranking import rank_within_groups
from clinigrid.operators.sheets import GRID_KEY
from clinigrid.session import checkpointed

BLOCK = 500
YEAR_FIRST = ("yyyy-M-d", "yyyy/M/d", "yyyyMMdd")
_PATH = "struct<first:int,last:int,days:long,swaps:long,choices:string>"


def block_paths(kept: list[int], swapped: list[int | None]) -> list[dict]:
    """Shortest path through a block for each reading of its first and last date.

    ``kept`` and ``swapped`` are days since 1970 in either reading; ``swapped`` is null for a fixed date.
    Least travel counts first, then fewest swaps, then the path that keeps the earliest date; paths
    come in the last of these orders. ``first`` and ``last`` are the days read at either end.
    """
    out = []
    for start in (0, 1):
        day = (kept, swapped)[start][0]
        if day is None:
            continue
        ways = {day: (0, start, str(start))}
        for own in zip(kept[1:], swapped[1:]):
            ways = {day: min((travel + abs(day - before), swaps + choice, path + str(choice))
                             for before, (travel, swaps, path) in ways.items())
                    for choice, day in enumerate(own) if day is not None}
        out += [{"first": day, "last": last, "days": travel, "swaps": swaps, "choices": path}
                for last, (travel, swaps, path) in ways.items()]
    return sorted(out, key=lambda p: p["choices"])


def chain_blocks(blocks: list[list[dict]]) -> list[int]:
    """The path to take through every block of a sheet."""
    onward = [[(0, 0)] * len(blocks[-1])]  # least travel and swaps after each path, from the last block backwards
    for paths, following in zip(blocks[-2::-1], blocks[:0:-1]):
        onward.append([min((abs(n["first"] - p["last"]) + n["days"] + rest[0], n["swaps"] + rest[1])
                           for n, rest in zip(following, onward[-1])) for p in paths])
    chosen, before = [], None
    for paths, rests in zip(blocks, reversed(onward)):
        costs = [((abs(p["first"] - before) if chosen else 0) + p["days"] + rest[0], p["swaps"] + rest[1])
                 for p, rest in zip(paths, rests)]
        chosen.append(costs.index(min(costs)))
        before = paths[chosen[-1]]["last"]
    return chosen


def _paths(rows: Column) -> Column:
    @F.arrow_udf(f"array<{_PATH}>")
    def of(rows: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("days", pa.int64()), ("swaps", pa.int64()),
                                   ("choices", pa.string())]))
        return pa.array([block_paths([r["kept"] for r in own], [r["swapped"] for r in own]) for own in rows.to_pylist()], kind)

    return of(rows)


def _chain(blocks: Column) -> Column:
    @F.arrow_udf("array<int>")
    def of(blocks: pa.Array) -> pa.Array:
        return pa.array([chain_blocks([b["paths"] for b in own]) for own in blocks.to_pylist()], pa.list_(pa.int32()))

    return of(blocks)


def resolve_ambiguous_dates(log: DataFrame, block: int = BLOCK) -> DataFrame:
    """Dated maintenance rows, each day-month date read in the order that fits its neighbours.

    ``log`` is a maintenance log; rows without a readable date are left out. A date is ambiguous unless its
    year comes first, its day is over 12 or day and month are equal. Columns: workbook, sheet_idx, row_idx,
    fecha_raw, FECHA (the time of day stays) and swapped.
    """
    dated = with_standard_date(log.select(*GRID_KEY, "row_idx", "fecha_raw"), F.col("fecha_raw"), "FECHA", dated_only=True, rule="_rule")
    day, month = F.dayofmonth("FECHA"), F.month("FECHA")
    ambiguous = ~F.col("_rule").isin(*YEAR_FIRST) & (day <= 12) & (day != month)
    # the swapped date is only made where both numbers can be a month
    turned = F.when(ambiguous, F.unix_date(F.make_date(F.year("FECHA"), day, month)))
    rows = dated.withColumn("_swapped", turned).drop("_rule")
    rows = rank_within_groups(rows, GRID_KEY, ["row_idx"], "_seq").withColumn("_seq", F.col("_seq") - 1)
    dates = F.struct("_seq", F.unix_date(F.col("FECHA").cast("date")).alias("kept"), F.col("_swapped").alias("swapped"))
    blocks = checkpointed(rows.groupBy(*GRID_KEY, F.floor(F.col("_seq") / block).alias("_block")).agg(
        F.sort_array(F.collect_list(dates)).alias("_rows")).select(*GRID_KEY, "_block", _paths(F.col("_rows")).alias("_paths")))
    slim = F.transform("_paths", lambda p: F.struct(*[p[c].alias(c) for c in ("first", "last", "days", "swaps")]))
    chains = blocks.groupBy(*GRID_KEY).agg(F.sort_array(F.collect_list(F.struct("_block", slim.alias("paths")))).alias("_all")).select(
        *GRID_KEY, F.posexplode(_chain(F.col("_all"))).alias("_block", "_nth"))
    choices = blocks.join(chains.withColumn("_block", F.col("_block").cast("long")), [*GRID_KEY, "_block"]).select(
        *GRID_KEY, "_block", F.posexplode(F.split(F.get("_paths", F.col("_nth"))["choices"], "")).alias("_at", "_choice"))
    swaps = choices.filter("_choice = '1'").select(*GRID_KEY, (F.col("_block") * block + F.col("_at")).alias("_seq"), F.lit(True).alias("_turn"))
    moved = F.col("FECHA") + F.make_dt_interval(F.col("_swapped") - F.unix_date(F.col("FECHA").cast("date")))
    return rows.join(swaps, [*GRID_KEY, "_seq"], "left").select(
        *GRID_KEY, "row_idx", "fecha_raw", F.when(F.col("_turn"), moved).otherwise(F.col("FECHA")).alias("FECHA"),
        F.coalesce("_turn", F.lit(False)).alias("swapped"))


def _ship_by_value() -> None:
    """Send this module's functions to Python workers by value, so executors need no installed package."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
