"""As-of join: the latest value known at each moment, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinigrid.operators.ranking import rank_within_groups

BLOCK = 10_000  # rows of a group that are looked at together


def latest_known(moments: DataFrame, values: DataFrame, by: str, time: str, value: str, block: int = BLOCK) -> DataFrame:
    """``moments`` with ``value`` of the latest row of ``values`` of the same ``by`` at or before ``time``.

    ``moments`` holds ``by`` and ``time``, ``values`` also ``value`` (not null); both hold each pair of
    ``by`` and ``time`` once. ``value`` is null before the first one. Groups are cut into blocks in
    order of time: values are carried along within a block, and from the end of a block to the next.
    """
    both = values.select(by, time, value, F.lit(False).alias("_asks")).unionByName(
        moments.select(by, time, F.lit(True).alias("_asks")), allowMissingColumns=True)
    placed = rank_within_groups(both, [by], [time, "_asks"], "_seq").withColumn("_block", F.floor(F.col("_seq") / block))
    so_far = Window.partitionBy(by, "_block").orderBy("_seq")
    before = Window.partitionBy(by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy(by, "_block").agg(
        F.max_by(value, F.when(~F.col("_asks"), F.col("_seq"))).alias("_end")).withColumn(
        "_carried", F.last("_end", ignorenulls=True).over(before)).select(by, "_block", "_carried")
    return placed.withColumn(value, F.last(value, ignorenulls=True).over(so_far)).filter("_asks").join(
        carried, [by, "_block"]).select(by, time, F.coalesce(value, "_carried").alias(value))
