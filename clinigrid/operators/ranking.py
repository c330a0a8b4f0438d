"""Ranking rows within groups without putting a whole group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinigrid.session import checkpointed

_POS_BITS = 33


def rank_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[str],
                       out: str = "seq") -> DataFrame:
    """Add ``out`` = 1-based position of each row within its group, by ``order_cols``.

    ``group_cols + order_cols`` must identify a row. A window partitioned by the group
    would sort a whole group in one task; instead the rows are range-partitioned and
    sorted (a hot group spreads over many tasks), each row takes its position inside
    its partition, and a small table of per-(group, partition) counts gives each
    partition's offset within the group.
    """
    keys = [*group_cols, *order_cols]
    # The sorted, position-tagged rows are checkpointed: both branches below read the
    # same positions, and a recomputation after a lost executor cannot change them.
    tagged = checkpointed(
        df.orderBy(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", _POS_BITS))
        .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _POS_BITS) - 1))
        .drop("_mid")
    )
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(*group_cols, "_pid")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
        .drop("_n")
    )
    return (
        tagged.join(offsets, [*group_cols, "_pid"])
        .withColumn(out, F.col("_offset") + F.col("_pos") - F.col("_first") + 1)
        .drop("_pid", "_pos", "_first", "_offset")
    )
