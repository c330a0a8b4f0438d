"""Comparison of the raw exports with the spreadsheet they came from.

Both sides are cut into buckets by a hash of the record, and first only one digest per bucket is
compared. Records travel for the buckets that differ alone, so two large tables that are nearly equal
cost a scan each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinigrid.functions.text import plain_header
from clinigrid.session import checkpointed
from clinigrid.sources.grid import catalog_headers, sheet_catalog

BUCKETS = 100_000


def _records(df: DataFrame, dataset: str, cells: list[Column], in_sheet: bool) -> DataFrame:
    text = [F.when(c.cast("string") != "", c.cast("string")) for c in cells]
    return df.select(F.lit(dataset).alias("dataset"), F.array(*text).cast("array<string>").alias("record"), F.lit(in_sheet).alias("in_sheet"))


def multiset_difference(rows: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Records with different numbers of copies on the two sides: dataset, record, in_sheet, in_export.

    ``rows`` has ``dataset``, ``record`` and ``in_sheet``, which tells the side.
    """
    digest = F.xxhash64("dataset", "record")
    keyed = rows.withColumn("bucket", F.pmod(digest, F.lit(buckets)))
    side = F.when(F.col("in_sheet"), 1).otherwise(-1)
    signed = F.xxhash64("record", F.lit(7)).cast("decimal(20,0)") * side  # copies add up, equal sides cancel out
    differing = checkpointed(keyed.groupBy("dataset", "bucket").agg(F.sum(side).alias("n"), F.sum(signed).alias("sum")).filter(
        "n != 0 or sum != 0").select("dataset", "bucket"))
    return keyed.join(differing, ["dataset", "bucket"], "left_semi").groupBy("dataset", "record").agg(
        F.count_if("in_sheet").alias("in_sheet"), F.count_if(~F.col("in_sheet")).alias("in_export")).filter("in_sheet != in_export")


def export_drift(sheet_rows: DataFrame, exports: dict[str, DataFrame]) -> DataFrame:
    """Records that the tracking spreadsheet and its raw exports do not hold equally often.

    ``exports`` maps a dataset to its raw table. A sheet's columns are matched to the table's by the
    plain form of their header, the first if it is repeated. Empty and null cells are alike; any other text
    counts exactly. Repeated records are counted, their order does not matter.
    """
    records, headers = sheet_catalog(sheet_rows), catalog_headers(sheet_rows)
    parts = []
    for dataset, table in exports.items():
        plain = [plain_header(name) for name in headers.get(dataset, [])]
        cells = [F.get("cells", plain.index(c)) if c in plain else F.lit(None) for c in table.columns]
        parts.append(_records(records.filter(F.col("dataset") == dataset), dataset, cells, True))
        parts.append(_records(table, dataset, [F.col(f"`{c}`") for c in table.columns], False))
    return multiset_difference(reduce(DataFrame.unionByName, parts))
