"""Writing processed tables and text reports. Every write replaces the previous version.

A write replaces its target only when the target is absent or already holds a dataset
that Spark wrote (part files, ``_SUCCESS``, ``_temporary``, hidden checksum files and
``column=value`` partition folders). Any other folder is left untouched and the write is
refused, so a mistaken output path never removes someone's files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_DATASET_ENTRY = re.compile(r"^(part-.*|_.*|\..*|[^=/]+=.*)$")


class NotADatasetError(ValueError):
    """The output path holds files that no Spark write made; it is not replaced."""


def ensure_replaceable(spark: SparkSession, path: str) -> None:
    """Raise :class:`NotADatasetError` unless ``path`` is absent or a Spark-written dataset."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return
    if not fs.getFileStatus(hadoop_path).isDirectory():
        raise NotADatasetError(f"{path} is a file, not a dataset folder")
    strangers = [s.getPath().getName() for s in fs.listStatus(hadoop_path)
                 if not _DATASET_ENTRY.match(s.getPath().getName())]
    if strangers:
        raise NotADatasetError(f"{path} holds files that are not part of a dataset: {strangers[:5]}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Replace ``path`` with ``df``; with ``partition_by`` only the written partitions."""
    ensure_replaceable(df.sparkSession, path)
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def write_text_report(df: DataFrame, line_col: str, path: str, partition_by: list[str] | None = None) -> None:
    """Write one text line per row (in the DataFrame's order within each file)."""
    ensure_replaceable(df.sparkSession, path)
    writer = df.select(*(partition_by or []), line_col).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
