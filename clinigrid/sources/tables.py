"""Raw worksheet tables: every column read as text, not-available tokens as null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from clinigrid.functions.text import null_na_tokens, plain_header


def _q(name: str):
    return F.col(f"`{name}`")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_table_if_exists(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """Like :func:`read_table`, but ``None`` when the table is absent."""
    try:
        return read_table(spark, base_dir, name)
    except AnalysisException:
        return None


def as_text(df: DataFrame) -> DataFrame:
    """Cast every column to string, so nothing is inferred (leading zeros stay)."""
    return df.select(*[_q(c).cast("string").alias(c) for c in df.columns])


def null_na_columns(df: DataFrame) -> DataFrame:
    """Null every cell that equals a not-available token, in every string column."""
    types = dict(df.dtypes)
    return df.select(*[
        null_na_tokens(_q(c)).alias(c) if types[c] == "string" else _q(c)
        for c in df.columns
    ])


def plain_columns(df: DataFrame) -> DataFrame:
    """Rename columns to their plain header form; of names that collide, the first wins."""
    seen: set[str] = set()
    cols = []
    for c in df.columns:
        plain = plain_header(c)
        if plain and plain not in seen:
            seen.add(plain)
            cols.append(_q(c).alias(plain))
    return df.select(*cols)


def read_raw_sheet(df: DataFrame) -> DataFrame:
    """Prepare a raw sheet export: text columns, plain header names, NA tokens nulled."""
    return null_na_columns(plain_columns(as_text(df)))
