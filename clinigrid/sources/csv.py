"""CSV exports: all-text reading and faithful writing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Options that keep CSV text as written: doubled quotes inside quoted fields, quoted
# newlines, padding, and empty strings distinct from nulls.
READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "quoteAll": "false",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def read_raw_csv(spark: SparkSession, path: str, multi_line: bool = True, keep_empty: bool = False) -> DataFrame:
    """Read a headed CSV export with every column as text.

    ``multi_line=False`` lets Spark split large files that hold no quoted newlines. With ``keep_empty`` a quoted
    empty cell is an empty text, as :func:`write_csv` writes it, and only an unquoted one is null.
    """
    options = {**READ_OPTIONS, "multiLine": str(multi_line).lower()}
    if keep_empty:
        options["nullValue"] = "\0"  # the parser's mark for a cell without text; else it equals an empty text
    return spark.read.options(**options).csv(path)


def read_raw_csv_if_exists(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame | None:
    """Like :func:`read_raw_csv`, but ``None`` for a missing or unreadable export."""
    try:
        df = read_raw_csv(spark, path, multi_line)
        df.schema  # resolves the files and the header now
        return df
    except AnalysisException:
        return None


def _dates_without_midnight(df: DataFrame) -> DataFrame:
    """Timestamp columns whose every value is at midnight are written as dates.

    One small aggregate decides it for all timestamp columns at once.
    """
    stamps = {c: t for c, t in df.dtypes if t.startswith("timestamp")}
    if not stamps:
        return df

    def at_midnight(c: str, t: str):
        col = F.col(f"`{c}`")
        return F.coalesce(F.bool_and(col.isNull() | (col == col.cast("date").cast(t))), F.lit(True))

    checks = df.agg(*[at_midnight(c, t).alias(c) for c, t in stamps.items()]).first()
    midnight = [c for c in stamps if checks[c]]
    return df.withColumns({c: F.col(f"`{c}`").cast("date") for c in midnight}) if midnight else df


def write_csv(df: DataFrame, path: str, dates_without_midnight: bool = True) -> None:
    """Overwrite ``path`` with ``df`` as headed CSV files.

    With ``dates_without_midnight`` a timestamp column whose values are all at midnight
    is written as ``yyyy-MM-dd``, like the spreadsheet exports; others keep the time.
    """
    from clinigrid.sources.sinks import ensure_replaceable

    ensure_replaceable(df.sparkSession, path)
    if dates_without_midnight:
        df = _dates_without_midnight(df)
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
