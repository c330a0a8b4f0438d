"""Conform steps shared by the flat-sheet jobs: projection, renaming, serial fan-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinigrid.functions.serials import split_serials
from clinigrid.functions.text import normalize_text


class MissingColumnsError(ValueError):
    """A job's input lacks columns it cannot do without."""

    def __init__(self, dataset: str, missing: list[str]):
        super().__init__(f"{dataset}: missing required columns {missing}")
        self.dataset = dataset
        self.missing = missing


def q(name: str) -> Column:
    """Column reference that tolerates spaces and dots in the name."""
    return F.col(f"`{name}`")


def has(df: DataFrame, name: str) -> bool:
    """Exact (case-sensitive) test for a column name."""
    return name in df.columns


def require_columns(df: DataFrame, dataset: str, names: list[str]) -> None:
    missing = [n for n in names if not has(df, n)]
    if missing:
        raise MissingColumnsError(dataset, missing)


def col_or_null(df: DataFrame, name: str) -> Column:
    """The column when present, else a null string."""
    return q(name) if has(df, name) else F.lit(None).cast("string")


def select_present(df: DataFrame, names: list[str]) -> DataFrame:
    """Project the listed columns that exist, in the listed order."""
    return df.select(*[q(n) for n in names if has(df, n)])


def explode_serials(df: DataFrame, column: str, out: str = "SERIE") -> DataFrame:
    """One row per serial listed in ``column``; the other columns repeat.

    The cell is normalised and split (:func:`split_serials`); each part is normalised
    again. A cell with no serial at all (``'/'``) yields one row with ``'NAN'``.
    Null cells are expected to be filtered out before.
    """
    parts = split_serials(normalize_text(q(column)))
    others = [q(c) for c in df.columns if c != out]
    return (
        df.select(*others, F.explode_outer(parts).alias("_serial"))
        .withColumn(out, normalize_text("_serial"))
        .drop("_serial")
    )


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` holds, filtered where they stand in the plan.

    A plain ``filter`` on a column computed by an expensive projection is pushed below
    that projection with the whole expression copied in. Filtering through an explode
    of a zero- or one-element array keeps the condition above the projection.
    """
    return (
        df.withColumn("_keep", condition)
        .select(*[q(c) for c in df.columns], F.explode(F.when(F.col("_keep"), F.array(F.lit(1)))).alias("_k"))
        .drop("_k")
    )
