"""Code mappings, year coercion, report composition and record keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinigrid.functions.text import _col, normalize_text, strip

# Plan category codes and their labels; anything else gets CATEGORY_DEFAULT.
CATEGORY_LABELS = {"EC": "Equipo crítico", "ER": "Equipo relevante"}
CATEGORY_DEFAULT = "NO_DEFINIDO"


def map_category(c: Column | str, labels: dict[str, str] | None = None,
                 default: str = CATEGORY_DEFAULT) -> Column:
    """Label a code by exact match on the raw value, with a default for anything else."""
    c = _col(c)
    labels = CATEGORY_LABELS if labels is None else labels
    expr = None
    for code, label in labels.items():
        expr = F.when(c == code, label) if expr is None else expr.when(c == code, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


_WHOLE_RE = r"^[+-]?(\d+(\.0*)?|\.0+)$"


def coerce_year(c: Column | str) -> Column:
    """Whole number a text denotes (``'2016'``, ``'2016.0'``, ``' 2016'``), else null.

    Non-numeric text and fractional values give null, and so does what a bigint cannot hold.
    """
    text = strip(_col(c))
    digits = F.regexp_extract(text, r"^[+-]?\d*", 0)  # never through a double, which rounds
    return F.when(text.rlike(_WHOLE_RE), F.when(digits.rlike(r"\d"), digits.try_cast("bigint")).otherwise(0))


def work_order_report(problem: Column | str, work_done: Column | str) -> Column:
    """``Problema: <problem> // Trabajo realizado: <work done>``, nulls as empty text."""
    return F.concat(
        F.lit("Problema: "), F.coalesce(_col(problem), F.lit("")),
        F.lit(" // Trabajo realizado: "), F.coalesce(_col(work_done), F.lit("")),
    )


def date_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd`` of a timestamp, without going through the session time zone."""
    return _col(ts).cast("date").cast("string")


def event_key(fecha: Column | str, serie: Column | str, documento: Column | str,
              tipo: Column | str) -> Column:
    """Event record key ``<yyyy-MM-dd>_<SERIE>_<normalised DOCUMENTO>_<TIPO>``.

    A null serial or type gives a null key; a null document is written ``NAN``.
    """
    return F.concat(
        date_text(fecha), F.lit("_"), _col(serie), F.lit("_"),
        normalize_text(documento), F.lit("_"), _col(tipo),
    )
