"""Places of regular-expression matches in a column of texts, as a Spark SQL expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT = 24  # characters given on either side of a match
STEP = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, x: a + x)


def matches(text: Column, pattern: str, likely: str) -> Column:
    """Leftmost non-overlapping matches as structs of ``start``, ``end`` (in characters, end
    exclusive), ``span`` and the characters ``before`` and ``after`` it.

    ``likely`` must match any text that ``pattern`` matches; other texts are not searched.
    """
    def located(x: Column) -> Column:
        # A start is the sum of all lengths before it, summed in two levels to stay linear.
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(x["spans"]) / STEP).cast("int")),
                             lambda j: _sum(F.slice(x["lengths"], j * STEP + 1, STEP)))
        return let(blocks, lambda sums: F.transform(x["spans"], lambda span, i: let(
            _sum(F.slice(sums, 1, F.floor(i / STEP).cast("int"))) + _sum(F.slice(x["lengths"], i - i % STEP + 1, i % STEP))
            + F.length(F.get(x["gaps"], i)), lambda start: F.struct(
                start.alias("start"), (start + F.length(span)).alias("end"), span.alias("span"),
                F.right(F.get(x["gaps"], i), F.lit(CONTEXT)).alias("before"),
                F.left(F.get(x["gaps"], i + 1), F.lit(CONTEXT)).alias("after")))))

    pieces = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("spans"), F.split(text, pattern, -1).alias("gaps"))
    found = let(pieces, lambda p: let(F.struct(p["spans"].alias("spans"), p["gaps"].alias("gaps"), F.transform(
        p["spans"], lambda s, i: F.length(s) + F.length(F.get(p["gaps"], i))).alias("lengths")), located))
    return F.when(text.rlike(likely), found)
