"""Parsing of hand-typed date text in mixed layouts.

The value is decided in this order:

1. null or blank text gives null;
2. the text is stripped and a trailing ``H:mm`` or ``H:mm:ss`` time is detached and kept;
3. every character other than ASCII digits, ``/``, ``-`` and white space is deleted
   (``15.06.2019`` becomes ``15062019``);
4. the first layout of :data:`DATE_RULES` that matches the whole text with a real date wins;
5. otherwise three numbers separated by ``-``, ``/`` or white space are read day-month-year,
   then month-day-year; a two-digit year up to the pivot is 20yy, above it 19yy;
6. anything else, and any year outside 1677..2262, gives null.

Everything is a native expression: a few regular expressions split the text and
``try_make_timestamp_ntz`` rejects impossible dates, so no Python runs per row.

Jobs call :func:`with_standard_date`, which evaluates the steps as three stacked
projections: each regular expression then runs once per row, and the generated code
of each stage stays small enough for whole-stage code generation.
:func:`standardize_dates` is the same logic as a single column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinigrid.functions.text import _col, strip

# Whole-text layouts tried in order, in Spark pattern notation. Each is described by
# its two separators ("" for none), the digit counts its three numbers may have, and
# the meaning of the numbers (y, m, d).
DATE_RULES = (
    ("yyyy-M-d", "--", ((4,), (1, 2), (1, 2)), "ymd"),
    ("d/M/yyyy", "//", ((1, 2), (1, 2), (4,)), "dmy"),
    ("d-M-yyyy", "--", ((1, 2), (1, 2), (4,)), "dmy"),
    ("yyyy/M/d", "//", ((4,), (1, 2), (1, 2)), "ymd"),
    ("M/d/yyyy", "//", ((1, 2), (1, 2), (4,)), "mdy"),
    ("M-d-yyyy", "--", ((1, 2), (1, 2), (4,)), "mdy"),
    ("yyyyMMdd", "", ((4,), (2,), (2,)), "ymd"),
    ("ddMMyyyy", "", ((2,), (2,), (4,)), "dmy"),
)

# Last two-digit year read as 20yy; later ones are 19yy.
DEFAULT_CENTURY_PIVOT = 76
MIN_YEAR, MAX_YEAR = 1677, 2262

_TIME_RE = r"(?U)^(.*?)\s+([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?$"
_KEEP_RE = r"(?U)[^0-9/\-\s]"
_SEPARATED_RE = r"^[0-9]+[-/][0-9]+[-/][0-9]+$"
_COMPACT_RE = r"^[0-9]{8}$"
_FALLBACK_RE = r"(?U)^\s*[0-9]{1,2}[-/\s]+[0-9]{1,2}[-/\s]+([0-9]{2}|[0-9]{4})\s*$"
_FALLBACK_SPLIT = r"(?U)[-/\s]+"

_STAGE_A = ("text", "has_time", "cleaned", "hour", "minute", "second")
_STAGE_B = ("text", "hour", "minute", "second", "has_time", "seps", "parts", "separated",
            "compact", "cleaned", "fallback", "fparts")


def _stage_a(raw: Column) -> dict[str, Column]:
    text = strip(raw)
    has_time = text.rlike(_TIME_RE)

    def time_group(i: int) -> Column:
        g = F.regexp_extract(text, _TIME_RE, i)
        return F.when(has_time & (g != ""), g.cast("int")).otherwise(F.lit(0))

    date_part = F.when(has_time, F.regexp_extract(text, _TIME_RE, 1)).otherwise(text)
    return {
        "text": text,
        "has_time": has_time,
        "cleaned": F.regexp_replace(date_part, _KEEP_RE, ""),
        "hour": time_group(2),
        "minute": time_group(3),
        "second": time_group(4),
    }


def _stage_b(a: dict[str, Column]) -> dict[str, Column]:
    cleaned = a["cleaned"]
    return {
        "text": a["text"],
        "hour": a["hour"],
        "minute": a["minute"],
        "second": a["second"],
        "has_time": a["has_time"],
        "cleaned": cleaned,
        "seps": F.regexp_replace(cleaned, "[0-9]", ""),
        "parts": F.split(cleaned, "[-/]", -1),
        "separated": cleaned.rlike(_SEPARATED_RE),
        "compact": cleaned.rlike(_COMPACT_RE),
        "fallback": cleaned.rlike(_FALLBACK_RE),
        "fparts": F.split(strip(cleaned), _FALLBACK_SPLIT, -1),
    }


def _make(b: dict[str, Column], y: Column, m: Column, d: Column) -> Column:
    ts = F.try_make_timestamp_ntz(y, m, d, b["hour"], b["minute"], b["second"])
    return F.when(y.between(MIN_YEAR, MAX_YEAR), ts)


def _rule_values(b: dict[str, Column]) -> list[tuple[str, Column]]:
    out = []
    for name, seps, widths, order in DATE_RULES:
        if seps:
            nums = [F.get(b["parts"], i) for i in range(3)]
            cond = b["separated"] & (b["seps"] == seps)
        else:
            # fixed-width compact layouts: take the groups by position
            starts = [1, 1 + widths[0][0], 1 + widths[0][0] + widths[1][0]]
            nums = [F.substring(b["cleaned"], s, w[0]) for s, w in zip(starts, widths)]
            cond = b["compact"]
        for num, allowed in zip(nums, widths):
            cond = cond & F.length(num).isin(*allowed)
        ints = dict(zip(order, [n.cast("int") for n in nums]))
        out.append((name, F.when(cond, _make(b, ints["y"], ints["m"], ints["d"]))))
    return out


def _fallback_values(b: dict[str, Column], pivot: int) -> list[tuple[str, Column]]:
    a = F.get(b["fparts"], 0).cast("int")
    m = F.get(b["fparts"], 1).cast("int")
    y_txt = F.get(b["fparts"], 2)
    y = y_txt.cast("int")
    year = F.when(F.length(y_txt) == 4, y).when(y <= pivot, y + 2000).otherwise(y + 1900)
    return [
        ("fallback_dmy", F.when(b["fallback"], _make(b, year, m, a))),
        ("fallback_mdy", F.when(b["fallback"], _make(b, year, a, m))),
    ]


def _value(b: dict[str, Column], pivot: int) -> Column:
    candidates = [v for _, v in _rule_values(b) + _fallback_values(b, pivot)]
    return F.when(b["text"] != "", F.coalesce(*candidates)).cast("timestamp_ntz")


def _rule(b: dict[str, Column], pivot: int) -> tuple[Column, Column]:
    blank = b["text"].isNull() | (b["text"] == "")
    rule = F.when(blank, F.lit("null_input"))
    for name, value in _rule_values(b) + _fallback_values(b, pivot):
        rule = rule.when(value.isNotNull(), F.lit(name))
    rule = rule.otherwise(F.lit("unparsed"))
    with_time = F.when(blank, F.lit(False)).otherwise(b["has_time"])
    return rule, with_time


def date_rule(raw: Column | str, century_pivot: int = DEFAULT_CENTURY_PIVOT) -> tuple[Column, Column]:
    """Which step of :func:`with_standard_date` decides the value, and whether a time was detached.

    Returns ``(rule, with_time)``. ``rule`` is a layout name from :data:`DATE_RULES`,
    ``fallback_dmy``, ``fallback_mdy``, ``null_input`` or ``unparsed``.
    """
    return _rule(_stage_b(_stage_a(_col(raw))), century_pivot)


def _staged(df: DataFrame, raw: Column | str, prefix: str) -> tuple[DataFrame, dict[str, Column]]:
    a = _stage_a(_col(raw))
    df = df.withColumns({f"{prefix}{k}": v for k, v in a.items()})
    b = _stage_b({k: F.col(f"{prefix}{k}") for k in _STAGE_A})
    df = df.withColumns({f"{prefix}{k}": v for k, v in b.items()})
    return df, {k: F.col(f"{prefix}{k}") for k in _STAGE_B}


def with_standard_date(df: DataFrame, raw: Column | str, out: str = "FECHA",
                       century_pivot: int = DEFAULT_CENTURY_PIVOT, prefix: str = "_d_",
                       dated_only: bool = False, rule: str | None = None) -> DataFrame:
    """Add column ``out``: mixed-layout date text ``raw`` as a ``timestamp_ntz``, null when nothing fits.

    With ``rule``, a column of that name tells the layout that decided (see :func:`date_rule`).

    The parse is evaluated in stages; as one expression it would exceed what the JVM compiles.

    With ``dated_only`` rows whose date is null are dropped. The drop is written as an
    explode of a zero- or one-element array, because a plain filter on the parsed
    column would be pushed below the stages and re-evaluate the whole parse in it.
    """
    staged, b = _staged(df, raw, prefix)
    temps = [f"{prefix}{k}" for k in _STAGE_B]
    if rule:
        staged = staged.withColumn(rule, _rule(b, century_pivot)[0])
    if not dated_only:
        return staged.withColumn(out, _value(b, century_pivot)).drop(*temps)
    value = f"{prefix}value"
    staged = staged.withColumn(value, _value(b, century_pivot)).drop(*temps)
    keep = [F.col(f"`{c}`") for c in staged.columns if c not in (value, out)]
    single = F.when(F.col(value).isNotNull(), F.array(F.col(value)))
    return staged.select(*keep, F.explode(single).alias(out))


def with_date_rule(df: DataFrame, raw: Column | str, rule: str = "rule", with_time: str = "with_time",
                   century_pivot: int = DEFAULT_CENTURY_PIVOT, prefix: str = "_d_") -> DataFrame:
    """Add the :func:`date_rule` columns of ``raw``, evaluated in stages."""
    staged, b = _staged(df, raw, prefix)
    temps = [f"{prefix}{k}" for k in _STAGE_B]
    r, t = _rule(b, century_pivot)
    return staged.withColumns({rule: r, with_time: t}).drop(*temps)
