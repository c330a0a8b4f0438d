"""Text cleaning expressions: not-available tokens, stripping, comparison form and keys."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that spreadsheet exports use for "not available". A cell equal to one of
# these, exactly (case-sensitive, untrimmed), is read as null.
NA_TOKENS = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null",
    "NaN", "nan", "-NaN", "-nan", "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# White space as Python's str.strip() sees it: Unicode White_Space plus the four
# information separators U+001C..U+001F. Used in (?U) mode by the JVM regex engine.
_WS = r"[\s\x{1C}-\x{1F}]"
_STRIP_RE = rf"(?U)^{_WS}+|{_WS}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_na_tokens(c: Column | str) -> Column:
    """Null when the text equals a not-available token, else the text unchanged."""
    c = _col(c)
    return F.when(~c.isin(*NA_TOKENS), c)


def null_na_token_cells(cells: Column | str) -> Column:
    """Apply :func:`null_na_tokens` to every element of an ``array<string>``."""
    return F.transform(_col(cells), null_na_tokens)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, newlines, no-break spaces)."""
    return F.regexp_replace(_col(c), _STRIP_RE, "")


def normalize_text(c: Column | str) -> Column:
    """Comparison form of a text: stripped and upper-cased; null becomes ``'NAN'``."""
    return F.upper(strip(F.coalesce(_col(c), F.lit("nan"))))


def standardize_keys(c: Column | str) -> Column:
    """Join-key form of a name or code: stripped, inner ASCII spaces removed, upper-cased.

    Null becomes the empty string. Hyphens, no-break spaces and other characters stay.
    """
    return F.upper(F.replace(strip(F.coalesce(_col(c), F.lit(""))), F.lit(" "), F.lit("")))


# Asset codes that are placeholders, and fragments that mark other code families.
INVALID_ASSET_CODES = ("0", ",", "", "NAN", "NONE")
FOREIGN_CODE_FRAGMENTS = ("APA-", "AP-", "ASSET", "COD")


def is_valid_asset_code(key: Column | str) -> Column:
    """False for placeholder codes and codes of other families; expects a standardised key."""
    key = F.coalesce(_col(key), F.lit(""))
    pattern = "|".join(re.escape(f) for f in FOREIGN_CODE_FRAGMENTS)
    return ~key.isin(*INVALID_ASSET_CODES) & ~F.upper(key).rlike(pattern)


def plain_header(name: str) -> str:
    """Plain form of a sheet header, as used for table column names.

    Accents are dropped, ``Ñ`` becomes ``NI``, ``N°`` becomes ``N``, every other sign or
    space becomes ``_`` (runs collapsed, ends trimmed) and the result is upper-cased:
    ``"N° AP "`` -> ``N_AP``, ``SITUACIÓN (LPF)`` -> ``SITUACION_LPF``, ``AÑO`` -> ``ANIO``.
    """
    text = name.replace("Ñ", "NI").replace("ñ", "ni").replace("°", "").replace("º", "")
    text = unicodedata.normalize("NFKD", text)
    text = "".join(ch for ch in text if not unicodedata.combining(ch))
    text = re.sub(r"[^0-9A-Za-z]+", "_", text).strip("_")
    return text.upper()
