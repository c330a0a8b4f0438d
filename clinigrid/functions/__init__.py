"""Column expressions used by the conform jobs.

Every function here returns a :class:`pyspark.sql.Column` built from native Spark
expressions, so it runs inside whole-stage code generation with no Python worker.
"""

from clinigrid.functions.text import (
    NA_TOKENS,
    null_na_tokens,
    null_na_token_cells,
    strip,
    normalize_text,
    standardize_keys,
    is_valid_asset_code,
    plain_header,
)
from clinigrid.functions.dates import DATE_RULES, date_rule, with_standard_date
from clinigrid.functions.serials import split_serials
from clinigrid.functions.codes import (
    CATEGORY_LABELS,
    map_category,
    coerce_year,
    work_order_report,
    event_key,
    date_text,
)

__all__ = [
    "NA_TOKENS",
    "null_na_tokens",
    "null_na_token_cells",
    "strip",
    "normalize_text",
    "standardize_keys",
    "is_valid_asset_code",
    "plain_header",
    "DATE_RULES",
    "date_rule",
    "with_standard_date",
    "split_serials",
    "CATEGORY_LABELS",
    "map_category",
    "coerce_year",
    "work_order_report",
    "event_key",
    "date_text",
]
