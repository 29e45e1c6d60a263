"""Column expressions shared by the jobs."""

from trendlake.functions.columns import (
    BAD_MONTH,
    CATEGORY_NAMES,
    UNKNOWN_CATEGORY,
    any_null,
    category_name,
    engagement_rate,
    name_col,
    percent_of,
    publish_month,
    sum_or_zero,
)

__all__ = [
    "BAD_MONTH", "CATEGORY_NAMES", "UNKNOWN_CATEGORY", "any_null", "category_name",
    "engagement_rate", "name_col", "percent_of", "publish_month", "sum_or_zero",
]
