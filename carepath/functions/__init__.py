"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from carepath.functions.columns import (
    age_group,
    concat_name,
    day_diff,
    exact_mean,
    is_iso_date,
    los_bucket,
    month_start,
    months_between_starts,
    norm_key,
    parse_iso_date,
    strip_ws,
    timestamp_literal,
    year_diff,
)

__all__ = [
    "age_group",
    "concat_name",
    "day_diff",
    "exact_mean",
    "is_iso_date",
    "los_bucket",
    "month_start",
    "months_between_starts",
    "norm_key",
    "parse_iso_date",
    "strip_ws",
    "timestamp_literal",
    "year_diff",
]
