"""Scalar and array column helpers (native Spark expressions only)."""

from daybook.functions.expressions import (
    adjacent_pairs,
    case_label,
    category_levels,
    event_date,
    exact_sum,
    hash_id,
    keyed_uniform,
    leading_year,
    parse_event_time,
    salt_bucket,
    skewed_label,
    split_name_list,
    time_parts,
    week_of_month,
)

__all__ = [
    "adjacent_pairs",
    "case_label",
    "category_levels",
    "event_date",
    "exact_sum",
    "hash_id",
    "keyed_uniform",
    "leading_year",
    "parse_event_time",
    "salt_bucket",
    "skewed_label",
    "split_name_list",
    "time_parts",
    "week_of_month",
]
