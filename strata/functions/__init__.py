"""Column expressions shared by the operators.

All functions take and return ``pyspark.sql.Column`` objects and stay inside Spark's
built-in expression set, so they compile into whole-stage code generation.
"""
from strata.functions.text import trim_spaces, upper_trim, lower_trim, strip_spaces
from strata.functions.parse import parse_iso_date, parse_iso_timestamp, parse_plain_number
from strata.functions.calendar import utc_date, utc_hour, month_start, hours_between
from strata.functions.money import all_cents, avg_cents_half_up, cents_to_decimal, sum_cents, to_cents

__all__ = [
    "trim_spaces", "upper_trim", "lower_trim", "strip_spaces",
    "parse_iso_date", "parse_iso_timestamp", "parse_plain_number",
    "utc_date", "utc_hour", "month_start", "hours_between",
    "all_cents", "avg_cents_half_up", "cents_to_decimal", "sum_cents", "to_cents",
]
