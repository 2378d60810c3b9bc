"""Column expressions shared by the operators.

Everything here builds a built-in Spark ``Column`` so that it stays inside
whole-stage code generation; nothing runs row by row in Python.
"""

from plantwatch.functions.numeric import (
    exact_mean,
    half_up_ratio_decimal,
    hundredths,
    mean_of_hundredths,
    round2,
    sum_or_null,
)
from plantwatch.functions.text import normalised
from plantwatch.functions.timeutil import utc_date, utc_hours_between, utc_month

__all__ = [
    "exact_mean",
    "half_up_ratio_decimal",
    "hundredths",
    "mean_of_hundredths",
    "normalised",
    "round2",
    "sum_or_null",
    "utc_date",
    "utc_hours_between",
    "utc_month",
]
