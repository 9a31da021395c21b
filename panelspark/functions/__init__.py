"""Column expressions shared by the operators."""

from panelspark.functions.numbers import (
    clip,
    cleaned_number,
    raw_number,
    round_half_even,
    strict_number,
    whole_number_year,
)
from panelspark.functions.periods import (
    quarter_index,
    quarter_key,
    quarter_label,
    quarter_label_to_date,
    shift_quarters,
    with_calendar,
)
from panelspark.functions.stats import student_t_quantile

__all__ = [
    "clip",
    "cleaned_number",
    "quarter_index",
    "quarter_key",
    "quarter_label",
    "quarter_label_to_date",
    "raw_number",
    "round_half_even",
    "shift_quarters",
    "strict_number",
    "student_t_quantile",
    "whole_number_year",
    "with_calendar",
]
