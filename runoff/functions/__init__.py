"""Column expressions shared by the operators."""

from runoff.functions.months import (
    contract_end,
    month_floor,
    month_index,
    us_date_label,
)
from runoff.functions.numbers import exact_rate
from runoff.functions.clock import as_of_literal

__all__ = [
    "contract_end",
    "month_floor",
    "month_index",
    "us_date_label",
    "exact_rate",
    "as_of_literal",
]
