"""Month arithmetic on date columns.

Triangles are keyed by first-of-month dates. Development months count
calendar-month boundaries crossed, not elapsed time, so ``months_between``
is never used: 2020-01-31 to 2020-02-01 is one month of development.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_floor(d: Column | str) -> Column:
    """First day of the month of ``d`` (null stays null)."""
    return F.trunc(_col(d), "month")


def month_index(d: Column | str) -> Column:
    """``12 * year + month``: an integer that grows by one per calendar month."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d)


def contract_end(effective_date: Column | str, months_in_contract: Column | str) -> Column:
    """Last day covered by a contract.

    The start date plus the term in months, clamped to the end of a shorter
    month, minus one day. The start date is used as given, not floored, so a
    12-month policy from the 15th ends on the 14th and touches 13 months.
    """
    return F.date_sub(F.add_months(_col(effective_date), _col(months_in_contract)), 1)


def us_date_label(d: Column | str) -> Column:
    """``MM/dd/yyyy`` text of a date, the report's row label."""
    return F.date_format(_col(d), "MM/dd/yyyy")
