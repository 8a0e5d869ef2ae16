"""Exact decimal rates.

A rate is ``count * per / base`` rounded once, half away from zero, to two
decimals. Decimal division in Spark first rounds to a fixed scale and a
second rounding to hundredths could then move a value that lies just below a
half-cent boundary. The rate is therefore computed with integer arithmetic on
``decimal(38,0)`` operands: the numerator and denominator are scaled to
integers and the quotient in hundredths is ``(2|n| + |d|) div (2|d|)`` with
the sign restored.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _as_fraction(per) -> tuple[int, int]:
    """Write ``per`` as ``numerator / 10**k`` with integers."""
    d = Decimal(str(per))
    if d <= 0:
        raise ValueError(f"rate base must be positive, got {per!r}")
    sign, digits, exponent = d.as_tuple()
    numerator = int("".join(map(str, digits)))
    if exponent >= 0:
        return numerator * 10**exponent, 1
    return numerator, 10 ** (-exponent)


def exact_rate(count: Column, base: Column, per=1000, result_type: str = "decimal(10,2)") -> Column:
    """``round(count * per / base, 2)`` exactly, half away from zero.

    Null when ``count`` or ``base`` is null or ``base`` is 0.
    """
    top, bottom = _as_fraction(per)
    n = count.cast(_WIDE) * F.lit(top * 100).cast(_WIDE)
    d = base.cast(_WIDE) * F.lit(bottom).cast(_WIDE)
    two = F.lit(2).cast(_WIDE)
    magnitude = (two * F.abs(n) + F.abs(d)).cast(_WIDE)
    divisor = (two * F.abs(d)).cast(_WIDE)
    # Integer division through the exact remainder: the difference is a
    # multiple of the divisor, so the decimal quotient is exact.
    quotient = ((magnitude - magnitude % divisor) / divisor).cast(_WIDE)
    hundredths = (F.signum(n) * F.signum(d)).cast(_WIDE) * quotient
    value = F.when(d != 0, hundredths / F.lit(100).cast(_WIDE))
    return value.cast(result_type)
