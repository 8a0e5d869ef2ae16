"""The report clock.

A triangle hides development months that have not ended by ``as_of``. Input
timestamps carry no zone, so ``as_of`` is a ``timestamp_ntz``: a value given
by the caller is used as written, and the default is the session's local
time now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_literal(as_of=None) -> Column:
    """A ``timestamp_ntz`` column for ``as_of``; local time now when ``None``."""
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, Column):
        return as_of.cast("timestamp_ntz")
    if isinstance(as_of, dt.datetime):
        return F.lit(as_of.replace(tzinfo=None)).cast("timestamp_ntz")
    if isinstance(as_of, dt.date):
        return F.lit(dt.datetime(as_of.year, as_of.month, as_of.day)).cast("timestamp_ntz")
    return F.lit(str(as_of)).cast("timestamp_ntz")
