"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc`` and ``timestampdiff`` use the session time zone and return incorrect results around
daylight saving time transitions. These expressions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, hour, lit, make_dt_interval, minute

TRUNCATION_UNITS = ("day", "hour", "minute")


def truncate_timestamp(unit: str, moment: Column) -> Column:
    """Truncate ``moment`` to the start of its day, hour or minute."""
    time_parts = [hour(moment), minute(moment)][: TRUNCATION_UNITS.index(unit)]
    return moment.cast("date").cast("timestamp_ntz") + make_dt_interval(
        lit(0), *time_parts
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def millisecond_number(moment: Column) -> Column:
    """Return whole milliseconds since 0001-01-01, for timestamps on or after that date."""
    elapsed = moment - lit("0001-01-01").cast("timestamp_ntz")
    return call_function("div", elapsed, interval_literal(timedelta(milliseconds=1)))


def interval_literal(duration: timedelta) -> Column:
    """Convert ``duration`` to a day-time interval literal."""
    seconds = Decimal(duration // timedelta(microseconds=1)).scaleb(-6)
    return make_dt_interval(secs=lit(seconds))
