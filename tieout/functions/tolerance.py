"""Tolerance predicates for approximate equality.

A tolerance applies only to values that are not already equal, and a null result counts as
a mismatch, so the predicates do not need to handle nulls.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, trim, try_subtract, upper

from tieout.functions.equality import scalar_equal
from tieout.functions.times import interval_literal

Tolerance = Callable[[Column, Column], Column]


def equal_within_tolerance(
    source: Column, target: Column, tolerance: Tolerance
) -> Column:
    """Check whether the values are equal or within ``tolerance``. Null matches only null."""
    return scalar_equal(source, target) | coalesce(
        tolerance(source, target), lit(False)
    )


def absolute_tolerance(max_diff: Decimal | int | float) -> Tolerance:
    """Build a tolerance for numbers that differ by at most ``max_diff``."""
    return lambda source, target: F.abs(try_subtract(target, source)) <= lit(max_diff)


def relative_tolerance(fraction: float) -> Tolerance:
    """Build a tolerance for finite numbers that differ by at most ``fraction`` of the source."""

    def is_close(source: Column, target: Column) -> Column:
        # Spark orders NaN above infinity, so this excludes both.
        both_finite = (F.abs(source) < math.inf) & (F.abs(target) < math.inf)
        return both_finite & (F.abs(target - source) <= F.abs(source) * fraction)

    return is_close


def time_tolerance(duration: timedelta) -> Tolerance:
    """Build a tolerance for timestamps that are less than ``duration`` apart."""
    return lambda source, target: F.abs(target - source) < interval_literal(duration)


def ignoring_case_and_padding(source: Column, target: Column) -> Column:
    """Compare strings, ignoring case and leading or trailing spaces."""
    return upper(trim(source)) == upper(trim(target))
