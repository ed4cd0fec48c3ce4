"""Classify mismatches between source and target values."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    isnull,
    pandas_udf,
    regexp_replace,
    startswith,
    struct,
    trim,
    upper,
    when,
)

from tieout.functions.times import seconds_between

NON_ASCII = r"[^\x00-\x7F]"
_SECONDS_PER_HOUR = 3600


def classify_change(source: Column, target: Column) -> Column:
    """Classify a mismatch as ``lost`` (null target), ``filled`` (null source) or ``changed``."""
    return _classify_null_change(source, target).otherwise("changed")


def text_damage(source: Column, target: Column) -> Column:
    """Classify a string mismatch, returning the first category that applies.

    In order: ``lost``, ``filled``, ``padding``, ``letter_case``, ``unicode_form`` (equal in NFC),
    ``encoding`` (non-ASCII characters became question marks), ``truncated`` and ``other``.
    """
    return (
        _classify_null_change(source, target)
        .when(trim(source) == trim(target), "padding")
        .when(upper(source) == upper(target), "letter_case")
        .when(_equal_in_normal_form(source, target), "unicode_form")
        .when(regexp_replace(source, NON_ASCII, "?") == target, "encoding")
        .when(startswith(source, target), "truncated")
        .otherwise("other")
    )


def time_shift(source: Column, target: Column) -> Column:
    """Classify a timestamp mismatch, returning a struct of ``kind`` and ``shift_hours``.

    The kind is ``lost``, ``filled``, ``whole_hours`` (likely a time zone error), ``subsecond``
    (precision loss) or ``other``. The shift is signed, and 0 unless the kind is ``whole_hours``.
    """
    seconds = seconds_between(source, target)
    is_whole_hours = seconds % _SECONDS_PER_HOUR == 0
    kind = (
        _classify_null_change(source, target)
        .when(is_whole_hours, "whole_hours")
        .when(F.abs(seconds) < 1, "subsecond")
        .otherwise("other")
    )
    hours = (
        when(is_whole_hours, seconds / _SECONDS_PER_HOUR).otherwise(0).cast("bigint")
    )
    return struct(kind.alias("kind"), hours.alias("shift_hours"))


def _classify_null_change(source: Column, target: Column) -> Column:
    return when(isnull(target), "lost").when(isnull(source), "filled")


def _equal_in_normal_form(source: Column, target: Column) -> Column:
    # Spark has no Unicode normalization. The UDF is nested so that it is pickled by value
    # and executors do not need this package installed.
    @pandas_udf("boolean")
    def equal_in_nfc(left: pd.Series, right: pd.Series) -> pd.Series:
        left_nfc, right_nfc = (
            s.astype("string").str.normalize("NFC") for s in (left, right)
        )
        return left_nfc == right_nfc

    # ASCII is already normalized, so ASCII-only pairs are never sent to Python.
    has_non_ascii = source.rlike(NON_ASCII) | target.rlike(NON_ASCII)
    return equal_in_nfc(when(has_non_ascii, source), when(has_non_ascii, target))
