"""Strict parsing of record arrays from raw JSON payloads. Invalid payloads never raise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    equal_null,
    exists,
    from_json,
    isnotnull,
    isnull,
    lit,
    schema_of_variant,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from tieout.functions.logic import any_of
from tieout.functions.names import quoted_col, quote_all

ACCEPTED = "accepted"
MALFORMED = "malformed"
NO_RECORDS = "no_records"
BAD_FIELD = "bad_field"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TIMESTAMP_NTZ_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def parse_records(
    messages: DataFrame, payload_column: str, array_key: str, record_schema: StructType
) -> DataFrame:
    """Return ``messages`` with a parse ``status`` and, if ``accepted``, the typed ``records``.

    A valid payload is a JSON object with an array of objects under ``array_key``. Unknown keys
    are ignored, missing fields are null, and duplicate keys take the last value. An invalid
    payload gets the first status that applies:

    ``malformed``
        The payload is null or is not exactly one complete JSON object.
    ``no_records``
        ``array_key`` is missing or its value is not an array of objects.
    ``bad_field``
        An integer field is not an in-range JSON integer, a timestamp is not a valid time
        formatted like ``2025-03-01T08:05:00.25``, or another field cannot be cast to its type.
    """
    payload = quoted_col(payload_column)

    def parse_fields_as(dtype: DataType) -> Column:
        element_type = StructType(
            [StructField(field.name, dtype) for field in record_schema]
        )
        return from_json(payload, StructType().add(array_key, ArrayType(element_type)))[
            array_key
        ]

    # Variants preserve the JSON type that a typed parse would coerce. A value that a variant cannot
    # represent parses as null, so its string form is needed to distinguish it from a missing one.
    variant_records = parse_fields_as(VariantType())
    string_records = parse_fields_as(StringType())

    def has_bad_field(record: Column, string_record: Column) -> Column:
        return any_of(
            isnotnull(string_record[field.name])
            & ~_matches_type(record[field.name], field.dataType)
            for field in record_schema
        )

    def cast_record(record: Column) -> Column:
        return struct(
            *[record[f.name].try_cast(f.dataType).alias(f.name) for f in record_schema]
        )

    status = (
        when(~_is_json_object(payload), MALFORMED)
        .when(isnull("_raw") | exists("_raw", isnull), NO_RECORDS)
        .when(
            array_contains(zip_with("_raw", string_records, has_bad_field), True),
            BAD_FIELD,
        )
        .otherwise(ACCEPTED)
    )
    records = when(col("status") == ACCEPTED, transform("_raw", cast_record))
    return (
        messages.withColumn("_raw", variant_records)
        .withColumn("status", status)
        .select(*quote_all(messages.columns), "status", records.alias("records"))
    )


def _is_json_object(payload: Column) -> Column:
    # Spark's parser ignores trailing content after the first value. To detect it, append a sentinel
    # derived from the payload's hash: it parses as the second element only if nothing is in between.
    sentinel = xxhash64(payload).cast("string")
    wrapped = concat(lit("["), payload, lit(',{"mark":"'), sentinel, lit('"}]'))
    objects = from_json(wrapped, "array<struct<mark:string>>", _STRICT_JSON_OPTIONS)
    element_checks = transform(
        objects,
        lambda item, i: when(i == 0, isnotnull(item)).otherwise(
            item["mark"] == sentinel
        ),
    )
    return equal_null(element_checks, lit([True, True]))


def _matches_type(value: Column, dtype: DataType) -> Column:
    """Check that a JSON value is a non-null ``dtype``. An integer cast alone accepts "7" or 7.5."""
    is_valid = isnotnull(value.try_cast(dtype))
    if isinstance(dtype, IntegralType):
        is_valid = is_valid & (schema_of_variant(value) == "BIGINT")
    elif isinstance(dtype, TimestampNTZType):
        is_valid = is_valid & value.try_cast("string").rlike(_TIMESTAMP_NTZ_PATTERN)
    return is_valid
