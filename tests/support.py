"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tieout.sources.files import Folder


def make_frame(spark: SparkSession, ddl: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from ``rows``. Pass structs as tuples and maps as lists of entries."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset, with NaNs equal and floats rounded to 12 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.12g}")
        if isinstance(value, dict):
            return frozenset((key, normalize(item)) for key, item in value.items())
        if isinstance(value, (list, tuple)):
            return tuple(normalize(item) for item in value)
        return bytes(value) if isinstance(value, bytearray) else value

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(normalize(tuple(row)) for row in rows)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    got = to_multiset(actual)
    want = to_multiset(expected)
    assert (
        got == want
    ), f"surplus {list(got - want)[:3]}, lacking {list(want - got)[:3]}"


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB with a view per table in ``data_dir``; return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return run_sql(data_dir, statement)[1]


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    columns, rows = run_sql(data_dir, statement)
    assert result.columns == columns
    assert_same_rows(result, rows)


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def has_cached_tables(spark: SparkSession) -> bool:
    """Return whether any DataFrame is marked as cached."""
    return not spark._jsparkSession.sharedState().cacheManager().isEmpty()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of tables written inside the block, with untruncated paths."""
    plans, original_write = [], Folder.write

    def capture_and_write(folder: Folder, name: str, rows: DataFrame, *args) -> None:
        plans.append(physical_plan(rows, "formatted"))
        original_write(folder, name, rows, *args)

    with (
        setting(spark, "spark.sql.maxMetadataStringLength", "10000"),
        patch.object(Folder, "write", capture_and_write),
    ):
        yield plans
