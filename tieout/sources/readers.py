"""Batch and streaming table readers."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tieout.sources.files import Folder

BYTES_PER_BATCH = "spark.tieout.bytesPerBatch"


@dataclass(frozen=True)
class Location:
    """A table's location and reader settings.

    Attributes:
        path: A file or folder, or a catalog table name if ``format`` is ``"table"``.
        format: Any of Spark's file formats, or ``"table"``.
        schema: A DDL schema. Recommended for CSV and JSON to avoid a schema inference pass.
        options: Reader options, such as ``{"header": "true"}``.
    """

    path: str
    format: str = "parquet"
    schema: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)


TableLike = DataFrame | Location | str | os.PathLike


def load(spark: SparkSession, table: TableLike) -> DataFrame:
    """Load ``table`` as a DataFrame. A plain path is read as Parquet using the files' schema."""
    if isinstance(table, DataFrame):
        return table
    if not isinstance(table, Location):
        table = Location(os.fspath(table))
    reader = spark.read.options(**table.options)
    if table.format == "table":
        return reader.table(table.path)
    return reader.load(table.path, format=table.format, schema=table.schema)


def load_pair(
    spark: SparkSession, source: TableLike, target: TableLike
) -> tuple[DataFrame, DataFrame]:
    """Load the source and target tables, each with its own schema."""
    return load(spark, source), load(spark, target)


def load_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or folder as a stream, inferring the schema from the existing files.

    A backlog is processed in micro-batches of ``files_per_batch`` files or, by default, the size
    set by ``spark.tieout.bytesPerBatch``, so a restart reprocesses at most one micro-batch.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch is None:
        reader = reader.option(
            "maxBytesPerTrigger", spark.conf.get(BYTES_PER_BATCH, str(1 << 38))
        )
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, path).exists():
        return reader.parquet(path)
    # The file source rejects a single file path but accepts a glob pattern that matches one file.
    folder, separator, name = path.rpartition("/")
    return reader.parquet(f"{folder}{separator}{{{name}}}")


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a verdict, that can be read without a Python worker."""
    schema = StructType.fromDDL(ddl)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema)
