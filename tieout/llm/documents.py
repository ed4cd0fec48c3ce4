"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, regexp_count, struct

from tieout.functions.names import quoted_col, quote_all
from tieout.llm.texts import (
    CHUNK_BYTES,
    WHITESPACE_WORD_PATTERN,
    Texts,
    iter_chunk_slices,
)
from tieout.operators.skew import HotKeys, find_hot_keys

MAX_ID = 2**63 - 1


def text_bytes(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    text = quoted_col(text) if isinstance(text, str) else text
    return coalesce(text.cast("binary"), lit(b""))


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WHITESPACE_WORD_PATTERN)), lit(0)).cast(
        "long"
    )


def null_safe_id(col_name: str = "doc_id") -> Column:
    """Cast an id to long and replace null with ``MAX_ID`` so it is safe to join on and compare."""
    return coalesce(quoted_col(col_name).cast("long"), lit(MAX_ID))


def find_hot_document_keys(rows: DataFrame, key_cols: Sequence[str]) -> HotKeys:
    """Find hot values of an (id, text hash) key. The text is only scanned if an id is hot."""
    return find_hot_keys(rows, key_cols) if find_hot_keys(rows, key_cols[0]) else {}


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func(texts, *extra_cols)`` as an Arrow UDF, about ``chunk_bytes`` of text per call."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            func(
                Texts.of(columns[0][chunk_slice]),
                *(column[chunk_slice] for column in columns[1:]),
            )
            for chunk_slice in iter_chunk_slices(columns[0], chunk_bytes)
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_chunks, return_type)(text_bytes(text), *extra_cols)


def pack_rows(rows: DataFrame, **helper_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``helper_cols`` without name collisions."""
    row_struct = struct(*quote_all(rows.columns)).alias("row")
    return rows.select(
        row_struct, *[column.alias(name) for name, column in helper_cols.items()]
    )


def unpack_rows(rows: DataFrame, *col_names: str, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append the result columns, replacing any of the same name."""
    result_cols = {name: col(name) for name in col_names} | result_cols
    passthrough_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *[quoted_col("row", name).alias(name) for name in passthrough_cols],
        *[column.alias(name) for name, column in result_cols.items()],
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``rows`` as a top-level column."""
    packed_df = pack_rows(rows, result=struct_col).select("row", "result.*")
    return unpack_rows(packed_df, *packed_df.columns[1:])
