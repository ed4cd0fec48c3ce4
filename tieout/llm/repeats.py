"""Find the positions in a corpus whose fingerprint occurs more than once.

Fingerprints are shuffled into buckets by value and counted. The positions of duplicates are then
shuffled by document and merged into spans. Buckets have a fixed size, so the bucket count grows
with the corpus. Two session configs tune this without affecting results:

``spark.tieout.fingerprintsPerBucket``
    Approximate number of fingerprints a task counts at a time.
``spark.tieout.fingerprintFanOut``
    Maximum number of shuffle destinations for one chunk of fingerprints.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    xxhash64,
)

from tieout.llm.arrays import (
    changes,
    merge_spans,
    mix,
    find_duplicates,
    lengths_to_parent_indices,
    find_runs,
)
from tieout.llm.documents import null_safe_id, pack_rows, text_bytes
from tieout.llm.exchange import Exchange, Records, concat_records, take
from tieout.llm.texts import Texts, iter_text_chunks, to_list_array, to_struct_array
from tieout.operators.skew import salted_join

FINGERPRINTS_PER_BUCKET_CONF = "spark.tieout.fingerprintsPerBucket"
FAN_OUT_CONF = "spark.tieout.fingerprintFanOut"

DOC_KEY = ["id", "version"]
SPANS_TYPE = "array<struct<start: long, end: long>>"

_CHUNK_BYTES = 2 << 20
_SPAN_FIELDS = {
    "bucket": np.int32,
    "id": np.int64,
    "version": np.int64,
    "start": np.int32,
    "length": np.int32,
}
_FINGERPRINT_FIELDS = {**_SPAN_FIELDS, "hash": np.uint64, "settled": np.bool_}


class Corpus:
    """Documents keyed by ``id`` and ``version``, so that different texts have different keys.

    The version is a hash of the text. If ids are unique it is a constant 0, which adds no shuffle
    overhead per fingerprint.

    Attributes:
        n_bytes: Total size of all texts in bytes.
        texts: The key columns and binary ``text`` of every row.
    """

    def __init__(self, docs: DataFrame):
        stats_by_id = docs.groupBy(null_safe_id()).agg(
            count("*").alias("n_rows"), F.sum(octet_length("text")).alias("n_bytes")
        )
        max_rows_per_id, n_bytes = stats_by_id.agg(
            F.max("n_rows"), F.sum("n_bytes")
        ).first()
        self._unique = max_rows_per_id == 1
        version = lit(0).cast("long") if self._unique else xxhash64(text_bytes())
        self._rows = pack_rows(docs, id=null_safe_id(), version=version)
        self.n_bytes = n_bytes or 0
        self.texts = self._rows.select(
            *DOC_KEY, text_bytes(col("row.text")).alias("text")
        )

    def texts_under(self, spans: DataFrame) -> DataFrame:
        """Join each row of ``spans`` to its document's ``text``."""
        distinct_texts = (
            self.texts if self._unique else self.texts.dropDuplicates(DOC_KEY)
        )
        return distinct_texts.join(spans.hint("merge"), DOC_KEY)

    def with_spans(self, spans: DataFrame) -> DataFrame:
        """Return every document as a ``row`` struct with its ``spans``, or an empty array if none.

        Spans are never broadcast: they grow with the corpus and use many times more memory than
        the compressed size the planner bases its estimate on.
        """
        joined = salted_join(
            self._rows, spans.hint("merge"), DOC_KEY, hot={} if self._unique else None
        )
        return joined.select(
            "row", coalesce("spans", array().cast(SPANS_TYPE)).alias("spans")
        )


class Fingerprints(NamedTuple):
    """Fingerprints for a chunk of texts, each covering a range of positions in one text.

    Attributes:
        hashes: Fingerprint values.
        routes: A second hash, used to assign the bucket. If it is independent of the first,
            collisions are as rare in a large corpus as within a single bucket.
        owners: Index of the source text within the chunk.
        starts: Start position, relative to the beginning of that text.
        lengths: Number of positions covered.
    """

    hashes: np.ndarray
    routes: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def find_repeated_spans(
    texts: DataFrame, fingerprint_fn: Callable[[Texts], Fingerprints], n_expected: int
) -> DataFrame:
    """Return ``id, version, spans`` with the maximal spans covered by duplicate fingerprints.

    Args:
        texts: The texts of a :class:`Corpus`.
        n_expected: Estimated number of fingerprints, used to choose the bucket count.
    """
    fingerprint_exchange = _create_exchange(
        texts, _FINGERPRINT_FIELDS, n_expected, _resolve_duplicate_fingerprints
    )
    span_exchange = _create_exchange(
        texts, _SPAN_FIELDS, n_expected, _merge_span_records
    )

    def send_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            fingerprints = fingerprint_fn(chunk)
            records = {
                name: rows[name].to_numpy()[fingerprints.owners] for name in DOC_KEY
            } | {
                "bucket": _assign_buckets(fingerprints.routes, fingerprint_exchange),
                "start": fingerprints.starts,
                "length": fingerprints.lengths,
                "hash": fingerprints.hashes,
                "settled": np.zeros(len(fingerprints.hashes), bool),
            }
            yield fingerprint_exchange.send(records)

    def send_duplicate_spans(records: Records) -> pa.RecordBatch:
        return _send_spans_by_document(take(records, records["settled"]), span_exchange)

    # Sort for determinism, so a retried task resolves the same duplicates map-side.
    map_output = texts.sortWithinPartitions(*DOC_KEY).mapInArrow(
        send_fingerprints, fingerprint_exchange.schema
    )
    return _receive_spans(
        fingerprint_exchange.receive(
            map_output, send_duplicate_spans, span_exchange.schema
        ),
        span_exchange,
    )


def merge_document_spans(spans: DataFrame, n_spans: int) -> DataFrame:
    """Merge ``n_spans`` rows of ``id, version, start, length`` into ``id, version, spans``."""
    span_exchange = _create_exchange(spans, _SPAN_FIELDS, n_spans, _merge_span_records)

    def send_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = {name: batch[name].to_numpy() for name in batch.column_names}
            yield _send_spans_by_document(records, span_exchange)

    return _receive_spans(
        spans.mapInArrow(send_spans, span_exchange.schema), span_exchange
    )


def flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a column of span lists into arrays of row indices, starts and ends."""
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    return lengths_to_parent_indices(spans.value_lengths().to_numpy()), starts, ends


def _create_exchange(
    df: DataFrame,
    fields: dict[str, type],
    n_records: int,
    combine: Callable[[Records], Records],
) -> Exchange:
    spark = df.sparkSession
    n_buckets = math.ceil(
        n_records / int(spark.conf.get(FINGERPRINTS_PER_BUCKET_CONF, "750000"))
    )
    n_buckets = max(n_buckets, spark.sparkContext.defaultParallelism)
    return Exchange(
        fields, n_buckets, combine, max(2, int(spark.conf.get(FAN_OUT_CONF, "1024")))
    )


def _assign_buckets(hashes: np.ndarray, exchange: Exchange) -> np.ndarray:
    return (((hashes >> 32) * exchange.n_buckets) >> 32).astype(np.int32)


def _resolve_duplicate_fingerprints(records: Records) -> Records:
    """Resolve the fingerprints that occur more than once in ``records``.

    Their positions are merged into spans, which are marked ``settled`` and can go to any bucket.
    One zero-length record per duplicate fingerprint is forwarded to match occurrences elsewhere.
    """
    is_resolved = records["settled"]
    pending = take(records, ~is_resolved) if is_resolved.any() else records
    is_duplicate, occurrence_indices = find_duplicates(pending["hash"])
    dup_spans = _merge_span_records(take(pending, is_duplicate))
    dup_spans["settled"][:] = True
    dup_spans["bucket"] = ~(_hash_document_keys(dup_spans) >> 33).astype(np.int32)
    representatives = pending | {"length": np.where(is_duplicate, 0, pending["length"])}
    return concat_records(
        take(representatives, occurrence_indices == 0),
        dup_spans,
        take(records, is_resolved),
    )


def _merge_span_records(records: Records) -> Records:
    """Merge records into maximal spans per document, taking other fields from its first record."""
    records = take(records, records["length"] > 0)
    order = np.lexsort([records[name] for name in DOC_KEY])
    is_doc_start = changes(*(records[name][order] for name in DOC_KEY))
    starts = records["start"][order]
    ends = starts + records["length"][order]
    doc_indices, starts, ends = merge_spans(np.cumsum(is_doc_start) - 1, starts, ends)
    return take(records, order[is_doc_start][doc_indices]) | {
        "start": starts,
        "length": ends - starts,
    }


def _hash_document_keys(records: Records) -> np.ndarray:
    return mix(records["id"] ^ records["version"])


def _send_spans_by_document(spans: Records, exchange: Exchange) -> pa.RecordBatch:
    return exchange.send(
        spans | {"bucket": _assign_buckets(_hash_document_keys(spans), exchange)}
    )


def _receive_spans(map_output: DataFrame, exchange: Exchange) -> DataFrame:
    def group_by_document(records: Records) -> pa.RecordBatch:
        run_starts, counts = find_runs(changes(*(records[name] for name in DOC_KEY)))
        spans = to_struct_array(
            start=records["start"], end=records["start"] + records["length"]
        )
        keys = {name: records[name][run_starts] for name in DOC_KEY}
        return pa.record_batch(keys | {"spans": to_list_array(counts, spans)})

    return exchange.receive(
        map_output, group_by_document, f"id long, version long, spans {SPANS_TYPE}"
    )
