"""Write web pages to WARC archives and read archives back, tolerating corruption.

Tasks stream files through PyArrow filesystems, so archives can be stored on HDFS, S3, Google Cloud
Storage or a directory shared by all nodes.
"""

from __future__ import annotations

import logging
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from tieout.llm.documents import null_safe_id, text_bytes
from tieout.llm.texts import iter_chunk_slices
from tieout.llm.warc_records import compute_digest, encode_record, recover_records
from tieout.operators.skew import find_hot_keys, salted_join
from tieout.sources.files import Folder
from tieout.sources.workspace import ScratchSpace

_log = logging.getLogger(__name__)

# Extension fields, which other readers ignore.
PAGE_ID_HEADER = "Page-ID"
REFERS_TO_PAGE_ID_HEADER = "Refers-To-Page-ID"

# The standard WARC profile for a revisit record whose payload matches an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_MANIFEST = "manifest"
_IO_BUFFER_BYTES = 1 << 22
_ROW_BYTES = 1 << 10
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 1 << 30,
    level: int | None = 3,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row and return the file manifest: ``path, n_records, n_bytes``.

    ``pages`` must have an integer ``page_id``, ``url`` and ``html``; other columns are ignored.
    Identical payloads are deduplicated: the lowest ``page_id`` is written as a response record and
    the others as revisit records that refer to it. Null ids sort last, ties break by lowest URL, and
    rows that match on all three columns produce identical records. Null HTML becomes an empty
    payload, and a null URL becomes ``about:blank``. Empty input produces no files.

    Files are renamed to their final path only when complete, and a retried task overwrites its own
    output.

    Args:
        folder: Output directory. Must not contain archives from an earlier run.
        min_revisit_bytes: Payloads smaller than this are always stored in full.
        max_file_bytes: Roll over to a new file once the current one reaches this size.
        level: The gzip level for each record, or None for uncompressed files.
        captured_at: Capture timestamp for the records. Defaults to the current time.
    """
    spark = pages.sparkSession
    record_key = struct(
        null_safe_id("page_id").alias("rank"),
        coalesce("url", lit("about:blank")).alias("url"),
        col("page_id").cast("long").alias("page_id"),
    )
    records_df = pages.select(
        record_key.alias("page"), text_bytes("html").alias("payload")
    )
    records_df = records_df.withColumn("sha", unhex(sha2("payload", 256)))
    scratch = ScratchSpace(spark, "revisits")
    candidates_df = records_df.where(length("payload") >= min_revisit_bytes).drop(
        "payload"
    )
    candidates_df = scratch.table("payloads", candidates_df)
    originals_df = candidates_df.groupBy("sha").agg(
        F.min("page").alias("original"), count("*").alias("n")
    )
    originals_df = scratch.table("originals", originals_df.where("n > 1").drop("n"))

    target = Folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files, target.uri(), uuid.uuid4().hex, date, level, max_file_bytes
    )
    manifest_df = (
        salted_join(
            records_df, originals_df, "sha", hot=find_hot_keys(candidates_df, "sha")
        )
        .sortWithinPartitions("page", "sha")
        .mapInArrow(write_partition, "path string, n_records long, n_bytes long")
    )
    target.write(_MANIFEST, manifest_df)
    scratch.discard("payloads", "originals")
    return spark.read.schema(manifest_df.schema).parquet(target.path_of(_MANIFEST))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file under ``folder``."""
    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder, "binaryFile").select(
        col("_metadata.file_path").alias("path")
    )


def read_archives(files: DataFrame) -> DataFrame:
    """Read the records and corrupt byte ranges of the files listed in the ``path`` column.

    Each row has ``path``, ``offset`` and ``length``. Valid records also have ``headers``,
    ``http_head`` and ``payload``. Quarantined ranges have a ``problem`` instead and are also logged.
    Corruption never fails the job. Only the affected records are lost, along with any in the same
    gzip member that can no longer be decompressed. Each file is read by one task.
    """
    paths_df = files.select("path").dropna().distinct()
    repartitioned_df = paths_df.repartition(max(1, paths_df.count()))
    return repartitioned_df.mapInArrow(_read_files, from_arrow_schema(_ENTRY_SCHEMA))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop URI, which may have unescaped non-ASCII."""
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=string.punctuation)
    )


def _write_files(
    folder: str,
    run: str,
    date: str,
    level: int | None,
    max_file_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[bounds]
        for batch in batches
        for bounds in iter_chunk_slices(batch["payload"])
    )
    records = (
        _encode_page(date, level, **row)
        for chunk in chunks
        for row in chunk.to_pylist()
    )
    task, (fs, base_path) = TaskContext.get(), _resolve_filesystem(folder)
    for file_index, first_record in enumerate(records):
        file_name = f"{run}-{task.partitionId():06d}-{file_index:04d}.warc" + ".gz" * (
            level is not None
        )
        temp_path = f"{base_path}/.{file_name}.{task.taskAttemptId()}"
        fs.create_dir(base_path)
        n_records = n_bytes = 0
        with fs.open_output_stream(temp_path, None, _IO_BUFFER_BYTES) as file:
            for record in chain([first_record], records):
                n_records, n_bytes = n_records + 1, n_bytes + file.write(record)
                if n_bytes >= max_file_bytes:
                    break
        fs.move(temp_path, f"{base_path}/{file_name}")
        manifest_entry = {
            "path": f"{folder}/{file_name}",
            "n_records": n_records,
            "n_bytes": n_bytes,
        }
        yield pa.RecordBatch.from_pylist([manifest_entry])


def _encode_page(
    date: str,
    level: int | None,
    sha: bytes,
    page: dict,
    payload: bytes,
    original: dict | None,
) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _build_record_id(page, sha, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Payload-Digest": compute_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_HEADER: page["page_id"],
    }
    http_head = _HTTP_HEADER_TEMPLATE % len(payload)
    if original in (None, page):
        return encode_record(headers, http_head + payload, level)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _build_record_id(original, sha, date),
        "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID_HEADER: original["page_id"],
    }
    return encode_record(headers | revisit_headers, http_head, level)


def _build_record_id(page: dict, sha: bytes, date: str) -> str:
    name = f"{page['url']} {page['page_id']} {date} {sha.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_header_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        fs, path = _resolve_filesystem(uri)
        with fs.open_input_file(path) as file:
            yield from _read_file(uri, file)


def _read_file(uri: str, file: pa.NativeFile) -> Iterator[pa.RecordBatch]:
    def read_chunks(offset: int) -> Iterator[bytes]:
        return (
            file.read_at(_IO_BUFFER_BYTES, pos)
            for pos in range(offset, file.size(), _IO_BUFFER_BYTES)
        )

    rows, n_bytes = [], 0
    for entry in recover_records(read_chunks):
        if entry.problem:
            message = "quarantined %d bytes from offset %d of %s: %s"
            _log.warning(message, entry.length, entry.offset, uri, entry.problem)
        rows.append({"path": uri, **entry._asdict()})
        n_bytes += len(entry.payload or b"") + _ROW_BYTES
        if n_bytes >= _IO_BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
