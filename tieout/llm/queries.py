"""Predefined reports that each run one corpus operator over a full table in a data directory.

Reports return counts and digests instead of text, so two runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    sort_array,
    substring_index,
    trim,
    when,
)

from tieout.llm.decontamination import find_contamination
from tieout.llm.documents import text_bytes
from tieout.llm.language import identify_languages, train_language_model
from tieout.llm.mixing import round_robin_weights, plan_mix
from tieout.llm.near_dedup import cluster_near_duplicates
from tieout.llm.quality import judge_repetition
from tieout.llm.sharding import assign_shards, rendezvous_shard
from tieout.llm.substring_dedup import remove_repeated_passages
from tieout.llm.suffix_dedup import remove_seen_strings
from tieout.llm.token_counts import count_tokens, read_vocabulary
from tieout.llm.warc import (
    PAGE_ID_HEADER,
    REFERS_TO_PAGE_ID_HEADER,
    read_archives,
    write_archives,
)
from tieout.sources.readers import load
from tieout.sources.workspace import make_unique_path

SHARD_WEIGHTS = (1.0,) * 8
SOURCE_WEIGHTS = round_robin_weights([5, 2, 1])
MIX_BUDGET = 1.5
MAX_COPIES = 2
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``pages`` table from ``data_dir``."""
    return load(spark, f"{data_dir}/{table_name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's matched word count and benchmark items, using ten-word windows."""
    contamination = find_contamination(
        _read_document_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_language_model(docs.filter(~is_held_out).select("text", "lang"))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot with eight equal shards, and its shard with nine."""
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    rebalanced_shard = rendezvous_shard(col("doc_id"), [*SHARD_WEIGHTS, 1.0])
    return assign_shards(doc_sizes, SHARD_WEIGHTS).withColumn(
        "grown_shard", rebalanced_shard
    )


def seen_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    return remove_seen_strings(_read_document_texts(spark, data_dir), length=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    metrics = judge_repetition(_read_document_texts(spark, data_dir)).drop("text")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return metrics.select(*leading_cols, *metrics.drop(*leading_cols).columns)


def word_piece_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count each document's tokens using greedy word-piece tokenization.

    Defaults to the byte-level vocabulary in the directory set by ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or os.path.join(
        os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    return count_tokens(
        _read_document_texts(spark, data_dir), read_vocabulary(vocabulary)
    ).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates using five-word shingles and a 0.8 similarity threshold."""
    return cluster_near_duplicates(_read_document_texts(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a 150% budget with source weights 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_mix(docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_COPIES).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, then read them back and list the records.

    Newly written archives have no gaps. A gap would appear as a row with a ``problem`` and no page.
    """
    pages = read_table(spark, data_dir, "pages")
    files = write_archives(pages, output_dir or make_unique_path(spark, "archives"))
    headers = col("headers")
    content_length = regexp_extract("http_head", r"Content-Length: (\d+)", 1).cast(
        "long"
    )
    is_revisit = headers["warc-type"] == "revisit"
    return read_archives(files).select(
        headers[PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
        when(is_revisit, content_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        headers["warc-type"].alias("record_type"),
        headers[REFERS_TO_PAGE_ID_HEADER.lower()].cast("long").alias("refers_to"),
        "problem",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 35-word windows that occur more than once."""
    normalized_text = trim(regexp_replace("kept_text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    return remove_repeated_passages(
        _read_document_texts(spark, data_dir), window=35
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        size("removed_spans").cast("long").alias("n_spans"),
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
