"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory containing the ``documents`` and ``benchmark`` tables. Every stage
except the last preserves the input schema. See each operator's docstring for how it handles nulls,
duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.llm.decontamination import drop_contaminated
from tieout.llm.mixing import mix_sources
from tieout.llm.near_dedup import drop_near_duplicates
from tieout.llm.quality import drop_repetitive
from tieout.llm.queries import (
    MAX_COPIES,
    MIX_BUDGET,
    SHARD_WEIGHTS,
    SOURCE_WEIGHTS,
    read_table,
)
from tieout.llm.sharding import assign_shards
from tieout.sources.workspace import IterationStore


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or too short, including those with null or empty text."""
    return drop_repetitive(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of exact or near duplicates, choosing the lowest id."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the source weights. Null counts as a source."""
    return mix_sources(docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_COPIES)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Duplicates get the same shard but distinct slots."""
    return assign_shards(docs, SHARD_WEIGHTS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    store = IterationStore(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store.advance(stage(spark, docs, sf_dir))
    return docs
