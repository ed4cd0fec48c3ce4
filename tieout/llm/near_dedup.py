"""Cluster exact and near-duplicate documents.

Exact duplicates are first collapsed into one *node*. Nodes with the same Order MinHash sketch share
an LSH *bucket*, and similar pairs within a bucket are the edges of a graph. Its connected
*components* (the ``family`` column) are computed without generating every pair:

1. Align each node with the leader of each of its buckets, the member that shares the most sketches
   with other nodes. This resolves most buckets in linear time, regardless of their size.
2. Buckets that still span several components may contain more edges. Keep only nodes with enough
   shingles in other components, which filters out nodes that only share boilerplate.
3. Group the remaining buckets into *neighbourhoods* by their largest component. Nodes from the
   other components probe an inverted index of the neighbourhood's shingles, in tiles of bounded
   size, and pairs with enough overlap are aligned.

No step caps its candidates, so every similar pair that shares a bucket ends up in one component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    first,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from tieout.llm.arrays import concat_ranges
from tieout.llm.documents import (
    find_hot_document_keys,
    null_safe_id,
    pack_rows,
    apply_text_udf,
    text_bytes,
    unpack_rows,
)
from tieout.llm.order_minhash import ROUNDING_TOLERANCE, OrderMinHash
from tieout.llm.texts import Texts, iter_chunk_slices, iter_text_chunks, to_list_array
from tieout.operators.links import find_connected_components
from tieout.operators.skew import HotKeys, find_hot_keys, salted_join
from tieout.sources.workspace import ScratchSpace

_DOC_KEY = ["id", "digest"]
_EDGE_SCHEMA = "first long, second long"
_BLOCK_BYTES = 1 << 18
# When salting hot keys, a row that contains text counts as this many rows.
_TEXT_WEIGHT = 25


def cluster_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id, class_id, class_size, is_representative`` for every row of ``docs``.

    A cluster is a connected component of exact and near duplicates, as defined by ``method``. Its
    lowest ``doc_id`` is both the representative and the ``class_id``. Ties are broken by text
    digest, and a null id is treated as the maximum 64-bit integer. Texts with no words, including
    nulls, are only clustered with their exact duplicates. Duplicate rows get the same result.
    """
    rows, clusters = _cluster_documents(docs, method)
    is_representative = (struct(*_DOC_KEY) == col("keeper")).alias("is_representative")
    return salted_join(rows, clusters, "digest", "inner").select(
        "doc_id", col("keeper.id").alias("class_id"), "class_size", is_representative
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep exactly one row of ``docs`` per cluster from :func:`cluster_near_duplicates`."""
    rows, clusters = _cluster_documents(docs, method)
    representatives = clusters.filter(col("digest") == col("keeper.digest")).select(
        "keeper.*"
    )
    matched = salted_join(
        _pack_with_doc_key(docs),
        representatives,
        _DOC_KEY,
        "left_semi",
        find_hot_document_keys(rows, _DOC_KEY),
    )
    return unpack_rows(matched.dropDuplicates(_DOC_KEY))


def _pack_with_doc_key(docs: DataFrame) -> DataFrame:
    return pack_rows(docs, id=null_safe_id(), digest=unhex(sha2(text_bytes(), 256)))


def _cluster_documents(
    docs: DataFrame, method: OrderMinHash
) -> tuple[DataFrame, DataFrame]:
    """Return ``doc_id, id, digest`` per row and ``digest, keeper, class_size`` per unique text."""
    scratch = ScratchSpace(docs.sparkSession, "near-copies")
    texts = _pack_with_doc_key(docs).select(
        "row.doc_id", *_DOC_KEY, text_bytes(col("row.text")).alias("text")
    )
    sketches = apply_text_udf(
        partial(_compute_sketches, method), "array<long>", "text"
    ).alias("sketches")
    rows = scratch.table("rows", texts.select("doc_id", *_DOC_KEY, sketches))
    nodes = rows.groupBy("digest").agg(
        F.min("id").alias("id"),
        F.count("*").alias("n_rows"),
        first("sketches").alias("sketches"),
    )
    nodes = scratch.table(
        "nodes", nodes.withColumn("node", monotonically_increasing_id())
    )

    members = scratch.table("members", _find_shared_buckets(nodes))
    candidate_keys = nodes.join(members.select("node").distinct(), "node").select(
        *_DOC_KEY, "node"
    )
    node_texts = salted_join(
        texts, candidate_keys, _DOC_KEY, "inner", find_hot_document_keys(rows, _DOC_KEY)
    )
    node_texts = scratch.table(
        "bodies", node_texts.dropDuplicates(_DOC_KEY).select("node", "text")
    )

    nodes = _assign_components(
        nodes.drop("sketches"), members, node_texts, method, scratch
    )
    nodes = scratch.table("placed", nodes)
    representatives = nodes.groupBy("family").agg(
        F.min(struct(*_DOC_KEY)).alias("keeper"), F.sum("n_rows").alias("class_size")
    )
    clusters = salted_join(nodes, representatives, "family", "inner").select(
        "digest", "keeper", "class_size"
    )
    scratch.discard("nodes", "members", "bodies", "families", "bridges")
    return rows.drop("sketches"), clusters


def _compute_sketches(method: OrderMinHash, texts: Texts) -> pa.ListArray:
    return _to_list_array(
        [method.sketches(shingles) for shingles in method.shingles(texts)]
    )


def _compute_labelled_shingles(method: OrderMinHash, texts: Texts) -> pa.ListArray:
    return _to_list_array(
        [shingles.labelled.view(np.int64) for shingles in method.shingles(texts)]
    )


def _to_list_array(rows: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(np.array(list(map(len, rows))), np.concatenate(rows))


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket, node, centrality`` for buckets with more than one node.

    A node's centrality is the total size of its shared buckets. Among near duplicates, it is
    highest for the node closest to their common source text.
    """
    members = nodes.select("node", explode("sketches").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").count().filter("count > 1")
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    return salted_join(members, bucket_sizes, "bucket", "inner").select(
        "bucket", "node", centrality
    )


def _assign_components(
    nodes: DataFrame,
    members: DataFrame,
    node_texts: DataFrame,
    method: OrderMinHash,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add the component id (``family``) to ``nodes`` by comparing texts of bucket ``members``."""
    hot_keys = find_hot_keys(members, "bucket")
    pairs = scratch.table("pairs", _pair_with_bucket_leaders(members, hot_keys))
    leader_edges = scratch.table("links", _find_leader_edges(pairs, node_texts, method))
    components = scratch.table(
        "families", find_connected_components(leader_edges).toDF("node", "family")
    )

    mixed_buckets = scratch.table(
        "mixed",
        _find_cross_component_buckets(members.drop("centrality"), components, hot_keys),
    )
    node_shingles = scratch.table(
        "shingled", _shingle_candidates(mixed_buckets, node_texts, method)
    )
    candidates = scratch.table(
        "suspects",
        mixed_buckets.join(_filter_by_shingle_overlap(node_shingles, method), "node"),
    )
    neighbourhoods = scratch.table("neighbours", _build_neighbourhoods(candidates))
    cross_edges = scratch.table(
        "bridges", _find_cross_component_edges(neighbourhoods, node_texts, method)
    )
    scratch.discard("pairs", "links", "mixed", "shingled", "suspects", "neighbours")

    assignments = _with_component_id(nodes, components)
    if cross_edges.isEmpty():
        return assignments
    merged_components = find_connected_components(cross_edges).toDF("family", "merged")
    assignments = salted_join(
        assignments,
        merged_components,
        "family",
        hot=find_hot_keys(components, "family"),
    )
    return assignments.withColumn("family", coalesce("merged", "family")).drop("merged")


def _with_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "family", coalesce("family", "node")
    )


def _pair_with_bucket_leaders(members: DataFrame, hot: HotKeys) -> DataFrame:
    """Return distinct ``node, leader`` pairs, matching each node to the leaders of its buckets."""
    leader = F.max(struct("centrality", "node"))["node"].alias("leader")
    pairs = salted_join(
        members, members.groupBy("bucket").agg(leader), "bucket", "inner", hot
    )
    return pairs.filter("node != leader").select("node", "leader").distinct()


def _find_leader_edges(
    pairs: DataFrame, node_texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    hot_keys = find_hot_keys(pairs, "leader", _TEXT_WEIGHT)
    leader_texts = node_texts.toDF("leader", "leader_text")
    pairs = salted_join(
        pairs.join(node_texts, "node"), leader_texts, "leader", "inner", hot_keys
    )
    return pairs.mapInArrow(partial(_align_with_leaders, method), _EDGE_SCHEMA)


def _align_with_leaders(
    method: OrderMinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sliced_batches = (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["leader_text"])
    )
    for rows, texts in iter_text_chunks(sliced_batches):
        encoded_leaders = rows["leader_text"].dictionary_encode()
        leader_shingles = method.shingles(Texts.of(encoded_leaders.dictionary))
        pairs = zip(method.shingles(texts), encoded_leaders.indices.to_pylist())
        is_similar = [
            method.are_similar(shingles, leader_shingles[leader_idx])
            for shingles, leader_idx in pairs
        ]
        yield pa.record_batch({"first": rows["node"], "second": rows["leader"]}).filter(
            is_similar
        )


def _find_cross_component_buckets(
    members: DataFrame, components: DataFrame, hot: HotKeys
) -> DataFrame:
    """Return ``bucket, node, family`` for buckets that span more than one component."""
    assignments = _with_component_id(members, components)
    bucket_flags = assignments.groupBy("bucket").agg(
        (F.min("family") < F.max("family")).alias("is_mixed")
    )
    return salted_join(
        assignments, bucket_flags.filter("is_mixed"), "bucket", "left_semi", hot
    )


def _shingle_candidates(
    mixed_buckets: DataFrame, node_texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    labelled_shingles = apply_text_udf(
        partial(_compute_labelled_shingles, method), "array<long>", "text"
    )
    return node_texts.join(
        mixed_buckets.select("node", "family").distinct(), "node"
    ).select(
        "node",
        "family",
        length("text").alias("n_bytes"),
        labelled_shingles.alias("shingles"),
    )


def _filter_by_shingle_overlap(
    node_shingles: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return ``node, n_bytes`` for nodes that overlap other components enough to form an edge."""
    shingles = node_shingles.select(
        "node", "family", explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("family") < F.max("family")).alias("is_shared")
    )
    node_sizes = node_shingles.select(
        "node", "n_bytes", size("shingles").alias("n_shingles")
    )
    # This is a lower bound: the required overlap is smallest when both texts have the same length.
    min_overlap = (1 - 2 * method.edit_share) * col("n_shingles")
    return (
        salted_join(
            shingles.drop("family"),
            shingle_flags.filter("is_shared"),
            "shingle",
            "left_semi",
        )
        .groupBy("node")
        .count()
        .join(node_sizes, "node")
        .filter(col("count") >= min_overlap - ROUNDING_TOLERANCE)
        .select("node", "n_bytes")
    )


def _build_neighbourhoods(candidates: DataFrame) -> DataFrame:
    """Group the nodes of cross-component buckets by each bucket's largest component (``centre``).

    Returns ``centre, node, family, n_bytes``. A large component and a similar node share many
    buckets, but only one neighbourhood.
    """
    largest_components = (
        candidates.groupBy("bucket", "family")
        .agg(F.sum("n_bytes").alias("n_bytes"))
        .groupBy("bucket")
        .agg(F.max(struct("n_bytes", "family"))["family"], F.count("*"))
        .toDF("bucket", "centre", "n_families")
    )
    members = salted_join(
        candidates, largest_components.filter("n_families > 1"), "bucket", "inner"
    )
    return members.select("centre", "node", "family", "n_bytes").distinct()


def _find_cross_component_edges(
    neighbourhoods: DataFrame, node_texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return pairs of components connected by similar nodes in the same neighbourhood.

    At most one component in a pair is the ``centre``, so only nodes outside it need to probe.
    Probes and targets are each hash-partitioned into blocks, and a tile pairs one probe block with
    one target block.
    """
    is_probe = col("family") != col("centre")
    block_counts = neighbourhoods.groupBy("centre").agg(
        ceil(F.sum(when(is_probe, col("n_bytes"))) / _BLOCK_BYTES).alias(
            "n_probe_blocks"
        ),
        ceil(F.sum("n_bytes") / _BLOCK_BYTES).alias("n_target_blocks"),
    )
    hot_keys = find_hot_keys(neighbourhoods, "centre", _TEXT_WEIGHT)
    members = salted_join(neighbourhoods, block_counts, "centre", "inner", hot_keys)

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return rows.select(
            "centre",
            "node",
            "family",
            lit(side == "probe").alias("is_probe"),
            pmod(xxhash64("node"), f"n_{side}_blocks").alias(f"{side}_block"),
            _explode_range(f"n_{other_side}_blocks").alias(f"{other_side}_block"),
        )

    return (
        assign_tiles(members.filter(is_probe), "probe", "target")
        .unionByName(assign_tiles(members, "target", "probe"))
        .join(node_texts, "node")
        .groupBy("centre", "probe_block", "target_block")
        .applyInArrow(lambda tile: _find_edges_in_tile(method, tile), _EDGE_SCHEMA)
    )


def _explode_range(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))


def _find_edges_in_tile(method: OrderMinHash, tile: pa.Table) -> pa.Table:
    row_shingles = method.shingles(Texts.of(tile["text"]))
    component_ids = tile["family"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    shingle_counts = np.array([len(shingles.labelled) for shingles in row_shingles])
    row_indices = np.repeat(np.arange(len(row_shingles)), shingle_counts)
    shingle_index = np.concatenate([shingles.labelled for shingles in row_shingles])
    order = np.flatnonzero(~is_probe[row_indices])
    order = order[np.argsort(shingle_index[order])]
    shingle_index, row_indices = shingle_index[order], row_indices[order]

    edges = set()
    for probe in np.flatnonzero(is_probe):
        starts, ends = (
            shingle_index.searchsorted(row_shingles[probe].labelled, side)
            for side in ("left", "right")
        )
        overlap = np.bincount(
            row_indices[concat_ranges(starts, ends - starts)],
            minlength=len(row_shingles),
        )
        is_candidate = overlap >= method.least_overlap(
            shingle_counts, shingle_counts[probe]
        )
        for target in np.flatnonzero(
            is_candidate & (component_ids != component_ids[probe])
        ):
            edge = tuple(sorted(component_ids[[probe, target]]))
            if edge not in edges and method.are_similar(
                row_shingles[probe], row_shingles[target]
            ):
                edges.add(edge)
    starts, second = np.array(list(edges), np.int64).reshape(-1, 2).T
    return pa.table({"first": starts, "second": second})
