"""Nearest-neighbour search by inner product, using one HNSW graph per shard and merging the per-shard results.

Vectors that are null, empty or zero, have a null or non-finite component or lack a ``vec_id`` are excluded from both
queries and candidates. A query only matches vectors of the same dimension, and never one with its own id. Rows are
deduplicated by id and vector, and queries that share an id share one result. Empty inputs produce no rows.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from curbflow.llm.batches import map_groups, group_round_robin, lengths_to_offsets
from curbflow.llm.hnsw import NO_NODE, Graph, build_graph, search_graph
from curbflow.scratch import checkpoint_to_parquet

VECTORS_PER_SHARD = 16_384
MIN_SHARDS = 4
QUERIES_PER_BLOCK = 8192

_INDEX_SCHEMA = (
    "shard int, dimensions int, vectors binary, layer_sizes array<int>, neighbours array<int>, "
    "ids array<long>, id_offsets array<long>"
)

ShardSearchFn = Callable[[Graph, np.ndarray, np.ndarray], np.ndarray]


def build_index(
    vectors: DataFrame,
    degree: int = 16,
    beam: int = 80,
    vectors_per_shard: int = VECTORS_PER_SHARD,
) -> DataFrame:
    """Build an index over ``vectors``. The result has one row per shard and can be saved as Parquet and reloaded.

    Rows are hash-partitioned into shards, so clusters and duplicate vectors do not cause skew. Identical vectors in a
    shard share one node, whose ``ids`` lie between consecutive ``id_offsets``. ``neighbours`` is the flat adjacency
    array used by :mod:`curbflow.llm.hnsw`.
    """
    num_shards = max(MIN_SHARDS, math.ceil(vectors.count() / vectors_per_shard))
    sharded_df = _filter_valid_vectors(vectors).withColumn(
        "shard", F.pmod(F.hash("vec_id", "embedding"), F.lit(num_shards))
    )
    by_shard = group_round_robin(sharded_df, num_shards, "shard", "dimensions")
    return checkpoint_to_parquet(
        map_groups(by_shard, partial(_build_shard, degree, beam), _INDEX_SCHEMA)
    )


def search(index: DataFrame, queries: DataFrame, k: int, beam: int = 256) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Scores are exact inner products in double precision, and ties go to the smaller id. A wider ``beam`` improves
    recall; a shard no larger than the beam is searched exactly.
    """
    return _search_and_merge_shards(
        index, queries, k, partial(search_graph, beam=max(beam, k + 1))
    )


def exact_search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return the ground truth for :func:`search` by comparing blocks of queries with every vector in every shard."""

    def get_all_nodes(
        graph: Graph, vectors: np.ndarray, query_block: np.ndarray
    ) -> np.ndarray:
        return np.broadcast_to(
            np.arange(len(vectors)), (len(query_block), len(vectors))
        )

    return _search_and_merge_shards(index, queries, k, get_all_nodes)


def compute_recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of neighbours in ``exact_df`` that appear in ``approx_df``, or 1 if ``exact_df`` is empty."""
    joined_df = exact_df.join(
        approx_df.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    hits, total = joined_df.agg(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = typed_df.filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_df.distinct().withColumn("dimensions", F.size("embedding"))


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(rows.num_rows, -1)


def _build_shard(degree: int, beam: int, rows: pa.Table) -> list:
    unique_vectors, inverse = np.unique(
        _to_embedding_matrix(rows), axis=0, return_inverse=True
    )
    order = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[order]
    nodes = np.argsort(order)[inverse.ravel()]
    ids = rows["vec_id"].to_numpy()
    graph = build_graph(vectors, degree, beam)
    arrays = (
        vectors.tobytes(),
        *graph,
        ids[np.lexsort((ids, nodes))],
        lengths_to_offsets(np.bincount(nodes)),
    )
    return [rows["shard"][:1], rows["dimensions"][:1], *([array] for array in arrays)]


def _search_and_merge_shards(
    index: DataFrame, queries: DataFrame, k: int, search_fn: ShardSearchFn
) -> DataFrame:
    num_blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    blocks_df = _filter_valid_vectors(queries).withColumn(
        "block", F.pmod(F.hash("vec_id", "embedding"), F.lit(num_blocks))
    )
    blocks_df = blocks_df.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(last_shard)))
    )
    shards_df = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        empty = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        results = (
            _nearest_in_shard(shard, block, k, search_fn)
            if shard.num_rows and block.num_rows
            else []
        )
        return pa.table(
            list(map(np.concatenate, zip(empty, *results))),
            names=["query_id", "vec_id", "score"],
        )

    def group_by_shard_and_block(df: DataFrame) -> GroupedData:
        keyed_df = df.withColumn(
            "meeting", F.col("shard") * num_blocks + F.col("block")
        )
        return group_round_robin(
            keyed_df, (last_shard + 1) * num_blocks, "meeting", "dimensions"
        )

    cogrouped = group_by_shard_and_block(shards_df).cogroup(
        group_by_shard_and_block(blocks_df)
    )
    candidates_df = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _nearest_in_shard(
    shard: pa.Table, block: pa.Table, k: int, search_fn: ShardSearchFn
) -> list[tuple]:
    layer_sizes, neighbours, ids, offsets = (
        pc.list_flatten(shard[name]).to_numpy()
        for name in ("layer_sizes", "neighbours", "ids", "id_offsets")
    )
    queries = _to_embedding_matrix(block)
    vectors = np.frombuffer(shard["vectors"][0].as_py()).reshape(-1, queries.shape[1])
    results = []
    candidate_nodes = search_fn(Graph(layer_sizes, neighbours), vectors, queries)
    for query_id, query, nodes in zip(
        block["vec_id"].to_numpy(), queries, candidate_nodes
    ):
        nodes = nodes[nodes != NO_NODE]
        # Ties go to the smaller id, so k ids per node suffice, plus one in case the query's own id is among them.
        counts = np.minimum(offsets[nodes + 1] - offsets[nodes], k + 1)
        vec_ids = ids[
            np.repeat(offsets[nodes] - lengths_to_offsets(counts)[:-1], counts)
            + np.arange(counts.sum())
        ]
        scores = np.repeat((vectors[nodes] * query).sum(axis=1), counts)
        order = np.lexsort((vec_ids, -scores))
        order = order[vec_ids[order] != query_id][:k]
        results.append((np.full(len(order), query_id), vec_ids[order], scores[order]))
    return results
