"""Exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, VLDB 2021).

1. Prune: a shingle that is exclusive to one document contributes to no intersection. Documents with too many of
   these cannot reach the threshold and are excluded from the matrix. Identical sets are deduplicated.
2. Group: sets are sorted by their anchor, the smallest shingle shared with another set, which near-duplicates
   usually have in common, and split into groups of bounded size. The matrix stores each group's shingle union.
3. Probe: each set looks up its rarest shingles in the matrix. Those missing from a group's union give an upper
   bound on the overlap with every member of that group.
4. Verify: only groups whose bound reaches the threshold are compared. Each comparison is one matrix product that
   yields a link count and one spanning-forest edge per set, so the matching pairs are never materialised.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.llm.arrays import let
from curbflow.llm.batches import (
    chunk_by_weight,
    map_records,
    set_default_arrow_batch_size,
)
from curbflow.llm.corpus import row_key, to_utf8_bytes
from curbflow.llm.shingles import count_exclusive_shingles, shingle_set
from curbflow.llm.token_groups import GROUP_SCHEMA, TokenGroup, min_overlap
from curbflow.operators.components import connected_components
from curbflow.operators.frames import broadcast_if_small
from curbflow.scratch import checkpoint_to_parquet

SETS_PER_GROUP = 512
TOKENS_PER_GROUP = 1 << 17
_NUM_ANCHOR_CANDIDATES = 8
_EDGES_PER_TASK = 1_000_000


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    sets_per_group: int = SETS_PER_GROUP,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    A row's shingles are its distinct sequences of ``width`` words after ASCII lowercasing; a shorter text is one
    shingle. Two rows are linked if their Jaccard similarity is at least ``threshold``. ``n_links`` counts the other
    rows that a row is linked to, and ``component_id`` is the smallest id in its connected component, its own included.

    Null, empty and blank texts have no shingles and no links. Each row is compared by its own text, so duplicate rows
    are linked to each other, and ``component_id`` is null only if every id in the cluster is null. Empty input returns
    no rows. Shingles are compared by 64-bit hashes; there are no false negatives, regardless of ``sets_per_group``.
    """
    clusters = _build_clusters(docs, width, threshold, sets_per_group)
    return clusters.select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`cluster_near_duplicates` cluster, preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    canonical_keys = (
        _build_clusters(docs, width, threshold, SETS_PER_GROUP)
        .filter("key = first.key")
        .select("key")
    )
    rows = docs.select(row_key("doc_id").alias("key"), F.struct("*").alias("row"))
    return (
        rows.dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def _build_clusters(
    docs: DataFrame, width: int, min_similarity: float, sets_per_group: int
) -> DataFrame:
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the width at least 1."
        )
    set_default_arrow_batch_size(docs.sparkSession)
    rows = checkpoint_to_parquet(_add_shingles(docs, width, threshold))
    row_ref = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    candidates = rows.filter("digest IS NOT NULL")
    sets = checkpoint_to_parquet(
        candidates.groupBy("digest", "lowest")
        .agg(F.min(row_ref).alias("first"), F.count("*").alias("copies"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    groups = checkpoint_to_parquet(
        _group_sets(
            sets,
            candidates.select("digest", "shingles").dropDuplicates(["digest"]),
            sets_per_group,
        )
    )
    links = checkpoint_to_parquet(
        _verify_candidate_groups(
            groups, _find_candidate_groups(groups, threshold), threshold
        )
    )

    columns = ("doc_id", "key", "n_shingles")
    singletons = rows.filter("digest IS NULL").select(
        *columns, row_ref.alias("first"), F.lit(0).cast("long").alias("n_links")
    )
    return singletons.unionByName(
        candidates.join(_assign_set_clusters(sets, links), "digest").select(
            *columns, "first", "n_links"
        )
    )


def _add_shingles(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute each row's shingle count, plus the shingle set and its digest for rows that could have a match."""
    owner = F.coalesce("doc_id", F.lit(0)).cast("long").alias("owner")
    texts = docs.select(
        "doc_id", owner, row_key("doc_id").alias("key"), to_utf8_bytes("text")
    )
    # Exclusive shingle counts are ambiguous for rows that share an id, so those rows are never pruned.
    unique_owners = texts.groupBy("owner").count().filter("count = 1")
    exclusive_counts = checkpoint_to_parquet(
        count_exclusive_shingles(texts, width).join(unique_owners, "owner", "left_semi")
    )

    def compute_shingles(records: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, key, text, exclusive_count in records:
            shingles = shingle_set(text, width)
            size = len(shingles)
            if size and size - (exclusive_count or 0) >= min_overlap(size, threshold):
                packed = shingles.tobytes()
                yield doc_id, key, size, xxhash.xxh3_128_digest(packed), shingles[
                    :_NUM_ANCHOR_CANDIDATES
                ].tolist(), packed
            else:
                yield doc_id, key, size, None, None, None

    texts_with_counts = texts.join(
        broadcast_if_small(exclusive_counts, exclusive_counts.count()), "owner", "left"
    )
    schema = "doc_id long, key binary, n_shingles long, digest binary, lowest array<long>, shingles binary"
    return map_records(
        texts_with_counts.select("doc_id", "key", "text", "private"),
        compute_shingles,
        schema,
    )


def _group_sets(sets: DataFrame, shingles: DataFrame, sets_per_group: int) -> DataFrame:
    """Partition the sets into groups. Range partitioning spreads a skewed anchor across multiple tasks."""
    anchor_candidates = sets.select("set_id", F.explode("lowest").alias("anchor"))
    shared = checkpoint_to_parquet(
        anchor_candidates.groupBy("anchor").count().filter("count > 1")
    )
    anchors = (
        anchor_candidates.join(shared, "anchor", "left_semi")
        .groupBy("set_id")
        .agg(F.min("anchor").alias("anchor"))
    )
    anchor = F.coalesce("anchor", F.col("lowest")[0]).alias("anchor")
    anchored = sets.join(anchors, "set_id", "left").join(shingles, "digest")
    sort_keys = ("anchor", "lowest", "digest")
    sorted_sets = (
        anchored.withColumn("anchor", anchor)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    min_weight = TOKENS_PER_GROUP // sets_per_group

    def build_groups(records: Iterator[tuple]) -> Iterator[tuple]:
        for _, anchor_records in groupby(records, itemgetter(0)):
            members = (
                (set_id, copies, np.frombuffer(packed, np.int64))
                for _, set_id, copies, packed in anchor_records
            )
            for chunk in chunk_by_weight(
                members,
                TOKENS_PER_GROUP,
                lambda member: max(len(member[2]), min_weight),
            ):
                yield TokenGroup.of(*zip(*chunk)).as_record()

    return map_records(
        sorted_sets.select("anchor", "set_id", "copies", "shingles"),
        build_groups,
        GROUP_SCHEMA,
    )


def _find_candidate_groups(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each probing group (``asking``), its candidate ``group_id`` and its members to verify (``askers``)."""
    matrix = groups.select(
        "group_id", "size_classes", F.posexplode("tokens").alias("column", "token")
    )
    # Checkpoint the counts to separate the join from the aggregation, so that Spark can split skewed tokens.
    token_counts = checkpoint_to_parquet(
        matrix.groupBy("token").agg(F.count("*").alias("holders")).filter("holders > 1")
    )
    shared = checkpoint_to_parquet(matrix.join(token_counts, "token"))
    counts_by_group = shared.groupBy("group_id").agg(
        F.collect_list(F.struct("column", "holders")).alias("held")
    )

    def generate_probes(records: Iterator[tuple]) -> Iterator[tuple]:
        for group_id, body, columns, counts in records:
            group = TokenGroup.from_body(body)
            groups_per_token = np.ones(len(group.union), np.int64)
            groups_per_token[columns] = counts
            yield from (
                (group_id, *probe)
                for probe in group.probes(groups_per_token, threshold)
            )

    probes = map_records(
        groups.join(counts_by_group, "group_id").select(
            "group_id", "body", "held.column", "held.holders"
        ),
        generate_probes,
        "asking long, token long, size_classes array<int>, members array<int>, need int",
    )
    probes, entries = (
        df.withColumn("size_class", F.explode("size_classes"))
        for df in (probes, shared)
    )
    hits = probes.join(entries, ["token", "size_class"]).filter("asking < group_id")
    grouped_hits = hits.groupBy("asking", "group_id", "need").agg(
        F.flatten(F.collect_list("members")).alias("members")
    )
    probe_members = _filter_by_min_count(F.col("members"), F.col("need")).alias(
        "askers"
    )
    return grouped_hits.select("asking", "group_id", probe_members).filter(
        F.size("askers") > 0
    )


def _filter_by_min_count(values: Column, min_count: Column) -> Column:
    """Return the distinct values that occur at least ``min_count`` times in an array."""

    def filter_frequent(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, index: F.get(sorted_values, index + min_count - 1) == value,
        )

    return F.array_distinct(let(F.sort_array(values), filter_frequent))


def _verify_candidate_groups(
    groups: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare sets within and across groups, returning ``set_id``, a cluster ``leader`` and the linked row count."""
    bodies = groups.select("group_id", "body")
    group_pairs = candidates.join(bodies.toDF("asking", "own"), "asking").join(
        bodies, "group_id"
    )
    comparisons = group_pairs.select("own", "body", "askers").unionByName(
        bodies.select(F.col("body").alias("own")), allowMissingColumns=True
    )

    def compare_groups(records: Iterator[tuple]) -> Iterator[tuple]:
        for probe_body, candidate_body, probe_members in records:
            group = TokenGroup.from_body(probe_body)
            if candidate_body is not None:
                yield from group.links_to(
                    TokenGroup.from_body(candidate_body),
                    np.array(probe_members),
                    threshold,
                )
            elif len(group.members) > 1:
                yield from group.inner_links(threshold)

    return map_records(
        comparisons, compare_groups, "set_id long, leader long, links long"
    )


def _assign_set_clusters(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each set's ``digest``, the canonical row of its cluster (``first``) and its per-row ``n_links``."""
    edges = links.filter("set_id <> leader").selectExpr(
        "set_id AS node", "leader AS other"
    )
    components = connected_components(
        edges.coalesce(max(1, math.ceil(links.count() / _EDGES_PER_TASK)))
    )
    degrees = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    labelled = sets.join(
        components.toDF("set_id", "component").join(degrees, "set_id"), "set_id", "left"
    )
    labelled = checkpoint_to_parquet(
        labelled.selectExpr(
            "digest", "first", "component", "copies - 1 + nvl(links, 0) AS n_links"
        )
    )
    canonical_rows = checkpoint_to_parquet(
        labelled.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(F.min("first").alias("first"))
    )
    return labelled.filter("component IS NULL").unionByName(
        labelled.drop("first").join(canonical_rows, "component")
    )
