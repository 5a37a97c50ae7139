"""Build word shingle sets and count the shingles exclusive to each document."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.llm.batches import (
    chunk_by_weight,
    map_batches,
    map_groups,
    group_round_robin,
    lengths_to_offsets,
    iter_records,
)

TEXT_BYTES_PER_BUCKET = 16 << 20
_SHINGLES_PER_CHUNK = 1 << 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    width = max(1, min(width, len(word_hashes)))
    num_shingles = len(word_hashes) - width + 1
    shingles = word_hashes[:num_shingles]
    for shift in range(1, width):
        shingles = (
            shingles * _ODD_MULTIPLIER + word_hashes[shift : shift + num_shingles]
        )
    shingles = np.sort(shingles.view(np.int64))
    return shingles[_run_start_mask(shingles)[:-1]]


def count_exclusive_shingles(
    texts: DataFrame, width: int, bucket_bytes: int = TEXT_BYTES_PER_BUCKET
) -> DataFrame:
    """Count the shingles that occur in only one row's binary ``text``, summed per ``owner`` as ``private``.

    Shingles are hash-partitioned into buckets of bounded size. They are shuffled as arrays of 32-bit fingerprints
    (the remaining hash bits), so the shuffle is about as large as the compressed text. Collisions can only cause
    undercounting. A shingle repeated within a chunk of rows is emitted once, without owners, so frequent shingles
    don't skew the buckets.
    """
    text_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(1, math.ceil(text_bytes / bucket_bytes))
    bucketed_shingles = map_batches(
        texts.select("owner", "text"),
        partial(_partition_shingles, width, buckets),
        "bucket int, tails array<int>, owners array<long>",
    )
    partial_counts = map_groups(
        group_round_robin(bucketed_shingles, buckets, "bucket"),
        partial(_count_exclusive, buckets),
        "bucket int, owners array<long>, counts array<int>",
    )
    return map_groups(
        group_round_robin(partial_counts, buckets, "bucket"),
        _sum_by_owner,
        "owner long, private long",
    )


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor, with a trailing True sentinel."""
    is_run_start = np.ones(len(sorted_values) + 1, bool)
    is_run_start[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def _find_singletons_and_duplicates(
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values that occur exactly once, and one index for each duplicated value."""
    order = np.argsort(values)
    is_run_start = _run_start_mask(values[order])
    is_singleton = np.empty(len(values), bool)
    is_singleton[order] = is_run_start[:-1] & is_run_start[1:]
    return is_singleton, order[is_run_start[:-1] & ~is_run_start[1:]]


def _group_by_bucket(bucket_ids: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """Return the distinct bucket ids, followed by each column's values collected into one list per bucket."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    distinct_buckets, lengths = np.unique(bucket_ids, return_counts=True)
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    return [
        pa.array(distinct_buckets),
        *(pa.ListArray.from_arrays(offsets, column[order]) for column in columns),
    ]


def _flatten(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _partition_shingles(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    shingle_sets = (
        (owner, shingle_set(text, width)) for owner, text in iter_records(batches)
    )
    for chunk in chunk_by_weight(
        shingle_sets, _SHINGLES_PER_CHUNK, lambda record: len(record[1]) + 16
    ):
        shingles = np.concatenate([hashes for _, hashes in chunk])
        owners = np.repeat(
            [owner for owner, _ in chunk], [len(hashes) for _, hashes in chunk]
        )
        bucket_ids = (shingles >> 32) % buckets
        fingerprints = shingles.astype(np.int32)
        is_singleton, duplicate_indices = _find_singletons_and_duplicates(shingles)
        yield _group_by_bucket(
            bucket_ids[is_singleton], fingerprints[is_singleton], owners[is_singleton]
        )
        distinct_buckets, duplicates = _group_by_bucket(
            bucket_ids[duplicate_indices], fingerprints[duplicate_indices]
        )
        yield [distinct_buckets, duplicates, [None] * len(distinct_buckets)]


def _count_exclusive(buckets: int, dealt: pa.Table) -> list[pa.Array]:
    has_owners = pc.is_valid(dealt["owners"])
    fingerprints = np.concatenate(
        [
            _flatten(dealt["tails"].filter(has_owners)),
            _flatten(dealt["tails"].filter(pc.invert(has_owners))),
        ]
    )
    is_singleton, _ = _find_singletons_and_duplicates(fingerprints)
    owners = _flatten(dealt["owners"])
    owners, counts = np.unique(owners[is_singleton[: len(owners)]], return_counts=True)
    owner_hashes = (owners.view(np.uint64) * _ODD_MULTIPLIER >> np.uint64(32)).astype(
        np.int64
    )
    return _group_by_bucket(owner_hashes % buckets, owners, counts.astype(np.int32))


def _sum_by_owner(counted: pa.Table) -> tuple:
    counts = pa.table(
        {name: pc.list_flatten(counted[name]) for name in ("owners", "counts")}
    )
    sums = counts.group_by("owners", use_threads=False).aggregate([("counts", "sum")])
    return sums["owners"], sums["counts_sum"]
