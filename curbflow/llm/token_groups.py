"""One row of a token-group matrix: a bounded group of sets, stored as their union plus per-member indices into it."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from curbflow.llm.batches import lengths_to_offsets

GROUP_SCHEMA = "group_id long, tokens array<long>, size_classes array<int>, body binary"

# A query probes this many tokens beyond its allowed misses, so a few chance matches don't make a group a candidate.
EXTRA_PROBES = 6
_COLUMNS_PER_PRODUCT = 8192


def min_overlap(size: int | np.ndarray, threshold: Fraction) -> int | np.ndarray:
    """Return the minimum number of tokens a set must share with another to reach the Jaccard ``threshold``."""
    return -(-size * threshold.numerator // threshold.denominator)


class TokenGroup(NamedTuple):
    members: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    columns: np.ndarray  # Indices into the union, concatenated in member order.

    @classmethod
    def of(
        cls,
        members: Sequence[int],
        copies: Sequence[int],
        token_sets: Sequence[np.ndarray],
    ) -> TokenGroup:
        union, columns = np.unique(np.concatenate(token_sets), return_inverse=True)
        return cls(
            np.array(members),
            np.array(copies),
            np.array(list(map(len, token_sets))),
            union,
            columns,
        )

    @classmethod
    def from_body(cls, body: bytes) -> TokenGroup:
        num_members, union_size = np.frombuffer(body, np.int64, 2)
        int64_fields = np.frombuffer(body, np.int64, 2 + 3 * num_members + union_size)
        deltas = np.frombuffer(zlib.decompress(body[int64_fields.nbytes :]), np.int32)
        return cls(
            *np.split(
                int64_fields[2:], [num_members, 2 * num_members, 3 * num_members]
            ),
            deltas.cumsum(),
        )

    def as_record(self) -> tuple:
        """Serialize to a ``GROUP_SCHEMA`` row. Near-duplicates have similar index deltas, which compress well."""
        shape = len(self.members), len(self.union)
        int64_fields = np.concatenate(
            [shape, self.members, self.copies, self.sizes, self.union]
        )
        compressed_deltas = zlib.compress(
            np.diff(self.columns, prepend=0).astype(np.int32), 1
        )
        size_classes = sorted({int(size).bit_length() for size in self.sizes})
        return (
            int(self.members[0]),
            self.union,
            size_classes,
            int64_fields.tobytes() + compressed_deltas,
        )

    def probes(self, frequencies: np.ndarray, threshold: Fraction) -> Iterator[tuple]:
        """Select each member's rarest tokens for prefix filtering.

        ``frequencies`` is the number of groups containing each token of the union. A member probes ``min_hits`` more
        tokens than its allowed misses, so only a group with at least ``min_hits`` of them can contain a match. Yields
        the token, the candidate size classes, the indices of the members that probe it, and ``min_hits``.
        """
        min_overlaps = min_overlap(self.sizes, threshold)
        min_hits = int(min(EXTRA_PROBES, min_overlaps.min()))
        members_by_column: dict[int, list[int]] = {}
        for member, columns in enumerate(
            np.split(self.columns, lengths_to_offsets(self.sizes)[1:-1])
        ):
            prefix = columns[
                np.argsort(frequencies[columns], kind="stable")[
                    : len(columns) - min_overlaps[member] + min_hits
                ]
            ]
            shared_columns = prefix[frequencies[prefix] > 1]
            if len(shared_columns) >= min_hits:
                for column in shared_columns.tolist():
                    members_by_column.setdefault(column, []).append(member)
        min_classes = [int(size).bit_length() for size in min_overlaps]
        max_classes = [int(int(size) / threshold).bit_length() for size in self.sizes]
        for column, members in members_by_column.items():
            size_classes = range(
                min(min_classes[member] for member in members),
                max(max_classes[member] for member in members) + 1,
            )
            yield int(self.union[column]), list(size_classes), members, min_hits

    def inner_links(self, threshold: Fraction) -> Iterator[tuple]:
        """Yield (member id, minimum reachable id, linked row count) for each member with a match in this group."""
        shared_columns = np.flatnonzero(np.bincount(self.columns) > 1)
        member_indices = np.arange(len(self.members))
        adjacency = self._linked(
            member_indices, shared_columns, self, shared_columns, threshold
        )
        np.fill_diagonal(adjacency, True)
        component_ids, _ = _min_reachable_ids(adjacency, self.members)
        return _linked_member_rows(
            self.members, component_ids, adjacency @ self.copies - self.copies
        )

    def links_to(
        self, other: TokenGroup, query_indices: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple]:
        """Match members at ``query_indices`` against ``other``, yielding :meth:`inner_links`-style rows for both sides."""
        _, self_columns, other_columns = np.intersect1d(
            self.union, other.union, assume_unique=True, return_indices=True
        )
        max_overlaps = np.add.reduceat(
            np.isin(self.columns, self_columns), lengths_to_offsets(self.sizes)[:-1]
        )
        query_indices = query_indices[
            (max_overlaps >= min_overlap(self.sizes, threshold))[query_indices]
        ]
        if len(query_indices):
            adjacency = self._linked(
                query_indices, self_columns, other, other_columns, threshold
            )
            self_component_ids, other_component_ids = _min_reachable_ids(
                adjacency, self.members[query_indices]
            )
            yield from _linked_member_rows(
                self.members[query_indices],
                self_component_ids,
                adjacency @ other.copies,
            )
            yield from _linked_member_rows(
                other.members,
                other_component_ids,
                self.copies[query_indices] @ adjacency,
            )

    def _linked(
        self,
        query_indices: np.ndarray,
        self_columns: np.ndarray,
        other: TokenGroup,
        other_columns: np.ndarray,
        threshold: Fraction,
    ) -> np.ndarray:
        overlaps = np.zeros((len(query_indices), len(other.members)), np.int64)
        for start in range(0, len(self_columns), _COLUMNS_PER_PRODUCT):
            block = slice(start, start + _COLUMNS_PER_PRODUCT)
            overlaps += (
                self._holds(self_columns[block])[query_indices]
                @ other._holds(other_columns[block]).T
            ).astype(np.int64)
        union_sizes = self.sizes[query_indices, None] + other.sizes - overlaps
        return overlaps * threshold.denominator >= union_sizes * threshold.numerator

    def _holds(self, union_indices: np.ndarray) -> np.ndarray:
        """Build the binary member-by-token incidence matrix for the tokens at ``union_indices``."""
        column_map = np.full(len(self.union), len(union_indices))
        column_map[union_indices] = np.arange(len(union_indices))
        incidence = np.zeros((len(self.members), len(union_indices) + 1), np.float32)
        incidence[
            np.repeat(np.arange(len(self.members)), self.sizes),
            column_map[self.columns],
        ] = 1
        return incidence[:, :-1]


def _min_reachable_ids(
    adjacency: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the minimum row id reachable from each row and column of an adjacency matrix by label propagation."""
    sentinel = np.iinfo(np.int64).max
    while True:
        column_ids = np.where(adjacency, row_ids[:, None], sentinel).min(axis=0)
        next_row_ids = np.minimum(
            row_ids, np.where(adjacency, column_ids, sentinel).min(axis=1)
        )
        if (next_row_ids == row_ids).all():
            return row_ids, column_ids
        row_ids = next_row_ids


def _linked_member_rows(
    members: np.ndarray, component_ids: np.ndarray, link_counts: np.ndarray
) -> Iterator[tuple]:
    return map(
        tuple,
        np.column_stack([members, component_ids, link_counts])[
            link_counts > 0
        ].tolist(),
    )
