"""Tests for source mixing with dependent rounding."""

from collections import Counter

import pytest

from curbflow.llm import queries
from curbflow.llm.mixing import mix_sources, plan_mix, compute_source_targets
from curbflow.operators.frames import create_local_df
from tests.llm.rows import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    make_documents,
    with_conflicting_columns,
)


def reference_targets(sizes, weights, budget, max_copies):
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        shares = {
            source: remaining_budget * weight / (sum(uncapped_weights.values()) or 1)
            for source, weight in uncapped_weights.items()
        }
        capped_targets = {
            source: max_copies * sizes[source]
            for source in uncapped_weights
            if shares[source] > max_copies * sizes[source]
        }
        if not capped_targets:
            return targets | shares
        targets, remaining_budget = targets | capped_targets, remaining_budget - sum(
            capped_targets.values()
        )


def assert_meets_targets(plan, budget=1.5, weight_cycle=(3, 1, 2)):
    sizes = Counter()
    sampled_sizes = Counter()
    max_unit_sizes = Counter()
    for row, count in Counter(plan).items():
        assert row.taken in (0, row.size, 2 * row.size)
        sizes[row.source] += row.size * count
        sampled_sizes[row.source] += row.taken * count
        max_unit_sizes[row.source] = max(max_unit_sizes[row.source], row.size * count)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes,
        {s: weight_cycle[n % len(weight_cycle)] for n, s in enumerate(sorted_sources)},
        budget,
        2,
    )
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert {row.source: row.source_size for row in plan} == sizes
    assert all(
        abs(sampled_sizes[source] - targets[source])
        <= max_unit_sizes[source] / 2 + 1e-6
        for source in sizes
    )


@pytest.mark.parametrize("budget", [0.0, 0.4, 1.5, 1.9, 5.0])
def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark, budget):
    sizes = {"a": 10, "b": 1000, "c": 0, "d": 300, "unnamed": 50, None: 120}
    weights = {"a": 3, "b": 1, "c": 2, "d": 3, None: 1}
    sources_df = create_local_df(
        spark, sizes.items(), "source string, source_size long"
    )
    targets = {
        row.source: row.target
        for row in compute_source_targets(sources_df, weights, budget, 2).collect()
    }
    assert targets == pytest.approx(
        reference_targets(sizes, weights | {"unnamed": 0}, budget, 2)
    )


def test_deep_rounding_tree_meets_targets_regardless_of_partitioning(spark):
    rows = [
        (n, "w " * (1 + n * n % 97), "hot" if n % 3 else "Zaé😀\uffff"[n % 5])
        for n in range(600)
    ] + EDGE_CASE_DOCUMENTS
    plans = [
        plan_mix(
            make_documents(spark, rows, num_partitions), (3, 1, 2), 1.5, fan_in=8
        ).collect()
        for num_partitions in (1, 7)
    ]
    assert row_multiset(plans[0]) == row_multiset(plans[1])
    assert row_multiset(row[:2] for row in plans[0]) == row_multiset(
        (row[0], len((row[1] or "").encode().split())) for row in rows
    )
    assert_meets_targets(plans[0])


def test_sampling_rate_is_independent_of_document_length(spark):
    docs_df = make_documents(
        spark, [(i, "w " * (1, 7, 60)[i % 3]) for i in range(12_000)]
    )
    rates = plan_mix(docs_df, [1], budget=1.3).groupBy("size").avg("copies").collect()
    assert [rate for _, rate in rates] == pytest.approx([1.3] * 3, abs=0.025)


def test_output_matches_planned_copy_counts(spark):
    rows = [
        (i, "w " * (1 + i % 9), "ab"[i % 2]) for i in range(80)
    ] + EDGE_CASE_DOCUMENTS[:-2]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "unit row copies repeat size mass"
    )
    weights = {"a": 1, "b": 4, "odd": 9, None: 9}
    mixed_df = mix_sources(docs_df, weights)
    expected = [
        (row.doc_id, row.source)
        for row in plan_mix(docs_df, weights).collect()
        for _ in range(row.copies)
    ]
    assert mixed_df.columns == docs_df.columns and set(row_multiset(mixed_df)) < set(
        row_multiset(docs_df)
    )
    assert row_multiset(mixed_df.select("doc_id", "source")) == row_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(make_documents(spark, []), [1]).isEmpty()


def test_query_meets_all_source_targets(spark, corpus_dir):
    assert_meets_targets(queries.source_mix(spark, str(corpus_dir)).collect())
