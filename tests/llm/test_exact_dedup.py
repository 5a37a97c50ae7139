"""Tests for sort-based exact deduplication of document content."""

import hashlib
from collections import defaultdict

import pytest

from curbflow.llm import exact_dedup, queries
from curbflow.llm.__main__ import main
from curbflow.llm.definitions import EXACT_DUPLICATES_SQL
from curbflow.llm.exact_dedup import (
    case_and_space_folded,
    drop_exact_duplicates,
    mark_duplicates,
)
from tests.comparison import assert_same_rows
from tests.llm.rows import (
    EDGE_CASE_DOCUMENTS,
    PYTHON_OPERATORS,
    row_multiset,
    run_reference_sql,
    make_documents,
    get_physical_plan,
    with_conflicting_columns,
)

COMMON_PREFIX = "All of these begin with the very same words, "
SKEWED_DOCUMENTS = [
    (doc_id, COMMON_PREFIX + ("copy" if doc_id % 3 == 0 else str(doc_id % 700)), "web")
    for doc_id in range(3000)
]


def reference_duplicate_groups(rows, select_keep_id):
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = select_keep_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for position, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), position == ids.index(
                keep_id
            ), hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_marks_duplicate_groups_across_range_boundaries(spark, keep, best):
    rows = SKEWED_DOCUMENTS + EDGE_CASE_DOCUMENTS + [(1, "x" * 199_999 + "y", None)]
    assert row_multiset(
        mark_duplicates(make_documents(spark, rows), keep=keep)
    ) == row_multiset(reference_duplicate_groups(rows, best))


def test_large_groups_and_common_prefixes_do_not_skew_ranges(spark):
    df = make_documents(spark, SKEWED_DOCUMENTS).selectExpr(
        "doc_id", "binary(text) AS content"
    )
    range_counts = (
        exact_dedup._assign_ranges(df, exact_dedup._sample_range_boundaries(df))
        .groupBy("range")
        .count()
    )
    assert (
        max(row["count"] for row in range_counts.collect()) < len(SKEWED_DOCUMENTS) / 20
    )


def test_deduplication_preserves_original_columns_and_values(spark):
    rows = [
        (3, "Same  Words"),
        (2, " same\u00a0words"),
        (7, "plain"),
        (7, "plain"),
        (5, None),
        (6, ""),
        (None, "new"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "content rest row range kept keep_id cut whole"
    )
    deduplicated_df = drop_exact_duplicates(docs, case_and_space_folded)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df) == row_multiset(
        docs.filter("doc_id IS NULL OR doc_id IN (2, 5, 7)").distinct()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_sql_without_python_operators(spark, corpus_dir):
    result = queries.exact_copies(spark, str(corpus_dir))
    assert not any(name in get_physical_plan(result) for name in PYTHON_OPERATORS)
    assert_same_rows(result, run_reference_sql(EXACT_DUPLICATES_SQL, corpus_dir))


def test_cli_writes_full_result(spark, tmp_path):
    make_documents(spark, [(1, "a"), (2, "a")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["exact_copies", str(tmp_path), f"{tmp_path}/result"])
    assert row_multiset(
        spark.read.parquet(f"{tmp_path}/result").select("doc_id", "kept")
    ) == row_multiset([(1, False), (2, True)])
