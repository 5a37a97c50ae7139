"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from curbflow.llm import queries
from curbflow.llm.definitions import NEAR_DUPLICATE_CLUSTERS_SQL
from curbflow.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from curbflow.llm.shingles import count_exclusive_shingles
from tests.comparison import assert_same_rows
from tests.llm.rows import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    run_reference_sql,
    make_documents,
    prose,
    with_conflicting_columns,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def reference_classes(rows, width, threshold):
    shingle_sets = [shingles(row[1], width) for row in rows]
    min_similarity = Fraction(str(threshold))

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and overlap >= min_similarity * (len(a) + len(b) - overlap)

    neighbours = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if j != i and is_similar(left, right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    for i, row in enumerate(rows):
        visited, stack = {i}, [i]
        while stack:
            unvisited = set(neighbours[stack.pop()]) - visited
            visited, stack = visited | unvisited, stack + list(unvisited)
        min_doc_id = min(
            (rows[j][0] for j in visited if rows[j][0] is not None), default=None
        )
        yield row[0], len(shingle_sets[i]), min_doc_id, len(neighbours[i])


def make_near_duplicate_texts():
    """Generate groups of texts by successive random edits, including one large group and a widely shared passage."""
    rng, texts = random.Random(0), []
    for group_id in range(45):
        shared_passage = prose(40, "shared").split() if group_id % 3 == 0 else []
        variants = [
            prose(rng.choice((2, 6, 30, 62, 130)), group_id).split() + shared_passage
        ]
        for _ in range(150 if group_id == 3 else rng.randrange(8)):
            words = list(rng.choice(variants))
            position = rng.choice((0, len(words), rng.randrange(len(words) + 1)))
            words[position : position + rng.randrange(3)] = (
                prose(rng.randrange(3), rng.random()).upper().split()
            )
            variants.append(words)
        texts += map(" ".join, variants)
    return [
        (doc_id, text, "web")
        for doc_id, text in zip(rng.sample(range(2000), len(texts)), texts)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "sets_per_group"), [(3, 0.9, 512), (5, 0.8, 4), (1, 0.5, 1)]
)
def test_clusters_and_link_counts_match_reference(
    spark, width, threshold, sets_per_group
):
    rows = (
        make_near_duplicate_texts()
        + EDGE_CASE_DOCUMENTS
        + [(9010, EDGE_CASE_DOCUMENTS[-1][1] + " and more", "odd")]
    )
    clusters_df = cluster_near_duplicates(
        make_documents(spark, rows), width, threshold, sets_per_group
    )
    assert row_multiset(clusters_df) == row_multiset(
        reference_classes(rows, width, threshold)
    )


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_cluster(spark):
    words = [f"w{i}" for i in range(30)]
    chain = [
        (5, " ".join(words[:20])),
        (4, " ".join(words[:24])),
        (6, " ".join(words[:29])),
        (7, " ".join(words[:16])),
    ]
    rows = chain + [
        (1, "alone"),
        (1, "alone"),
        (2, ""),
        (3, None),
        (None, "nameless"),
        (None, "NAMELESS"),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "key row owner private first digest"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and set(
        row_multiset(deduplicated_df)
    ) < set(row_multiset(docs_df))
    assert row_multiset(deduplicated_df.select("doc_id")) == row_multiset(
        [[4], [7], [1], [2], [3], [None]]
    )


def test_counts_exclusive_shingles_across_many_buckets(spark):
    rows = make_near_duplicate_texts()
    doc_frequency = Counter(
        shingle for _, text, _ in rows for shingle in shingles(text, 3)
    )
    expected = Counter(
        doc_id
        for doc_id, text, _ in rows
        for shingle in shingles(text, 3)
        if doc_frequency[shingle] == 1
    )
    texts_df = make_documents(spark, rows).selectExpr(
        "doc_id AS owner", "binary(text) AS text"
    )
    assert (
        dict(count_exclusive_shingles(texts_df, 3, bucket_bytes=700).collect())
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_documents(spark, rows):
    assert row_multiset(
        cluster_near_duplicates(make_documents(spark, rows))
    ) == row_multiset((doc_id, 0, doc_id, 0) for doc_id, _ in rows)


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_reference_sql(NEAR_DUPLICATE_CLUSTERS_SQL, corpus_dir)
    assert_same_rows(queries.near_duplicate_classes(spark, str(corpus_dir)), expected)
