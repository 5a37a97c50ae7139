"""Tests for PII detection. All addresses, numbers and credentials are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curbflow.llm import boosting, queries
from curbflow.llm.pii import find_personal_data, train_detector
from curbflow.llm.pii_examples import generate_synthetic_examples
from curbflow.operators.frames import create_local_df
from tests.llm.rows import (
    EDGE_CASE_DOCUMENTS,
    PYTHON_OPERATORS,
    row_multiset,
    make_documents,
    get_physical_plan,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def detector(spark):
    return train_detector(generate_synthetic_examples(spark, queries.PII_EXAMPLE_COUNT))


def strict_by_hand(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card_number(value):
        doubled = [
            sum(divmod(2 * digit, 10)) for digit in extract_digits(value)[-2::-2]
        ]
        return (
            13 <= len(extract_digits(value)) <= 19
            and sum(extract_digits(value)[::-2] + doubled) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_strict_spans_match_reference_regexes(spark, detector):
    rng = random.Random(0)
    fragments = [
        *"..@@--+ ()_😀é\n",
        "a",
        "b.c",
        "1",
        "00",
        "255",
        "256",
        "1.2.3",
        "4111 1111 1111 1111",
        "+49 30 12345",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "0000255.0.0.1", "😀 x@y.z " * 1300]
    results = (
        find_personal_data(make_documents(spark, enumerate(texts)), detector)
        .sort("doc_id")
        .collect()
    )
    assert [[span[:3] for span in row.spans if span.strict] for row in results] == list(
        map(strict_by_hand, texts)
    )
    assert {span.kind for row in results for span in row.spans if span.strict} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_redaction_depends_on_context_and_format(spark, detector):
    redactions = {
        "😀 jo@mail.example, \ufeff10.0.0.1!": "😀 [EMAIL], \ufeff[IP]!",
        "write jo [at] mail [dot] org today": "write [EMAIL] today",
        "call (212) 555-0187 now": "call [PHONE] now",
        "Phone: 2125550187": "Phone: [PHONE]",
        "my SSN is 219-09-9999.": "my SSN is [SSN].",
        "cards 4111111111111111 5500005555555559": "cards [CARD] [CARD]",
        "pay DE89 3704 0044 0532 0130 00 soon": "pay [IBAN] soon",
        "seen at 2001:db8:85a3::7334 again": "seen at [IP] again",
        'token = "0f3a9c0b7d5e41aa82c6b1d09e7f3c55"': 'token = "[SECRET]"',
    }
    non_pii_texts = [
        "order number 2125550187 has shipped",
        "commit 0f3a9c0b7d5e41aa82c6b1d09e7f3c55",
        "on 2021-03-14 at 12:30:05, from 1999-2004, for 149.99",
        "ISBN 978-3-161-48410-0 is available at shop.example",
    ]
    expected = redactions | dict(zip(non_pii_texts, non_pii_texts))
    result_df = find_personal_data(
        make_documents(spark, enumerate(expected)), detector
    ).sort("doc_id")
    assert [row.redacted for row in result_df.collect()] == list(expected.values())


def test_accuracy_on_unseen_examples(spark, detector):
    examples = generate_synthetic_examples(spark, 1500, seed=1).collect()
    result_df = find_personal_data(
        make_documents(spark, enumerate(row.text for row in examples)), detector
    ).sort("doc_id")
    detections_by_label = {True: [], False: []}
    for example, row in zip(examples, result_df.collect()):
        if example.kind:
            detections_by_label[True].append(
                any(
                    s.start <= example.start and example.end <= s.end for s in row.spans
                )
            )
        else:
            detections_by_label[False].append(
                any(not span.strict for span in row.spans)
            )
    assert (
        np.mean(detections_by_label[True]) > 0.95
        and np.mean(detections_by_label[False]) < 0.05
    )


def test_handles_edge_cases_without_catastrophic_backtracking(spark, detector):
    adversarial_texts = [
        "1 " * 100_000,
        "a" * 300_000 + "@",
        "7" * 300_000,
        "a@b" + ".c" * 100_000,
        "+1" + "(" * 100_000 + "=",
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*enumerate(adversarial_texts), *EDGE_CASE_DOCUMENTS]),
        "spans redacted",
    )
    expected = [
        (doc_id, "[EMAIL]" if doc_id == 3 else text)
        for doc_id, text in enumerate(adversarial_texts)
    ]
    result_df = find_personal_data(docs_df, detector).select("doc_id", "redacted")
    assert row_multiset(result_df) == row_multiset(
        expected + [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_DOCUMENTS]
    )
    assert find_personal_data(make_documents(spark, []), detector).isEmpty()


def test_sql_tree_margins_match_numpy_and_calibrate_accurately(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 6, (6000, 3)).astype(float)
    probabilities = np.where((features[:, 0] > 1) & (features[:, 1] < 4), 0.9, 0.2)
    labels = rng.random(6000) < probabilities
    trees = boosting.fit_trees(features[:4000], labels[:4000], count=4, depth=2)
    margins = boosting.predict_margins(trees, features[4000:])
    features_df = create_local_df(
        spark, [[row] for row in features[4000:].tolist()], "features array<double>"
    )
    assert [
        row[0]
        for row in features_df.select(
            boosting.margin_column(trees, F.col("features"))
        ).collect()
    ] == list(margins)
    slope, intercept = boosting.fit_platt_scaling(margins, labels[4000:])
    assert 1 / (1 + np.exp(-slope * margins - intercept)) == pytest.approx(
        probabilities[4000:], abs=0.06
    )


def test_query_counts_and_hashes_strict_spans_in_single_scan(spark, corpus_dir):
    result_df = queries.personal_data(spark, str(corpus_dir))
    assert not any(
        name in get_physical_plan(result_df) for name in (*PYTHON_OPERATORS, "Exchange")
    )
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(corpus_dir / "documents.parquet").to_pylist()
    }
    for row in result_df.collect():
        strict_spans = strict_by_hand(texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in strict_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in strict_spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not texts
