"""Tests for the GRU language model and its unigram baseline."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbflow.llm import gru, queries
from curbflow.llm.language_model import score_documents
from tests.llm.gradients import assert_gradients
from tests.llm.rows import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    prose,
    with_conflicting_columns,
)

SYMBOLS = gru.WORD_SYMBOLS + 3


@pytest.fixture
def weights():
    rng = np.random.default_rng(0)
    initial_weights = gru.init_weights(rng.integers(1, 50, SYMBOLS), 6, 0)
    return {
        name: array + rng.normal(0, 0.3, array.shape)
        for name, array in initial_weights.items()
    }


def reference_log_probability(weights, symbols):
    """Compute a document's log probability using the standard GRU equations."""
    state, log_prob = np.zeros(6), 0.0
    for prev_symbol, symbol in itertools.pairwise([gru.END_SYMBOL, *symbols.tolist()]):
        input_proj = weights["inputs"][:, prev_symbol]
        hidden_proj = state @ weights["recurrent"]
        update, reset = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        factors = [("class", 0, symbol - gru.WORD_SYMBOLS + gru.WORD_CLASSES)]
        if symbol < gru.WORD_SYMBOLS:
            factors = [
                ("class", 0, symbol // gru.CLASS_SIZE),
                ("word", *divmod(symbol, gru.CLASS_SIZE)),
            ]
        for layer, table_index, target in factors:
            logits = (
                state @ weights[f"{layer}_output"][table_index]
                + weights[f"{layer}_bias"][table_index]
            )
            log_prob += logits[target] - np.logaddexp.reduce(logits)
    return log_prob


def test_hidden_state_persists_within_documents_and_resets_between_them(weights):
    rng = np.random.default_rng(1)
    sequences = [
        np.append(rng.integers(1, SYMBOLS, length), gru.END_SYMBOL)
        for length in (5000, 0, 1, 17, *[3] * 300)
    ]
    assert gru.compute_log_likelihoods(weights, sequences) == pytest.approx(
        [reference_log_probability(weights, seq) for seq in sequences]
    )


def test_backpropagation_matches_numerical_gradients(weights):
    sequences = [np.array(seq) for seq in ([5, 40, 1025, 5, 0], [33, 0], [1026, 5, 0])]
    targets = np.concatenate(sequences).reshape(2, 5).T
    _, gradients = gru.compute_gradients(
        weights, np.ones((2, 6)), np.roll(targets, 1, axis=0), targets
    )
    assert_gradients(
        lambda: -sum(reference_log_probability(weights, seq) for seq in sequences),
        weights,
        gradients,
    )


def test_counts_and_baseline_scores_match_reference_for_in_memory_and_joined_vocabulary(
    spark,
):
    rows = [(i, prose(150, i, 30_000), "web") for i in range(200)] + EDGE_CASE_DOCUMENTS
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "row word count held_out score symbols"
    )
    scores = score_documents(
        docs_df, F.col("doc_id") % 4 == 0, tokens_per_shard=15_000, listed_words=1100
    ).collect()

    tokenized_docs = [
        (
            i,
            i is not None and i % 4 == 0,
            [*(text or "").encode().lower().split(), None],
        )
        for i, text, _ in rows
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens),)
        for doc_id, held_out, tokens in tokenized_docs
    ]
    assert len(scores) == len(expected) and all(
        -math.inf < row.score < 0 for row in scores
    )
    for actual_row, expected_row in zip(
        sorted((row[:6] for row in scores), key=str), sorted(expected, key=str)
    ):
        assert actual_row == pytest.approx(expected_row)

    in_memory_scores = score_documents(
        docs_df.repartition(5), F.col("doc_id") % 4 == 0, tokens_per_shard=15_000
    ).collect()
    assert sorted(row.score for row in in_memory_scores) == pytest.approx(
        sorted(row.score for row in scores), rel=1e-4
    )


def test_model_learns_word_order(spark):
    cycle = "red green blue black white grey".split()
    train_rows = [(i, " ".join(cycle * (3 + i % 5))) for i in range(2, 400)]
    held_out_rows = [(0, " ".join(cycle * 5)), (1, " ".join(cycle[::-1] * 5))]
    ordered_row, reversed_row = (
        score_documents(
            make_documents(spark, train_rows + held_out_rows), F.col("doc_id") < 2
        )
        .sort("doc_id")
        .head(2)
    )
    assert ordered_row.base_score == pytest.approx(reversed_row.base_score)
    assert (
        ordered_row.score > ordered_row.base_score / 5
        and reversed_row.score < reversed_row.base_score
    )


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    (row,) = score_documents(
        make_documents(spark, [(1, "two words")]), F.lit(True)
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0) and -math.inf < row.score < 0
    assert score_documents(make_documents(spark, [])).isEmpty()


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, corpus_dir):
    held_out_df = queries.language_model_scores(spark, str(corpus_dir)).filter(
        "held_out"
    )
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.2
    )
