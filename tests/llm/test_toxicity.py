"""Tests for toxicity scoring with a weighted lexicon. All insults are synthetic test data."""

import math

import pandas as pd
import pytest

from curbflow.llm import queries
from curbflow.llm.lexicon import PIVOT_WORDS, Lexicon, Matcher
from curbflow.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity
from curbflow.operators.frames import create_local_df
from tests.llm.rows import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    make_documents,
    prose,
    with_conflicting_columns,
)

TERMS = ["idiot", "loser", "trash", "ass", "go away", "stup*", "coño"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("IDIOT!", "idiot"),
        ("1d10t", "idiot"),
        ("id!ot", "idiot"),
        ("іdіоt", "idiot"),
        ("ｉｄｉｏｔ", "idiot"),
        ("í\u200bdi\u00ado\u0301t", "idiot"),
        ("10$3r", "loser"),
        ("loser$$$", "loser"),
        ("tr@sh", "trash"),
        ("a$$", "ass"),
        ("go,\n away", "go away"),
        ("stupidest", "stup*"),
        ("CON\u0303O", "coño"),
        ("trash can, you trash", "trash"),
        ("trash cannot talk", "trash"),
        ("the tr4sh can", None),
        ("take out the trash.", None),
        ("a stupendous view", None),
        ("closer classes pass 455 cono", None),
        ("", None),
    ],
)
def test_matcher_detects_obfuscated_terms_and_respects_word_boundaries(text, found):
    matcher = Matcher(TERMS, ["trash can", "take out the trash", "stupend*"])
    assert [TERMS[term_index] for term_index in matcher.strengths(text)] == (
        [found] if found else []
    )


def test_score_is_sigmoid_of_length_normalised_weights(spark):
    lexicon = Lexicon({"idiot": 3.0, "loser": 1.0}, -2.0)
    rows = [
        (1, "idiot idiot idiot loser"),
        (2, "fine " * 30_000 + "idiot"),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "score predicted toxic"
    )
    scores = score_toxicity(docs_df, lexicon).collect()
    weighted_sums = {
        1: (3 * 2 + 1) / math.sqrt(1 + 4 / PIVOT_WORDS),
        2: 3 / math.sqrt(1 + 30_001 / PIVOT_WORDS),
    }
    assert row_multiset(row[:1] for row in scores) == row_multiset(
        row[:1] for row in rows
    )
    for doc_id, score, predicted in scores:
        assert (score, predicted) == pytest.approx(
            (1 / (1 + math.exp(2 - weighted_sums.get(doc_id, 0))), int(doc_id == 1))
        )
    assert row_multiset(drop_toxic(docs_df, lexicon)) == row_multiset(
        docs_df.where("doc_id IS DISTINCT FROM 1")
    )


def test_learned_stem_matches_unseen_word_forms(spark):
    rows = [
        (n, f"{prose(40, n)} " + f"zorgrub{prose(1, n)} grawlix" * (n % 5 == 0))
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (9001, 0),
        (77777, 1),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows + EDGE_CASE_DOCUMENTS), "toxic key"
    )
    lexicon = learn_lexicon(
        docs_df,
        with_conflicting_columns(create_local_df(spark, labels, LABEL_SCHEMA), "text"),
    )
    unseen_df = make_documents(
        spark, [(1, f"Zorgrubissimo {prose(30, 'a')} gr4wl1x"), (2, prose(30, "b"))]
    )
    assert "zorgrub*" in lexicon.weights
    assert row_multiset(
        score_toxicity(unseen_df, lexicon).select("doc_id", "predicted")
    ) == row_multiset([(1, 1), (2, 0)])


@pytest.mark.parametrize(
    "labels", [[], [(9004, 1)], [(9004, 1), (9005, 0), (9006, 0), (9007, 0), (9009, 0)]]
)
def test_keeps_all_documents_when_labels_are_insufficient(spark, labels):
    docs_df = make_documents(spark, EDGE_CASE_DOCUMENTS)
    lexicon = learn_lexicon(docs_df, create_local_df(spark, labels, LABEL_SCHEMA))
    assert drop_toxic(docs_df, lexicon).count() == len(EDGE_CASE_DOCUMENTS)
    assert score_toxicity(make_documents(spark, []), lexicon).isEmpty()


def test_held_out_accuracy(spark, data_root):
    scores = (
        queries.toxicity_scores(spark, str(data_root / "sf0.1"))
        .where("held_out")
        .toPandas()
    )
    labelled_scores = scores.merge(
        pd.read_parquet(data_root / "sf0.1" / "labels.parquet")
    )
    assert labelled_scores.predicted[labelled_scores.toxic == 1].mean() > 0.9
    assert labelled_scores.predicted[labelled_scores.toxic == 0].mean() < 0.01
