"""Tests for main text extraction from HTML pages. The pages defined here are synthetic."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from curbflow.llm import bilstm
from curbflow.llm.corpus import read_table
from curbflow.llm.extraction import extract_main_text, train_labeller
from curbflow.llm.html_blocks import extract_leaf_blocks
from curbflow.operators.frames import create_local_df
from tests.llm.gradients import assert_gradients
from tests.llm.rows import PAGE_SCHEMA, row_multiset, prose, with_conflicting_columns

ARTICLE_LINES = [
    "The ferry returns to the river",
    "After three winters in the dock, the old ferry crossed the river again on Sunday, with half the village on board.",
    "Nobody was seasick.",
    "The council had doubted that the hull could be saved. Volunteers replaced it plank by plank, and paid for the "
    "timber with cake sales, a raffle and one very long sponsored swim.",
]
TITLE = f"<h1>{ARTICLE_LINES[0]}</h1>"
BODY = "".join(f"<p>{text}</p>" for text in ARTICLE_LINES[1:])
NAV_LINKS = "<ul><li><a href='/'>Front page</a><li><a href='/s'>Sport</a><li><a href='/w'>Weather</a></ul>"
READER_COMMENT = "<p>I remember taking this boat as a child, and I am so glad that my grandchildren can do the same.</p>"
LAYOUTS = [
    f"<header><h1>Daily Bugle</h1><nav>{NAV_LINKS}</nav></header><main><article><header>{TITLE}</header>{BODY}"
    f"<aside>{READER_COMMENT}</aside><footer>Filed under boats</footer></article><section id=comments><h2>Replies</h2>"
    f"<article>{READER_COMMENT}</article><article>{READER_COMMENT}</article></section></main><footer>&copy; Bugle</footer>",
    f"<div class=cookieBar>This site stores cookies.</div><div id=top-menu>{NAV_LINKS}</div><div class=post>{TITLE}"
    f"<p>{ARTICLE_LINES[1]}<div class='advert wide'>Buy two life jackets and get a third for free.</div><p>{ARTICLE_LINES[2]}"
    f"<p>{ARTICLE_LINES[3]}</div><div class=reader-comments>{READER_COMMENT * 3}</div><div class=page-footer>Imprint</div>",
    f"<div class=k1>{NAV_LINKS}</div><div class=k2>{TITLE}{BODY}</div><div class=k3><h3>More</h3>{NAV_LINKS}</div>"
    "<div class=k4>&copy; 2021 Bugle</div>",
    f"<table><tr><td>{NAV_LINKS}<td>{TITLE}{BODY}<form><p>Get our letter every week<input></form></table>",
]


@pytest.fixture(scope="module")
def labeller(spark, corpus_dir):
    return train_labeller(read_table(spark, str(corpus_dir), "pages"))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;&amp;&#233;&#x1F600; &lt;p&gt;<p> </p><li>e",
            ["a bc d &é😀 <p>", "e"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>no -->shown",
            ["shown"],
        ),
        ("a<br>b<br> <br>c<hr>d<div>e</div>f", ["a b", "c", "d", "e", "f"]),
        (
            "<p>a<span hidden>x</span>b<button>no</button></p><div style='display: none'><p>x</div>c",
            ["ab", "c"],
        ),
        ("a<span hidden><span>x</span>y</span>b", ["ab"]),
        ("</div></b><P TITLE='a>b'>1 < 2 <i>cut", ["1 < 2 cut"]),
        (f"<![odd]>a&#{'9' * 5000};", ["a\ufffd"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("", []),
    ],
    ids=range(9),
)
def test_extracts_leaf_blocks(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    lengths = np.array([4, 1, 6])
    weights = {
        name: array.astype(float) for name, array in bilstm.init_weights(7, rng).items()
    }
    features = 9 * rng.normal(size=(11, 7))
    labels = rng.random(11) < 0.5

    def compute_loss():
        sequences = np.split(bilstm.embed(weights, features), [4, 5])
        logits = np.concatenate(
            [
                bilstm.compute_logits(weights, seq, np.array([len(seq)]))
                for seq in sequences
            ]
        )
        return np.logaddexp(0, np.where(labels, -logits, logits)).sum()

    assert_gradients(
        compute_loss,
        weights,
        bilstm.compute_gradients(weights, features, labels, lengths),
    )


def test_extracts_only_article_text_from_handwritten_layouts(spark, labeller):
    pages = create_local_df(
        spark,
        [(page_id, None, page) for page_id, page in enumerate(LAYOUTS)],
        PAGE_SCHEMA,
    )
    actual_rows = extract_main_text(pages, labeller).sort("page_id").collect()
    assert [row.text.split("\n") for row in actual_rows] == [ARTICLE_LINES] * len(
        LAYOUTS
    )


def test_extraction_accuracy_on_unseen_pages(spark, labeller, data_root):
    expected = {}
    for page in pq.read_table(data_root / "sf0.1" / "pages.parquet").to_pylist():
        parts = re.split(
            "</?(?:p|h1)>",
            page["html"].partition("<article>")[2].partition("</article>")[0],
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        expected[page["page_id"]] = "\n".join(filter(None, blocks))
    actual_rows = extract_main_text(
        read_table(spark, str(data_root / "sf0.1"), "pages"), labeller
    ).collect()
    assert len(actual_rows) == len(expected)
    assert np.mean([row.text == expected[row.page_id] for row in actual_rows]) > 0.995


def test_handles_edge_case_pages(spark, labeller):
    paragraphs = [f"{prose(12, seed)} 😀." for seed in range(6000)]
    long_page = f"<nav>{NAV_LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>Imprint"
    rows = [
        (None, None, None),
        (1, "u", ""),
        (1, "u", ""),
        (2, "v", f"<nav>{NAV_LINKS}</nav>"),
        (3, "w", long_page),
    ]
    result = extract_main_text(
        with_conflicting_columns(
            create_local_df(spark, rows, PAGE_SCHEMA), "text n_chars"
        ),
        labeller,
    )
    expected_texts = ["", "", "", "", "\n".join(paragraphs)]
    assert row_multiset(result) == row_multiset(
        (page_id, url, text, len(text))
        for (page_id, url, _), text in zip(rows, expected_texts)
    )


def test_empty_input_returns_no_rows(spark):
    pages = with_conflicting_columns(
        create_local_df(spark, [], PAGE_SCHEMA), "key task"
    )
    assert extract_main_text(pages, train_labeller(pages, made_up_pages=16)).isEmpty()
