"""End-to-end tests for the corpus pipeline, from raw documents to packed sequences."""

import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from curbflow.llm.corpus import read_table
from curbflow.scratch import checkpoint_to_parquet
from tests.llm.rows import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    prose,
    with_conflicting_columns,
)

CLEAN, COPY, NEAR_COPY, TOXIC = range(20_000, 20_004)


def test_each_stage_processes_full_output_of_previous_stage(
    spark, corpus_dir, tmp_path
):
    text = prose(300, "planted")
    # The abusive text is synthetic test data.
    injected_docs = {
        CLEAN: text,
        COPY: text,
        NEAR_COPY: f"{text} and a little more",
        TOXIC: "you idiot, worthless scum",
    }
    rows = [
        (doc_id, text, "src1") for doc_id, text in injected_docs.items()
    ] + EDGE_CASE_DOCUMENTS
    corpus_table = pq.read_table(corpus_dir / "documents.parquet")
    injected_table = pa.Table.from_pylist(
        [dict(zip(("doc_id", "text", "source"), row)) for row in rows],
        corpus_table.schema,
    )
    pq.write_table(
        pa.concat_tables([corpus_table, injected_table]), tmp_path / "documents.parquet"
    )
    shutil.copyfile(corpus_dir / "labels.parquet", tmp_path / "labels.parquet")

    docs_df = with_conflicting_columns(
        read_table(spark, str(tmp_path), "documents"), "row key score copies length"
    )
    columns, id_counts_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, str(tmp_path)))
        id_counts_by_stage[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )
        assert docs_df.columns == columns
    retained_ids = [
        sorted(injected_docs.keys() & id_counts.keys())
        for id_counts in id_counts_by_stage.values()
    ]
    assert retained_ids[:3] == [[CLEAN, COPY, NEAR_COPY], [CLEAN, NEAR_COPY], [CLEAN]]
    assert (
        id_counts_by_stage["source_mixing"].keys()
        < id_counts_by_stage["ngram_jaccard_join"].keys()
    )
    assert 2 in id_counts_by_stage["source_mixing"].values()

    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert row_multiset(chunks_df.filter("start = 0").select("doc_id")) == row_multiset(
        docs_df.select("doc_id")
    )
    assert chunks_df.filter(
        "length(ids) <> 4 * length OR offset + length > 4096"
    ).isEmpty()


def test_empty_corpus_returns_no_rows(spark, corpus_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_schema(corpus_dir / name).empty_table(), tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
