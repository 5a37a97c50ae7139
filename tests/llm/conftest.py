"""Shared corpus directory fixture for end-to-end query tests."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root, tmp_path_factory):
    """Return a directory of the sf0.01 corpus with null texts, empty texts and duplicate pages appended."""
    source_dir = data_root / "sf0.01"
    output_dir = tmp_path_factory.mktemp("corpus")
    pages = pq.read_table(source_dir / "pages.parquet")
    extra_html = [
        *pages["html"].to_pylist()[:20],
        *pages["html"].to_pylist()[:5],
        None,
        "",
        "<p>tiny",
        "<p>tiny",
    ]
    edge_case_texts = [None, "", " ", "a", "A"]
    extra_rows = {
        "documents": [
            {"doc_id": 10**6 + i, "text": text}
            for i, text in enumerate(edge_case_texts)
        ],
        "pages": [
            {"page_id": 10**6 + i, "html": html} for i, html in enumerate(extra_html)
        ],
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    for name in ("labels", "embeddings"):
        shutil.copyfile(source_dir / f"{name}.parquet", output_dir / f"{name}.parquet")
    return output_dir
