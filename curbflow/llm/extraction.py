"""Main text extraction from web pages with a bidirectional LSTM block classifier (after Leonhardt et al., WWW 2020).

The model processes the tag paths and hashed words of a page's leaf blocks in both directions, so every prediction
uses the whole page as context.
"""

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.llm.adam import Weights
from curbflow.llm.batches import (
    chunk_by_weight,
    map_groups,
    map_records,
    group_round_robin,
    lengths_to_offsets,
)
from curbflow.llm.bilstm import EMBEDDED, embed, fit, compute_logits
from curbflow.llm.corpus import null_to_empty
from curbflow.llm.html_blocks import NUM_FEATURES, vectorise_blocks, extract_leaf_blocks
from curbflow.llm.page_examples import labelled_by_markup, generate_synthetic_example

SAMPLED_PAGES = 400
SYNTHETIC_PAGES = 4000
MAX_TRAINING_PAGE_BYTES = 100_000
MAX_TRAINING_PAGE_BLOCKS = 300

_EPOCHS = 6
_EXAMPLE_TASKS = 8
_BLOCKS_PER_BATCH = 2048


def train_labeller(
    pages: DataFrame,
    sampled_pages: int = SAMPLED_PAGES,
    made_up_pages: int = SYNTHETIC_PAGES,
    seed: int = 0,
) -> Weights:
    """Train the block classifier on examples from :mod:`curbflow.llm.page_examples`.

    Uses up to ``sampled_pages`` real pages, sampled by hash from those within ``MAX_TRAINING_PAGE_BYTES``, plus
    ``made_up_pages`` synthetic pages. Empty input trains on synthetic pages only. Training is deterministic.
    """
    small_pages = pages.filter(F.octet_length("html") <= MAX_TRAINING_PAGE_BYTES)
    keyed_df = small_pages.select(
        F.xxhash64("html", F.lit(seed)).alias("key"),
        F.make_valid_utf8("html").alias("html"),
    )
    # Sort only the keys to find the cutoff, then filter the full pages by it.
    max_key = (
        keyed_df.select("key")
        .distinct()
        .orderBy("key")
        .limit(sampled_pages)
        .agg(F.max("key"))
        .first()[0]
    )
    sample_df = keyed_df.filter(F.col("key") <= F.lit(max_key)).dropDuplicates(["key"])
    placeholders = pages.sparkSession.range(_EXAMPLE_TASKS).select(
        F.col("id").alias("key"), F.lit("").alias("html")
    )
    assigned_df = sample_df.union(placeholders).withColumn(
        "task", F.pmod("key", F.lit(_EXAMPLE_TASKS)).cast("int")
    )
    task_groups = group_round_robin(assigned_df, _EXAMPLE_TASKS, "task")
    build_examples = partial(_build_examples, -(-made_up_pages // _EXAMPLE_TASKS), seed)
    examples = map_groups(
        task_groups,
        build_examples,
        "number long, labels binary, cells binary, values binary",
    ).toArrow()
    return fit(_SparseExamples(examples.sort_by("number")), _EPOCHS, seed)


def extract_main_text(pages: DataFrame, labeller: Weights) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its length in code points, ``n_chars``, for each input row.

    Pages are parsed in full, even if long or malformed. Selected blocks are joined with newlines in page order. Null
    or empty pages and pages with no main content produce empty text. Null ids, null URLs and duplicate rows are
    preserved. Empty input returns no rows.
    """
    html_df = pages.select(
        "page_id", "url", F.make_valid_utf8(null_to_empty("html")).alias("html")
    )
    text_df = map_records(
        html_df, partial(_extract, labeller), "page_id long, url string, text string"
    )
    return text_df.withColumn("n_chars", F.length("text").cast("long"))


class _SparseExamples:
    """Training examples whose block vectors are stored in sparse form and converted to dense arrays on access."""

    def __init__(self, table: pa.Table) -> None:
        self.table = table

    def __len__(self) -> int:
        return self.table.num_rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        labels, indices, values = (
            np.frombuffer(self.table[name][index].as_buffer(), dtype)
            for name, dtype in (
                ("labels", bool),
                ("cells", np.int32),
                ("values", np.float16),
            )
        )
        vectors = np.zeros(len(labels) * NUM_FEATURES, np.float32)
        vectors[indices] = values
        return vectors.reshape(-1, NUM_FEATURES), labels


def _build_examples(made_up: int, seed: int, share: pa.Table) -> list:
    task_id = share["task"][0].as_py()
    real_examples = list(
        filter(None, map(labelled_by_markup, share.sort_by("key")["html"].to_pylist()))
    )
    texts = [
        block.text
        for blocks, labels in real_examples
        for block in compress(blocks, labels)
    ]
    records = []
    for blocks, labels in real_examples + [
        generate_synthetic_example(texts, f"{seed} {task_id} {i}")
        for i in range(made_up)
    ]:
        if len(blocks) <= MAX_TRAINING_PAGE_BLOCKS:
            vectors = vectorise_blocks(blocks, 0, len(blocks)).ravel()
            indices = np.flatnonzero(vectors).astype(np.int32)
            example_id = len(records) * _EXAMPLE_TASKS + task_id
            records.append(
                (
                    example_id,
                    bytes(labels),
                    indices.tobytes(),
                    vectors[indices].astype(np.float16).tobytes(),
                )
            )
    return [[record[field] for record in records] for field in range(4)]


def _extract(labeller: Weights, pages: Iterator[tuple]) -> Iterator[tuple]:
    def embed_page(page_id: int | None, url: str | None, html: str) -> tuple:
        blocks = extract_leaf_blocks(html)
        starts = range(0, len(blocks), _BLOCKS_PER_BATCH)
        parts = [
            embed(labeller, vectorise_blocks(blocks, start, start + _BLOCKS_PER_BATCH))
            for start in starts
        ]
        return (
            page_id,
            url,
            [block.text for block in blocks],
            np.vstack([np.empty((0, EMBEDDED), np.float32), *parts]),
        )

    for chunk in chunk_by_weight(
        (embed_page(*page) for page in pages),
        4 * _BLOCKS_PER_BATCH,
        lambda page: len(page[2]) + 4,
    ):
        # Batch pages of similar length together to minimise padding.
        chunk.sort(key=lambda page: len(page[2]))
        while chunk:
            batch = [
                chunk.pop()
                for _ in range(
                    min(len(chunk), 1 + _BLOCKS_PER_BATCH // (len(chunk[-1][2]) + 1))
                )
            ]
            page_ids, urls, texts, embeddings = zip(*batch)
            lengths = np.array(list(map(len, texts)))
            is_main = (
                compute_logits(labeller, np.vstack(embeddings), lengths) > 0
                if lengths.any()
                else np.empty(0, bool)
            )
            main_texts = map(
                compress, texts, np.split(is_main, lengths_to_offsets(lengths)[1:-1])
            )
            yield from zip(page_ids, urls, map("\n".join, main_texts))
