"""Tests for tokenization and vector bin packing."""

import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from curbflow.llm import queries
from curbflow.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    fill_bins,
    pack,
    tokenize_and_split,
)
from curbflow.llm.tokens import Encoder, pack_ids, read_tokenizer_definition
from curbflow.operators.frames import create_local_df
from tests.llm.rows import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    make_documents,
    prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\x1c\x85\u00a0\u0301.,'!<|>×÷ªİΣ😀東7",
    "'s",
    "'LL",
    "Été",
    "STRAßE",
    "ÿÞð",
    "word",
    "<|endoftext|>",
]


@cache
def encoder(name):
    return Encoder(read_tokenizer_definition(name))


@cache
def plain_tokenizer(name):
    return Tokenizer.from_str(read_tokenizer_definition(name))


def reference_token_ids(text, name=queries.TOKENIZER):
    return plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def sequences_within(limits, packed_rows):
    sequences = defaultdict(list)
    for chunk in sorted(packed_rows, key=lambda chunk: (chunk.offset, chunk.length)):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    for chunks in sequences.values():
        assert sum(chunk.length for chunk in chunks) <= limits.tokens
        assert sum(chunk.loss_tokens for chunk in chunks) <= limits.loss_tokens
        assert len(chunks) <= limits.segments
    return sequences


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join)
        | strategies.text()
    )
)
def test_encoder_matches_reference_tokenizer(name, by_word, texts):
    assert encoder(name).by_word == by_word
    encoded = encoder(name).encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        pack_ids(reference_token_ids(text, name)) for text in texts
    ]


def test_every_token_is_packed_exactly_once(spark):
    rows = EDGE_CASE_DOCUMENTS + [(n, prose(n % 90, n), "web") for n in range(300)]
    limits = SequenceLimits(512, 16, 512)
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "start length prompt ids"
    )
    chunks_df = tokenize_and_split(
        docs_df, read_tokenizer_definition(queries.TOKENIZER), 2, limits
    )
    packed_df = pack(chunks_df, limits, examples_per_pool=20).cache()
    expected = []
    for doc_id, text, _ in rows:
        ids = [*reference_token_ids(text), 2]
        expected += [
            (doc_id, start, len(ids), pack_ids(ids[start : start + 512]))
            for start in range(0, len(ids), 512)
        ]
    checksums_df = packed_df.select("doc_id", "start", "doc_tokens", "ids_crc32")
    assert row_multiset(checksums_df) == row_multiset(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected
    )
    sequences_within(limits, packed_df.collect())

    unpacked = []
    for _, ids, segments in assemble_sequences(packed_df, limits, pad_id=7).collect():
        num_tokens = sum(segment.length for segment in segments)
        assert ids[4 * num_tokens :] == (
            b"" if num_tokens.bit_count() == 1 else pack_ids([7] * (512 - num_tokens))
        )
        unpacked += [
            (s.doc_id, s.start, ids[4 * s.offset : 4 * (s.offset + s.length)])
            for s in segments
        ]
    assert row_multiset(unpacked) == row_multiset(
        (doc_id, start, ids) for doc_id, start, _, ids in expected
    )


def test_instruction_packing_respects_token_segment_and_loss_limits(spark):
    # Synthetic instructions and answers.
    turns = [
        (n, prose((2, 40)[n % 2], n), prose((30, 1, 0, 120)[n % 4], -n))
        for n in range(200)
    ] + [(0, None, None)]
    chats_df = create_local_df(
        spark, turns, "doc_id long, question string, text string"
    )
    limits = SequenceLimits(tokens=256, segments=5, loss_tokens=100)
    chunks_df = tokenize_and_split(
        chats_df,
        read_tokenizer_definition(queries.TOKENIZER),
        2,
        limits,
        prompt="question",
    )
    packed_rows = pack(chunks_df, limits).collect()
    total_loss_tokens = sum(
        len(reference_token_ids(answer)) + 1 for _, _, answer in turns
    )
    assert sum(chunk.loss_tokens for chunk in packed_rows) == total_loss_tokens
    assert sum(chunk.length for chunk in packed_rows) == total_loss_tokens + sum(
        len(reference_token_ids(prompt)) for _, prompt, _ in turns
    )
    assert (
        len(sequences_within(limits, packed_rows))
        <= 1.1 * total_loss_tokens / limits.loss_tokens
    )


def test_dot_product_heuristic_pairs_complementary_examples():
    demands = np.array([[6, 1, 1], [6, 1, 1], [4, 1, 4], [4, 1, 4], [4, 1, 1]])
    assert list(fill_bins(demands, np.array([10, 3, 5]))) == [[2, 0], [3, 1], [4]]
    with pytest.raises(ValueError, match="exceeds the limits"):
        list(fill_bins(demands, np.array([10, 3, 3])))


def test_pack_preserves_extra_columns_and_treats_null_as_zero(spark):
    examples_df = create_local_df(
        spark,
        [(4, 4, 99), (4, 4, 99), (None, None, 99)],
        "length int, loss_tokens int, offset int",
    )
    examples_df = with_conflicting_columns(examples_df, "number row pool")
    packed_df = pack(examples_df, SequenceLimits(8, 3, 8))
    assert row_multiset(packed_df.drop("sequence_id", "offset")) == row_multiset(
        examples_df.drop("offset")
    )
    assert sorted(row_multiset(packed_df.select("sequence_id", "offset"))) == [
        (0, 0),
        (0, 4),
        (0, 8),
    ]


def test_empty_input_returns_no_rows(spark):
    assert pack(
        tokenize_and_split(
            make_documents(spark, []), read_tokenizer_definition(queries.TOKENIZER), 2
        )
    ).isEmpty()


def test_query_padding_is_below_one_percent(spark, corpus_dir):
    packed_rows = queries.packed_documents(spark, str(corpus_dir)).collect()
    assert sum(chunk.length for chunk in packed_rows) > 0.99 * 4096 * len(
        sequences_within(SequenceLimits(), packed_rows)
    )
