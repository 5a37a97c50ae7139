"""Score documents with a GRU language model trained on the corpus itself.

The network (:mod:`curbflow.llm.gru`) predicts the most frequent tokens individually, and all others by the class of
their last character. Within a class, word probabilities come from add-one smoothed corpus counts, so the vocabulary
is unbounded and grows with the corpus.

Every training document is used for both counting and training. Documents are hash-partitioned into shards of about a
million tokens. Each phase trains one replica per shard from the same initial weights and averages them. A phase uses
eight times as many shards as the previous one, so the number of phases is logarithmic in the corpus size.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from string import ascii_lowercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.llm.adam import Weights
from curbflow.llm.batches import (
    map_batches,
    map_groups,
    group_round_robin,
    lengths_to_offsets,
)
from curbflow.llm.corpus import null_to_empty
from curbflow.llm.gru import WORD_SYMBOLS, init_weights, compute_log_likelihoods, train
from curbflow.scratch import checkpoint_to_parquet

HIDDEN_UNITS = 16
TOKENS_PER_SHARD = 1_000_000
# Number of most frequent words in each task's in-memory vocabulary. Counts for all other words come from a join.
MAX_VOCAB_SIZE = 262_144

_MAX_VOCAB_WORD_LENGTH = 64
_PHASE_GROWTH = 8
_REPLICAS_PER_TASK = 4
_AVERAGING_FAN_IN = 32
_LEARNING_RATE = 0.03
# Words are never empty, so the empty string can serve as the end-of-document token.
_END_TOKEN = b""

_ENDINGS = (*ascii_lowercase, ".!?", ",;:", digits)
_NUM_ENDING_CLASSES = len(_ENDINGS) + 3


def _ending_class(byte: int) -> int:
    """Return a byte's class index: one of ``_ENDINGS``, other ASCII, or one of two non-ASCII classes by parity."""
    fallback = len(_ENDINGS) + (0 if byte < 128 else 1 + byte % 2)
    return next(
        (index for index, characters in enumerate(_ENDINGS) if chr(byte) in characters),
        fallback,
    )


_BYTES = pa.array(bytes([byte]) for byte in range(256))
_CLASS_OF_BYTE = np.array(list(map(_ending_class, range(256))), np.int8)


class _Vocabulary(NamedTuple):
    listed: (
        pa.Table
    )  # The end token followed by the most frequent words. Columns: word, ending, count.
    class_totals: (
        np.ndarray
    )  # Add-one smoothed total for each ending class, plus one for unseen words.
    tokens: int
    distinct: int


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    hidden_units: int = HIDDEN_UNITS,
    tokens_per_shard: int = TOKENS_PER_SHARD,
    listed_words: int = MAX_VOCAB_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Train on the rows of ``docs`` that aren't ``held_out``, then score all rows.

    Each text is tokenized into ASCII-lowercased words plus an end token; a null or empty text has only the end token.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the
    text's log10 probability under an add-one unigram baseline (``base_score``) and under the model (``score``).

    Rows with a null id are scored normally. Rows with the same id and text are each counted and scored, but are
    deduplicated for network training. Without training rows every token is unknown. Empty input returns no rows.
    """
    if listed_words < WORD_SYMBOLS:
        raise ValueError(f"listed_words must be at least {WORD_SYMBOLS}.")
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts = docs.select(
        "doc_id", is_held_out.alias("held_out"), null_to_empty("text").alias("text")
    )
    batch_counts = map_batches(
        texts.filter("NOT held_out").select("text"),
        _count_tokens,
        "word binary, ending byte, count long",
    )
    # Batches are already aggregated, so repartition first to skip Spark's map-side aggregation.
    counts = checkpoint_to_parquet(
        batch_counts.repartition("word")
        .groupBy("word", "ending")
        .agg(F.sum("count").alias("count"))
    )
    vocabulary = _build_vocabulary(counts, listed_words)
    encoded = checkpoint_to_parquet(
        _encode_texts(texts, vocabulary).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    weights = _train_model(
        encoded.filter("NOT held_out"), vocabulary, hidden_units, tokens_per_shard, seed
    )

    oov_counts = encoded.select("row", F.explode("unlisted").alias("word")).join(
        counts.hint("shuffle_hash"), "word"
    )
    oov_stats = oov_counts.groupBy("row").agg(
        F.count("*").alias("known"), F.sum(F.log10(F.col("count") + 1)).alias("logs")
    )
    scored = encoded.withColumn("network", _network_score(weights)).drop(
        "symbols", "unlisted"
    )
    oov_log_counts = F.coalesce("logs", F.lit(0.0))
    log_total = math.log10(vocabulary.tokens + vocabulary.distinct + 1)
    return scored.join(oov_stats, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("listed_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("listed_logs") + oov_log_counts - F.col("n_tokens") * log_total).alias(
            "base_score"
        ),
        (F.col("network") + F.col("in_class_logs") + oov_log_counts).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and each text's offset. A trailing space is appended to produce the end token."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    terminated = pc.binary_join_element_wise(
        trimmed, pc.if_else(pc.equal(trimmed, ""), "", " "), ""
    )
    token_lists = pc.ascii_split_whitespace(terminated)
    return token_lists.flatten().cast(pa.binary()), token_lists.offsets.to_numpy()


def _classify_endings(words: pa.Array) -> np.ndarray:
    return _CLASS_OF_BYTE[
        pc.index_in(pc.binary_slice(words, -1), _BYTES).fill_null(0).to_numpy()
    ]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        words, counts = pc.value_counts(_tokenize(batch["text"])[0]).flatten()
        yield words, _classify_endings(words), counts


def _build_vocabulary(counts: DataFrame, listed_words: int) -> _Vocabulary:
    is_end = F.length("word") == 0
    class_stats = (
        counts.groupBy(is_end, "ending").agg(F.sum("count"), F.count("*")).collect()
    )
    frequent = _get_most_frequent_words(
        counts.filter(F.length("word").between(1, _MAX_VOCAB_WORD_LENGTH)),
        listed_words - 1,
    )

    class_totals = np.ones(_NUM_ENDING_CLASSES, np.int64)
    num_docs = 0
    for is_end_token, ending, num_tokens, num_distinct in class_stats:
        if is_end_token:
            num_docs = num_tokens
        else:
            class_totals[ending] += num_tokens + num_distinct
    symbol_words = frequent.slice(0, WORD_SYMBOLS - 1)
    np.subtract.at(
        class_totals,
        symbol_words["ending"].to_numpy(),
        symbol_words["count"].to_numpy() + 1,
    )
    vocab_table = pa.concat_tables(
        [pa.table([[_END_TOKEN], [0], [num_docs]], schema=frequent.schema), frequent]
    )
    return _Vocabulary(
        vocab_table,
        class_totals,
        sum(row[2] for row in class_stats),
        sum(row[3] for row in class_stats),
    )


def _get_most_frequent_words(counts: DataFrame, top_k: int) -> pa.Table:
    """Return the ``top_k`` words, prefiltering on a histogram cutoff so that each task doesn't send that many rows."""
    histogram = (
        counts.groupBy(F.length(F.bin("count")).alias("bits"))
        .count()
        .sort(F.desc("bits"))
        .collect()
    )
    cutoff_bits = (
        row.bits
        for row, total in zip(histogram, accumulate(row[1] for row in histogram))
        if total >= top_k
    )
    frequent = counts.filter(F.col("count") >= 2 ** (next(cutoff_bits, 1) - 1)).orderBy(
        F.desc("count"), "word"
    )
    return (
        frequent.limit(top_k)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )


def _encode_texts(texts: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Encode each text as network symbols, with its in-vocabulary totals and its out-of-vocabulary (OOV) words."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        vocab_table = vocabulary.listed
        rank_to_symbol = WORD_SYMBOLS + np.append(
            vocab_table["ending"].to_numpy(), 0
        ).astype(np.uint16)
        rank_to_symbol[:WORD_SYMBOLS] = np.arange(len(rank_to_symbol[:WORD_SYMBOLS]))
        rank_to_log_count = np.log10(np.append(vocab_table["count"].to_numpy(), 0) + 1)
        log_totals = np.concatenate(
            [np.zeros(WORD_SYMBOLS), np.log10(vocabulary.class_totals)]
        )
        for batch in batches:
            tokens, offsets = _tokenize(batch["text"])
            sum_per_text = partial(np.add.reduceat, indices=offsets[:-1])
            ranks = pc.index_in(tokens, vocab_table["word"]).fill_null(-1).to_numpy()
            oov_indices = np.flatnonzero(ranks < 0)
            symbols, log_counts, oov_tokens = (
                rank_to_symbol[ranks],
                rank_to_log_count[ranks],
                tokens.take(oov_indices),
            )
            symbols[oov_indices] = WORD_SYMBOLS + _classify_endings(oov_tokens).astype(
                np.uint16
            )
            yield (
                batch["doc_id"],
                batch["held_out"],
                np.diff(offsets),
                sum_per_text(log_counts > 0),
                sum_per_text(log_counts),
                sum_per_text(log_counts * (symbols >= WORD_SYMBOLS))
                - sum_per_text(log_totals[symbols]),
                [text.tobytes() for text in np.split(symbols, offsets[1:-1])],
                pa.ListArray.from_arrays(
                    np.searchsorted(oov_indices, offsets), oov_tokens
                ),
            )

    schema = (
        "doc_id long, held_out boolean, n_tokens long, listed_known long, listed_logs double, in_class_logs double, "
        "symbols binary, unlisted array<binary>"
    )
    return map_batches(texts, encode, schema)


def _train_model(
    encoded: DataFrame,
    vocabulary: _Vocabulary,
    hidden_units: int,
    tokens_per_shard: int,
    seed: int,
) -> Weights:
    word_counts = vocabulary.listed["count"].to_numpy()[:WORD_SYMBOLS] + 1
    symbol_counts = np.concatenate(
        [
            word_counts,
            np.zeros(WORD_SYMBOLS - len(word_counts)),
            vocabulary.class_totals,
        ]
    )
    weights = init_weights(symbol_counts, hidden_units, seed)
    num_shards = math.ceil(vocabulary.tokens / tokens_per_shard)
    sharded = encoded.select(
        F.xxhash64("doc_id", "symbols", F.lit(seed)).alias("key"), "symbols"
    )
    sharded = sharded.withColumn("shard", F.pmod("key", F.lit(num_shards)).cast("int"))
    first_shard, num_replicas = 0, 1
    while first_shard < num_shards:
        phase_docs = sharded.filter(
            F.col("shard").between(first_shard, first_shard + num_replicas - 1)
        ).dropDuplicates(["key"])
        weights = _train_and_average_replicas(
            phase_docs, min(num_replicas, num_shards - first_shard), weights
        )
        first_shard = first_shard + num_replicas
        num_replicas = num_replicas * _PHASE_GROWTH
    return weights


def _train_and_average_replicas(
    phase_docs: DataFrame, num_models: int, initial_weights: Weights
) -> Weights:
    """Train ``num_models`` replicas and compute their token-weighted mean by tree aggregation with bounded fan-in."""

    def train_replica(shard: pa.Table) -> tuple:
        symbols = np.frombuffer(
            b"".join(shard.sort_by("key")["symbols"].to_pylist()), np.uint16
        )
        values = np.concatenate(
            [
                array.ravel()
                for array in train(initial_weights, symbols, _LEARNING_RATE).values()
            ]
        )
        return shard["shard"][:1], [len(symbols)], [values.tobytes()]

    def average_models(models: pa.Table) -> tuple:
        models = models.sort_by("values")
        values = np.frombuffer(b"".join(models["values"].to_pylist()), np.float32)
        token_counts = models["tokens"].to_numpy()
        averaged = np.average(
            values.reshape(len(token_counts), -1), axis=0, weights=token_counts
        )
        return (
            models["shard"][:1],
            [token_counts.sum()],
            [averaged.astype(np.float32).tobytes()],
        )

    schema = "shard int, tokens long, values binary"
    num_tasks = max(min(num_models, _PHASE_GROWTH), num_models // _REPLICAS_PER_TASK)
    models = map_groups(
        group_round_robin(phase_docs, num_tasks, "shard"), train_replica, schema
    )
    while num_models > _AVERAGING_FAN_IN:
        num_models = math.ceil(num_models / _AVERAGING_FAN_IN)
        models = map_groups(
            models.withColumn("shard", F.col("shard") % num_models).groupBy("shard"),
            average_models,
            schema,
        )
    if not (collected := models.toArrow()).num_rows:
        return initial_weights
    parts = np.split(
        np.frombuffer(average_models(collected)[2][0], np.float32),
        lengths_to_offsets([a.size for a in initial_weights.values()])[1:-1],
    )
    return {
        name: part.reshape(array.shape)
        for (name, array), part in zip(initial_weights.items(), parts)
    }


def _network_score(weights: Weights) -> Column:
    @F.arrow_udf("double")
    def log10_probability(symbols: pa.Array) -> pa.Array:
        documents = [
            np.frombuffer(document.as_buffer(), np.uint16) for document in symbols
        ]
        return pa.array(compute_log_likelihoods(weights, documents) / math.log(10))

    return log10_probability("symbols")
