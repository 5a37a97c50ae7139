"""Pack examples into training sequences under multiple capacity constraints.

Each sequence has limits on tokens, segments and loss-bearing tokens, which makes this vector bin packing. The
dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011) fills one sequence at a time, always choosing the
example whose size vector best aligns with the remaining capacity. This pairs examples with long prompts with those
with long answers, and spreads out short examples so that they do not exhaust a sequence's segment limit.
"""

import zlib
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbflow.llm.batches import (
    to_column_batches,
    map_batches,
    lengths_to_offsets,
    set_default_arrow_batch_size,
    iter_records,
)
from curbflow.llm.corpus import null_to_empty, get_shuffle_partitions
from curbflow.llm.tokens import ID_BYTES, Encoder, pack_ids

EXAMPLES_PER_POOL = 4096

_PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, loss_tokens long, ids binary"


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss-bearing tokens per sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be at least 1.")


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize every row of ``docs`` and split it into pieces that each fit in an empty sequence.

    ``tokenizer`` is the content of a tokenizer file. A row's token ids are those of the optional ``prompt`` column,
    which are excluded from the loss, then those of its ``text``, then ``eos_id``. Nulls are treated as empty strings,
    so every row has at least one token. Duplicate rows and rows without a ``doc_id`` are processed like any other.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``loss_tokens`` (the number of trailing
    tokens that count towards the loss) and, if ``with_ids`` is set, ``ids`` as little-endian unsigned 32-bit integers.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer)
            yield pa.record_batch(
                [batch["doc_id"], *map(encoder.encode, batch.columns[1:])],
                batch.column_names,
            )

    def split_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_id, prompt_ids, text_ids in iter_records(encode(batches)):
            ids = prompt_ids + text_ids + pack_ids([eos_id])
            prompt_tokens = len(prompt_ids) // ID_BYTES
            total = len(ids) // ID_BYTES
            start = 0
            while start < total:
                loss_start = max(start, prompt_tokens)
                stop = min(
                    total, start + limits.tokens, loss_start + limits.loss_tokens
                )
                piece = ids[start * ID_BYTES : stop * ID_BYTES]
                loss_tokens = max(0, stop - loss_start)
                yield doc_id, start, stop - start, zlib.crc32(
                    piece
                ), total, loss_tokens, (piece if with_ids else None)
                start = stop

    set_default_arrow_batch_size(docs.sparkSession)
    text_cols = {
        "prompt": null_to_empty(prompt) if prompt else F.lit(""),
        "text": null_to_empty("text"),
    }
    texts_df = docs.select(
        "doc_id",
        *(F.make_valid_utf8(column).alias(name) for name, column in text_cols.items()),
    )
    pieces_df = map_batches(
        texts_df, lambda batches: to_column_batches(split_docs(batches)), _PIECE_SCHEMA
    )
    return pieces_df if with_ids else pieces_df.drop("ids")


def pack(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    expected_rows: int | None = None,
    examples_per_pool: int = EXAMPLES_PER_POOL,
) -> DataFrame:
    """Assign each example a ``sequence_id`` and an ``offset`` within it, replacing any columns with those names.

    An example uses ``length`` tokens, one segment and ``loss_tokens``; nulls count as 0. An oversized example raises
    an error, since no row may be dropped; :func:`tokenize_and_split` never produces one. Examples are contiguous from
    offset 0, sequence ids are unique but not consecutive, ties are broken by row hash, and empty input gives no rows.

    One round-robin shuffle distributes the examples across tasks, mixing sources and spreading out duplicate rows.
    Each task packs its partition in pools. ``expected_rows`` only sets the number of tasks and avoids a ``count()``.
    """
    num_rows = examples.count() if expected_rows is None else expected_rows
    num_tasks = max(
        1,
        min(
            num_rows // examples_per_pool, get_shuffle_partitions(examples.sparkSession)
        ),
    )
    shuffled_df = (
        examples.select(F.struct("*").alias("row"))
        .repartition(num_tasks)
        .sortWithinPartitions(F.xxhash64("row"))
    )
    size_cols = (
        F.coalesce(f"row.{name}", F.lit(0)).cast("long").alias(name)
        for name in ("length", "loss_tokens")
    )
    capacity = np.array(astuple(limits))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_counter = count(TaskContext.get().partitionId(), num_tasks)
        for pool in _iter_pools(batches, examples_per_pool):
            lengths = pool["length"].to_numpy()
            sizes = np.column_stack(
                [lengths, np.ones_like(lengths), pool["loss_tokens"].to_numpy()]
            )
            sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
            for indices in fill_bins(sizes, capacity):
                sequence_ids[indices], offsets[indices] = (
                    next(id_counter),
                    lengths_to_offsets(lengths[indices])[:-1],
                )
            yield from pa.table(
                {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
            ).to_batches()

    schema = StructType(
        [*shuffled_df.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    packed_df = shuffled_df.select("row", *size_cols).mapInArrow(pack_partition, schema)
    row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return packed_df.select(row.alias("row")).select("row.*")


def assemble_sequences(
    packed_df: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence.

    Returns ``sequence_id``, ``ids`` and ``segments`` (offset, length, loss_tokens, doc_id, start). A sequence is
    padded to ``limits.tokens``, unless its length is a power of two.
    """
    fields = ("offset", "length", "loss_tokens", "doc_id", "start")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct(*fields, "ids"))).alias("pieces"),
        F.sum("length").alias("used"),
    )
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece.ids)
    )
    padded_bytes = (
        F.when(F.bit_count("used") == 1, F.col("used")).otherwise(limits.tokens)
        * ID_BYTES
    )
    return sequences_df.select(
        "sequence_id",
        F.rpad(token_ids, padded_bytes.cast("int"), F.lit(pack_ids([pad_id]))).alias(
            "ids"
        ),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("segments"),
    )


def fill_bins(sizes: np.ndarray, capacity: np.ndarray) -> Iterator[list[int]]:
    """Yield the row indices of ``sizes`` assigned to each bin, in selection order."""
    if (sizes > capacity).any() or (sizes < 0).any():
        raise ValueError(
            f"An example has a negative size or exceeds the limits {capacity.tolist()}; cut it first."
        )
    relative_sizes = sizes / capacity
    pending_sizes = sizes.T.copy()
    num_pending = len(sizes)
    while num_pending:
        free_capacity, indices = capacity.copy(), []
        while (fits := (pending_sizes <= free_capacity[:, None]).all(axis=0)).any():
            best = int(
                np.where(fits, relative_sizes @ (free_capacity / capacity), -1).argmax()
            )
            indices.append(best)
            free_capacity -= sizes[best]
            pending_sizes[0, best] = capacity[0] + 1
        num_pending -= len(indices)
        yield indices


def _iter_pools(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Yield tables of ``size`` rows. The last also includes the remainder, since a small pool would pack poorly."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffer, batch])
        while rows.num_rows >= 2 * size:
            yield rows[:size]
            rows = rows[size:]
        buffer = rows.to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)
