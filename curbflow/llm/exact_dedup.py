"""Sort-based exact deduplication using only DataFrame functions.

Texts are range-partitioned on sampled boundaries. Spark's external sort makes equal texts adjacent within a range,
and each text is compared in full with the previous one, so equality never relies on a hash.

A range key consists of the text's prefix, the text's hash and the id's hash. The text hash distributes texts with a
common prefix. The id hash acts as a salt, so a large duplicate group spans many ranges instead of skewing one task.
Runs split by a boundary are merged by sorting and comparing their first rows in a second pass.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.llm.arrays import let
from curbflow.llm.corpus import null_to_empty, get_shuffle_partitions

RANGES_PER_PARTITION = 8
SAMPLES_PER_RANGE = 16
MAX_RANGES = 131_072

_PREFIX_BYTES = 16
_TEXT_KEY_BYTES = _PREFIX_BYTES + 8
_KEY_BYTES = _TEXT_KEY_BYTES + 8

Normaliser = Callable[[Column], Column]
KeepStrategy = Literal["smallest", "largest"]


def unchanged(text: Column) -> Column:
    return text


def case_and_space_folded(text: Column) -> Column:
    """Lowercase the text, collapse whitespace to single spaces and trim it."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def mark_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Rows whose normalised texts have the same UTF-8 bytes form a group; null text is treated as empty. Exactly one
    row per group is kept, even if rows are repeated: the one with the smallest or largest id, according to ``keep``,
    with null ids last. The digest is computed on the normalised text. Empty input returns no rows.
    """
    marked_df = _mark_duplicate_rows(
        docs.select("doc_id", _normalised_content(normalise)), keep
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return the rows that :func:`mark_duplicates` marks as kept, with all original columns unchanged."""
    marked_df = _mark_duplicate_rows(
        docs.select(
            "doc_id",
            _normalised_content(normalise),
            _omit_redundant_text(docs, normalise),
        ),
        keep,
    )
    text = F.when(F.col("rest.in_content"), F.col("content").cast("string")).otherwise(
        F.col("rest.row.text")
    )
    return (
        marked_df.filter("kept")
        .select(F.col("rest.row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _normalised_content(normalise: Normaliser) -> Column:
    return normalise(null_to_empty("text")).cast("binary").alias("content")


def _omit_redundant_text(docs: DataFrame, normalise: Normaliser) -> Column:
    """Pack the row into a struct, nulling text that normalisation leaves unchanged to avoid shuffling it twice."""
    in_content = F.col("text").eqNullSafe(normalise(null_to_empty("text")))
    row = F.struct(docs["*"]).withField("text", F.when(~in_content, F.col("text")))
    return F.struct(in_content.alias("in_content"), row.alias("row")).alias("rest")


def _mark_duplicate_rows(df: DataFrame, keep: KeepStrategy) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}.")
    ranged_df = _assign_ranges(df, _sample_range_boundaries(df)).withColumn(
        "row_count", F.lit(1)
    )

    # There are about as many boundary runs as ranges, so MAX_RANGES bounds the broadcast size.
    boundary_runs = _mark_sorted_runs(ranged_df.filter("cut"), "range", keep).filter(
        "kept"
    )
    first_rows = boundary_runs.select(
        "range", "text_key", "content", "doc_id", F.col("group_size").alias("row_count")
    )
    result_cols = ("keep_id", "group_size", "kept")
    merged_runs = _mark_sorted_runs(first_rows, "text_key", keep).select(
        "range", "text_sha256", F.struct(*result_cols).alias("whole")
    )

    runs = _mark_sorted_runs(ranged_df, "range", keep).join(
        F.broadcast(merged_runs), ["range", "text_sha256"], "left"
    )
    return runs.withColumns(
        {
            "keep_id": F.coalesce("whole.keep_id", "keep_id"),
            "group_size": F.coalesce("whole.group_size", "group_size"),
            "kept": F.col("kept") & F.coalesce("whole.kept", F.lit(True)),
        }
    )


def _range_key() -> Column:
    def hash_bytes(col_name: str) -> Column:
        return F.unhex(F.lpad(F.hex(F.xxhash64(col_name)), 16, "0"))

    return F.concat(
        F.rpad("content", _PREFIX_BYTES, F.lit(b"\0")),
        hash_bytes("content"),
        hash_bytes("doc_id"),
    )


def _sample_range_boundaries(df: DataFrame) -> list[bytes]:
    """Pick evenly spaced keys from about ``SAMPLES_PER_RANGE`` samples per range. They only affect load balancing."""
    num_ranges = min(
        RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_RANGES
    )
    fraction = min(1.0, num_ranges * SAMPLES_PER_RANGE / max(df.count(), 1))
    keys = sorted(
        bytes(key)
        for (key,) in df.sample(fraction, seed=0).select(_range_key()).collect()
    )
    return keys[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]


def _assign_ranges(df: DataFrame, boundaries: list[bytes]) -> DataFrame:
    """Assign each row a ``range`` by binary search, and set ``cut`` if a boundary may split its duplicate group."""
    packed_keys = F.lit(b"".join(boundaries))

    def get_boundary(index: Column, width: int) -> Column:
        return F.when(
            index.between(1, len(boundaries)),
            F.substring(packed_keys, (index - 1) * _KEY_BYTES + 1, width),
        )

    def find_range(key: Column) -> Column:
        def advance_search(acc: Column, step: Column) -> Column:
            return F.when(
                get_boundary(acc + step, _KEY_BYTES) <= key, acc + step
            ).otherwise(acc)

        def build_range_info(range_id: Column) -> Column:
            text_key = F.substring(key, 1, _TEXT_KEY_BYTES)
            at_lower, at_upper = (
                text_key.eqNullSafe(get_boundary(i, _TEXT_KEY_BYTES))
                for i in (range_id, range_id + 1)
            )
            return F.struct(
                range_id.alias("range"),
                text_key.alias("text_key"),
                (at_lower | at_upper).alias("cut"),
            )

        steps = F.lit(
            [1 << power for power in range(len(boundaries).bit_length(), -1, -1)]
        )
        return let(F.aggregate(steps, F.lit(0), advance_search), build_range_info)

    return df.withColumn("place", let(_range_key(), find_range)).select(
        *df.columns, "place.*"
    )


def _mark_sorted_runs(
    df: DataFrame, partition_col: str, keep: KeepStrategy
) -> DataFrame:
    """Sort within ``partition_col``, flag the first row of each run of duplicates, and add its id and the run size."""
    id_order = (
        F.asc_nulls_last("doc_id")
        if keep == "smallest"
        else F.desc_nulls_last("doc_id")
    )
    content_window = Window.partitionBy(partition_col).orderBy("content", id_order)
    cumulative_window = (
        Window.partitionBy(partition_col)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_window = Window.partitionBy(partition_col, "run")
    flagged_df = df.withColumns(
        {
            "kept": ~F.lag("content").over(content_window).eqNullSafe(F.col("content")),
            "position": F.row_number().over(content_window),
            "text_sha256": F.sha2("content", 256),
        }
    )
    id_agg = F.min if keep == "smallest" else F.max
    return flagged_df.withColumn(
        "run", F.count_if("kept").over(cumulative_window)
    ).withColumns(
        {
            "keep_id": id_agg("doc_id").over(run_window),
            "group_size": F.sum("row_count").over(run_window),
        }
    )
