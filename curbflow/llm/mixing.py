"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, Biometrika 1998).

All documents in a source have the same, usually fractional, expected number of copies. The integer part is guaranteed
and the fractional part is the probability of one extra copy. Each pivotal step transfers expected words between two
undecided documents, in a random direction that preserves both expectations, until one is decided. The other is then
paired with the next document. Each tree node processes a few dozen documents and passes its one undecided document to
its parent, so task size is independent of source size. The implementation uses only built-in DataFrame functions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.llm.arrays import let
from curbflow.llm.corpus import WORD_PATTERN, null_to_empty, row_key
from curbflow.operators.frames import broadcast_if_small, union_all
from curbflow.scratch import checkpoint_to_parquet

FAN_IN = 64

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each document to sample.

    Sizes are word counts; a null or empty text has size 0. A total of ``budget`` times the corpus size is allocated
    to the sources by ``weights``: either a mapping from source to weight, where missing sources default to 0, or a
    sequence that is cycled over the sources in code point order. Null is a separate source and sorts last. Each target
    is capped at ``max_copies`` times the source size, and the excess is redistributed to the other sources by weight.

    Returns one row per row of ``docs``: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (sampled words),
    ``source`` and ``copies``. Only a source's last undecided document is rounded independently, to the nearest copy,
    so the source misses its target by at most half that document's size. Rows with the same id, source and text form
    one sampling unit. The result is deterministic for the given rows and ``seed``. Empty input returns no rows.
    """
    units = _assign_copy_counts(docs, weights, budget, max_copies, seed, fan_in)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return _repeat_rows(units, "row_count").select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`plan_mix`. Copies keep their original ``doc_id``."""
    sampled_units = (
        _assign_copy_counts(docs, weights, budget, max_copies, seed, fan_in)
        .filter("copies > 0")
        .select("unit", "copies")
    )
    rows = docs.select(_sampling_unit_key(), F.struct("*").alias("row"))
    return _repeat_rows(rows.join(sampled_units, "unit"), "copies").select("row.*")


def compute_source_targets(
    sources: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` column to a DataFrame of ``source`` and ``source_size``.

    Uses water-filling: sources saturate in order of their cap-to-weight ratio. If the first k are saturated, the rest
    share the remaining budget at some level per unit of weight. The final level is the maximum of these over all k.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or budget < 0 or max_copies < 1:
        raise ValueError(
            "Give at least one weight, no negative weight or budget, and max_copies of 1 or more."
        )
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    saturation_window = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source"
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(amount: Column) -> Column:
        return F.coalesce(
            F.sum(amount).over(
                saturation_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0.0),
        )

    remaining = F.sum("source_size").over(full_window) * float(budget) - sum_preceding(
        cap
    )
    level = F.when(
        weight > 0,
        F.try_divide(
            remaining, F.sum(weight).over(full_window) - sum_preceding(weight)
        ),
    ).otherwise(0.0)
    levels = sources.withColumn("weight", _source_weight(weights)).withColumn(
        "level", level
    )
    return levels.select(
        *sources.columns,
        F.least(cap, weight * F.max("level").over(full_window)).alias("target")
    )


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        map_args = [
            F.lit(part)
            for item in weights.items()
            if item[0] is not None
            for part in (item[0], float(item[1]))
        ]
        mapped_weight = F.try_element_at(
            F.create_map(*map_args).cast("map<string,double>"), F.col("source")
        )
        return F.nvl2(
            "source",
            F.coalesce(mapped_weight, F.lit(0.0)),
            F.lit(float(weights.get(None, 0))),
        )
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in weights])[rank % len(weights)]


def _sampling_unit_key() -> Column:
    """Return the key that identifies a sampling unit and seeds its random draws."""
    return row_key("doc_id", "source").alias("unit")


def _repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    return df.select(
        "*",
        F.explode(F.array_repeat(F.lit(True), F.col(count_col).cast("int"))).alias(
            "repeat"
        ),
    )


def _assign_copy_counts(
    docs: DataFrame,
    weights: Weights,
    budget: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")
    size = (
        F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    units = checkpoint_to_parquet(
        docs.groupBy(_sampling_unit_key(), "doc_id", "source", size).agg(
            F.count("*").alias("row_count")
        )
    )
    num_words = F.col("size") * F.col("row_count")
    sizes = units.groupBy("source").agg(
        F.sum(num_words).alias("source_size"), F.count("*").alias("contenders")
    )
    sources = checkpoint_to_parquet(
        compute_source_targets(sizes, weights, budget, max_copies).withColumnRenamed(
            "source", "named"
        )
    )
    source_count, max_units = sources.agg(F.count("*"), F.max("contenders")).first()

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    undecided = units.join(
        broadcast_if_small(sources, source_count),
        F.col("source").eqNullSafe(F.col("named")),
    )
    undecided = undecided.drop("named").withColumns(
        {
            "copies": F.floor(rate).cast("int"),
            "words": num_words.cast("double"),
            "mass": (rate - F.floor(rate)) * num_words,
        }
    )

    decided = []
    while not decided or fan_in ** len(decided) < (max_units or 0):
        level = checkpoint_to_parquet(
            _sample_tree_level(
                undecided, F.xxhash64("unit", F.lit(seed), F.lit(len(decided))), fan_in
            )
        )
        decided.append(level.filter("mass IS NULL"))
        undecided = level.filter("mass IS NOT NULL")
    rounded = undecided.withColumn(
        "copies", F.col("copies") + (2 * F.col("mass") > F.col("words")).cast("int")
    )
    return union_all([*decided, rounded])


def _sample_tree_level(
    undecided: DataFrame, unit_hash: Column, fan_in: int
) -> DataFrame:
    """Hash-partition each source's units into nodes of about ``fan_in`` units, and decide all but one per node.

    ``mass`` is the expected number of words beyond a unit's ``copies``, and becomes null once the unit is decided.
    """
    num_nodes = F.ceil(F.col("contenders") / fan_in)
    bucketed = undecided.withColumns(
        {
            "contenders": num_nodes,
            "node": F.pmod(unit_hash, num_nodes),
            "draw": F.shiftrightunsigned(F.xxhash64(unit_hash), 11) / 2.0**53,
        }
    )
    # Pair long documents first: short ones rarely have enough mass to decide them, leaving them to the final rounding.
    entry = F.struct(
        "words", "unit", "mass", "draw", F.struct(*undecided.columns).alias("row")
    )
    nodes = bucketed.groupBy("source", "node").agg(
        F.sort_array(F.collect_list(entry), asc=False).alias("entries")
    )
    return nodes.select(F.inline(_pivotal_sample(F.col("entries"))))


def _pivotal_sample(entries: Column) -> Column:
    def make_state(pivot_index: Column, mass: Column, selected: Column) -> Column:
        return F.struct(
            pivot_index.alias("holder"), mass.alias("mass"), selected.alias("winners")
        )

    def apply_pivotal_step(acc: Column, candidate_index: Column) -> Column:
        pivot = entries[acc.holder]
        candidate = entries[candidate_index]
        total_mass = acc.mass + candidate.mass

        def transfer_mass(recipient: Column, capacity: Column, donor: Column) -> Column:
            """Round the recipient up if it reaches capacity; otherwise give it all the mass and round the donor down."""
            rounded_up = make_state(
                donor, total_mass - capacity, F.concat(acc.winners, F.array(recipient))
            )
            return F.when(
                (total_mass >= capacity) & (capacity > 0), rounded_up
            ).otherwise(make_state(recipient, total_mass, acc.winners))

        gain = F.least(pivot.words - acc.mass, candidate.mass)
        loss = F.least(acc.mass, candidate.words - candidate.mass)
        pivot_gains = candidate.draw * (gain + loss) <= loss
        return F.when(
            pivot_gains, transfer_mass(acc.holder, pivot.words, candidate_index)
        ).otherwise(transfer_mass(candidate_index, candidate.words, acc.holder))

    def apply_decisions(final_state: Column) -> Column:
        def update_row(entry: Column, index: Column) -> Column:
            copies = entry.row.copies + F.array_contains(
                final_state.winners, index
            ).cast("int")
            return entry.row.withField("copies", copies).withField(
                "mass", F.when(index == final_state.holder, final_state.mass)
            )

        return F.transform(entries, update_row)

    candidate_indices = F.slice(
        F.sequence(F.lit(0), F.size(entries) - 1), 2, F.size(entries)
    )
    return let(
        F.aggregate(
            candidate_indices,
            make_state(F.lit(0), entries[0].mass, F.array().cast("array<int>")),
            apply_pivotal_step,
        ),
        apply_decisions,
    )
