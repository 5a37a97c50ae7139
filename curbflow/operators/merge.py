"""Merge operations for keyed tables. Keys must be unique in both the stored and incoming rows."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_VIOLATION_MESSAGE = "Incoming rows have a repeated or null key"


class KeyViolation(ValueError):
    """Raised when incoming rows for a keyed table have a duplicate or null key."""


@contextmanager
def enforced_key(rows: DataFrame, key: Sequence[str]) -> Iterator[DataFrame]:
    """Yield ``rows`` with a lazy check that raises :class:`KeyViolation` on duplicate or null keys.

    The check runs in the job that consumes the rows, and adds no shuffle if they were just grouped by the key.
    """
    value_exprs = [
        F.expr(f"any_value({column}) AS {column}")
        for column in rows.columns
        if column not in key
    ]
    is_valid_key = " AND ".join(
        ["_copies = 1", *(f"{column} IS NOT NULL" for column in key)]
    )
    grouped = rows.groupBy(*key).agg(F.expr("count(*) AS _copies"), *value_exprs)
    try:
        yield grouped.filter(
            f"assert_true({is_valid_key}, '{KEY_VIOLATION_MESSAGE}') IS NULL"
        ).drop("_copies")
    except (PySparkException, Py4JJavaError) as error:
        if f"[USER_RAISED_EXCEPTION] {KEY_VIOLATION_MESSAGE}" in str(error):
            raise KeyViolation(f"{KEY_VIOLATION_MESSAGE} {tuple(key)}.") from error
        raise


def upserted(stored: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` by key. Matched rows are fully replaced, even by null values."""
    return stored.join(incoming, list(key), "left_anti").unionByName(incoming)


def accumulated(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add incoming sums to the stored totals idempotently.

    Both inputs have a ``last_load`` column, and all other non-key columns are sums. A stored row is only
    updated by a newer load, so a load is safe to retry even after a partial write.
    """
    sum_cols = [
        column for column in stored.columns if column not in (*key, "last_load")
    ]
    is_newer = "coalesce(new.last_load > old.last_load, old.last_load IS NULL)"
    return (
        stored.alias("old")
        .join(incoming.alias("new"), list(key), "full")
        .selectExpr(
            *key,
            *(
                f"IF({is_newer}, coalesce(old.{c} + new.{c}, old.{c}, new.{c}), old.{c}) AS {c}"
                for c in sum_cols
            ),
            "greatest(old.last_load, new.last_load) AS last_load",
        )
    )


def diff_by_key(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the changed keys with their ``change_type`` and non-key columns as ``old`` and ``new`` structs."""
    value_struct = F.struct(*(column for column in new.columns if column not in key))
    change_type_sql = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    return (
        old.select(*key, value_struct.alias("old"))
        .join(new.select(*key, value_struct.alias("new")), list(key), "full")
        .filter("old IS DISTINCT FROM new")
        .withColumn("change_type", F.expr(change_type_sql))
    )
