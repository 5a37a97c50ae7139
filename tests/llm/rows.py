"""Small corpus tables for tests. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.operators.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
PAGE_SCHEMA = "page_id long, url string, html string"
PYTHON_OPERATORS = ("Python", "Pandas", "Arrow", "ExistingRDD")


def prose(num_words: int, seed: object, vocab_size: int = 3000) -> str:
    """Generate random text with a heavily skewed word frequency distribution."""
    rng = random.Random(str(seed))
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("bacefuhkmo"[int(digit)] for digit in str(37 * word_id))
        for word_id in word_ids
    )


EDGE_CASE_DOCUMENTS = [
    (9001, None, "odd"),
    (9002, "", "odd"),
    (9003, " \t\r\n\x0b\x0c", None),
    (9004, "One", None),
    (9005, "one  TWO", "odd"),
    (9006, "ÉTÉ\u00a0été 😀 東京 \x00 \ufeff e\u0301", "ödd"),
    (9007, "said twice over and over", "odd"),
    (9007, "said twice over and over", "odd"),
    (9008, "an id with", "odd"),
    (9008, "two different texts", "odd"),
    (None, "said twice over and over", "odd"),
    (None, None, None),
    (-(2**63), "the lowest id", ""),
    (2**63 - 1, "x" * 200_000, "odd"),
    (9009, prose(60_000, "long"), "odd"),
]


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source])`` rows. The source defaults to "web"."""
    return create_local_df(
        spark, [(*row, "web")[:3] for row in rows], DOCUMENT_SCHEMA
    ).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in [*column_names.split(), "a.b c"]}
    )


def row_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_reference_sql(statement: str, corpus_dir: Path) -> pa.Table:
    """Run a SQL statement in DuckDB, with the documents and pages in ``corpus_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{corpus_dir / name}.parquet'"
            )
        return pa.table(connection.sql(statement))
