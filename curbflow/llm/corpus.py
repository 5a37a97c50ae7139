"""Corpus table access and conventions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are separated by ASCII whitespace only, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def null_to_empty(col_name: str) -> Column:
    """Replace nulls in a text column with empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def to_utf8_bytes(col_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return null_to_empty(col_name).cast("binary").alias(col_name)


def row_key(*col_names: str) -> Column:
    """Return a null-safe 128-bit hash key over ``text`` and the given columns."""
    return F.unhex(
        F.md5(F.to_json(F.struct(*col_names, F.xxhash64("text").alias("text"))))
    )


def held_out(folds: int, fold: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Rows with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which is assumed to be tuned for the data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
