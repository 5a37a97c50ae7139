"""A content-addressed store for WARC records.

An archive is a folder with two Parquet tables. ``payloads`` stores deduplicated payloads, keyed by SHA-256 digest.
``headers`` stores the exact bytes that precede each record's payload, along with the payload's digest. Records are
reconstructed by joining on the digest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.operators.frames import broadcast_if_small
from curbflow.scratch import checkpoint_to_parquet

_HEADER_SCHEMA = "header binary, digest binary, carries_payload boolean"
_PAYLOAD_SCHEMA = "digest binary, payload binary"


def strong_digest(name: str) -> Column:
    return F.unhex(F.sha2(name, 256))


def write_archive(records: DataFrame, folder: str) -> None:
    """Write rows of ``header``, ``payload`` and ``carries_payload`` to a new archive. Fail if it already exists.

    A record that doesn't carry its payload, such as a revisit, is restored without it. Null bytes are treated as
    empty, and duplicate records each keep their header. Payloads that share a digest are compared in full before
    deduplication. Only those payloads are shuffled, after map-side partial aggregation.
    """
    payload = F.coalesce("payload", F.lit(b"")).alias("payload")
    hashed_records = records.select(
        F.coalesce("header", F.lit(b"")).alias("header"),
        payload,
        F.coalesce("carries_payload", F.lit(True)).alias("carries_payload"),
    ).withColumn("digest", strong_digest("payload"))
    _write_parquet(
        hashed_records.select("header", "digest", "carries_payload"),
        f"{folder}/headers",
    )

    digest_counts = (
        _read_parquet(records.sparkSession, f"{folder}/headers", _HEADER_SCHEMA)
        .groupBy("digest")
        .count()
    )
    duplicate_digests = checkpoint_to_parquet(
        digest_counts.filter("count > 1").select("digest")
    )
    duplicate_digests = broadcast_if_small(duplicate_digests, duplicate_digests.count())
    payloads = hashed_records.select("digest", "payload")
    min_payload = F.min("payload")
    max_payload = F.max("payload")
    verified_payload = F.when(min_payload == max_payload, min_payload).otherwise(
        _raise_digest_error("Two different payloads have the digest ")
    )
    deduplicated = (
        payloads.join(duplicate_digests, "digest", "left_semi")
        .groupBy("digest")
        .agg(verified_payload.alias("payload"))
    )
    _write_parquet(
        payloads.join(duplicate_digests, "digest", "left_anti").unionByName(
            deduplicated
        ),
        f"{folder}/payloads",
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived rows back byte for byte, in no guaranteed order.

    Each payload is verified against its digest; a missing or corrupt payload fails the read.
    """
    headers = _read_parquet(spark, f"{folder}/headers", _HEADER_SCHEMA)
    payloads = _read_parquet(spark, f"{folder}/payloads", _PAYLOAD_SCHEMA)
    digest_matches = strong_digest("payload") == F.col("digest")
    payload = F.when(digest_matches, F.col("payload")).otherwise(
        _raise_digest_error("The archive has lost or changed the payload ")
    )
    return headers.join(payloads, "digest", "left").select(
        "header", payload.alias("payload"), "carries_payload"
    )


def _raise_digest_error(message: str) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.hex("digest")))


def _write_parquet(df: DataFrame, folder: str) -> None:
    df.write.option("compression", "zstd").parquet(folder)


def _read_parquet(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(folder)
