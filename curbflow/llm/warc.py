"""WARC 1.1 (ISO 28500): build records from pages, write and read ``.warc.gz`` files, and resolve revisits.

A record is a row with ``header`` (the WARC and HTTP header bytes), ``payload`` and ``carries_payload``, the same
schema that :mod:`curbflow.llm.archive` stores.
"""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.llm.archive import strong_digest
from curbflow.llm.batches import map_records
from curbflow.llm.corpus import to_utf8_bytes
from curbflow.operators.frames import broadcast_if_small
from curbflow.scratch import checkpoint_to_parquet
from curbflow.sources.files import StoragePath

REVISIT_FROM_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_END = b"\r\n\r\n"
_GZIP_LEVEL = 4
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_PARSED_SCHEMA = (
    "record_id string, record_type string, url string, page_id long, refers_to_record string, "
    "header binary, payload binary, carries_payload boolean"
)


def build_page_records(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = REVISIT_FROM_BYTES,
) -> DataFrame:
    """Build one record per row of ``pages``, with the UTF-8 ``html`` as its payload; null is treated as empty.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` becomes
    the response and the others become revisits. Ties go to the larger url, null ids rank lowest, and rows that match
    a response in all three columns are also responses. A missing url is written as ``about:blank``, and spaces and
    control characters in urls are percent-encoded. ``captured_at`` defaults to now. Empty input returns no records.
    """
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        F.struct("page_id", "url").alias("page"), to_utf8_bytes("html").alias("payload")
    )
    captures = captures.withColumn("digest", strong_digest("payload"))
    by_payload = captures.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = checkpoint_to_parquet(
        by_payload.agg(F.max("page").alias("original"), F.count("*").alias("n")).filter(
            "n > 1"
        )
    )
    captures = captures.join(
        broadcast_if_small(originals, originals.count()), "digest", "left"
    )

    is_revisit = F.coalesce(F.col("original") != F.col("page"), F.lit(False))
    payload_size = F.length("payload")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": payload_size},
    )
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id("page"),
            "WARC-Date": warc_date,
            "WARC-Target-URI": _target_uri(F.col("page.url")),
            "WARC-Page-ID": F.col("page.page_id"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": F.octet_length(http_header)
            + F.when(is_revisit, 0).otherwise(payload_size),
        },
    )
    header = F.concat(warc_header, http_header).cast("binary").alias("header")
    return captures.select(header, "payload", (~is_revisit).alias("carries_payload"))


def write_files(records: DataFrame, folder: str) -> None:
    """Write one ``.warc.gz`` file per partition into a new folder, with a gzip member per record.

    Uses Spark's text writer, so any file system is supported and task retries leave no duplicates. The writer appends
    a line separator to each row. A gzip member under 16 MB ends in a zero byte, so that byte doubles as the separator.
    """

    def compress(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (record,) in rows:
            parts = (
                [record + _RECORD_END]
                if len(record) + len(_RECORD_END) < 1 << 24
                else [record, _RECORD_END]
            )
            yield (
                b"".join(gzip.compress(part, _GZIP_LEVEL, mtime=0) for part in parts)[
                    :-1
                ],
            )

    record_bytes = F.when(
        F.col("carries_payload"), F.concat("header", "payload")
    ).otherwise(F.col("header"))
    gzip_members = map_records(
        records.select(record_bytes.alias("record")), compress, "member binary"
    )
    gzip_members.select(F.col("member").cast("string")).write.text(
        folder, compression="none", lineSep="\0"
    )
    output_dir = StoragePath(records.sparkSession, folder)
    for name in output_dir.names():
        if name.endswith(".txt"):
            target_path = output_dir / f"{name.removesuffix('.txt')}.warc.gz"
            if not output_dir.file_system.rename(
                (output_dir / name).hadoop_path, target_path.hadoop_path
            ):
                raise OSError(f"Could not name {target_path}.")


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read records from a folder's ``.warc`` and ``.warc.gz`` files. Each file must fit in a task's memory.

    Returns the record columns plus ``record_id``, ``record_type``, ``url``, ``page_id`` and ``refers_to_record``.
    The read fails on a truncated record or a payload digest mismatch.
    """

    def parse(files: Iterator[tuple]) -> Iterator[tuple]:
        for path, content in files:
            stream = io.BytesIO(content)
            try:
                yield from _parse_records(
                    gzip.GzipFile(fileobj=stream)
                    if content.startswith(b"\x1f\x8b")
                    else stream
                )
            except (ValueError, EOFError, gzip.BadGzipFile) as exc:
                raise ValueError(f"{path} is damaged: {exc}") from exc

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return map_records(files.select("path", "content"), parse, _PARSED_SCHEMA)


def resolve_revisits(records: DataFrame, *inherited_columns: str) -> DataFrame:
    """Return responses and revisits with ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``inherited_columns``.

    A revisit inherits those columns, such as ``payload``, from the response whose page it ``refers_to``. They are null
    if that response is missing. ``records`` is scanned three times, so materialize it first.
    """
    base_columns = ("page_id", "url", "record_type")
    responses = records.filter("record_type = 'response'")
    targets = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *inherited_columns
    )
    revisits = records.filter("record_type = 'revisit'").select(
        *base_columns, "refers_to_record"
    )
    referenced = targets.join(
        revisits.select("refers_to_record").distinct(), "refers_to_record", "left_semi"
    )
    resolved = revisits.join(
        checkpoint_to_parquet(referenced.dropDuplicates(["refers_to_record"])),
        "refers_to_record",
        "left",
    )
    columns = (*base_columns, "refers_to", *inherited_columns)
    return (
        responses.withColumn("refers_to", F.lit(None).cast("long"))
        .select(*columns)
        .union(resolved.select(*columns))
    )


def _format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block, omitting fields with null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n"))


def _record_id(page_column: str) -> Column:
    """Derive a version 8 UUID from a page's id, url and payload, so it is deterministic across task retries."""
    hex_digest = F.sha2(F.concat(F.to_json(page_column), F.hex("digest")), 256)
    return F.regexp_replace(
        hex_digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    unsafe_pattern = r"[\x00-\x20\x7F]"

    def percent_encode(char: Column) -> Column:
        return F.when(
            char.rlike(unsafe_pattern), F.format_string("%%%02X", F.ascii(char))
        ).otherwise(char)

    escaped = F.when(
        url.rlike(unsafe_pattern),
        F.array_join(F.transform(F.split(url, ""), percent_encode), ""),
    ).otherwise(url)
    return F.when(url != "", escaped).otherwise("about:blank")


def _parse_records(stream: BinaryIO) -> Iterator[tuple]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {version[:40]!r}")
        header, fields = _read_fields(stream)
        length = int(fields.get("content-length", ""))
        block = stream.read(length)
        if len(block) != length or stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(f"the record {fields.get('warc-record-id')} is cut short")
        http_header_end = (
            _HTTP_HEADER_END.search(block)
            if fields.get("content-type", "").startswith("application/http")
            else None
        )
        payload_start = http_header_end.end() if http_header_end else 0
        record_type = fields.get("warc-type")
        payload = block[payload_start:]
        if record_type == "response" and "warc-truncated" not in fields:
            _verify_digest(payload, fields.get("warc-payload-digest", ""))
        page_id = int(fields["warc-page-id"]) if "warc-page-id" in fields else None
        metadata = (
            fields.get("warc-record-id"),
            record_type,
            fields.get("warc-target-uri"),
            page_id,
        )
        carries_payload = record_type != "revisit" or bool(payload)
        yield *metadata, fields.get("warc-refers-to"), version + header + block[
            :payload_start
        ], payload, carries_payload


def _read_fields(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """Read up to and including the next blank line. Return the raw bytes and the fields keyed by lowercase name."""
    lines, fields, name = [], {}, ""
    while (line := stream.readline()).rstrip(b"\r\n"):
        lines.append(line)
        if line[0] in b" \t" and name:
            fields[name] = (
                f"{fields[name]} {line.strip().decode(errors='replace')}".strip()
            )
        else:
            raw_name, _, value = line.partition(b":")
            name = raw_name.decode(errors="replace").lower()
            fields[name] = value.strip().decode(errors="replace")
    return b"".join([*lines, line]), fields


def _verify_digest(payload: bytes, expected_digest: str) -> None:
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, payload).digest()
        if value != digest.hex() and value.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise ValueError(f"a payload doesn't match its digest {expected_digest}")
