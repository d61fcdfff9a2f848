"""Write web pages as WARC archives, and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each
byte range therefore reports only candidate records, with the next offset implied by each one's
length. Real records are those reachable from offset 0, which pointer jumping finds in a logarithmic
number of passes. Payloads are read afterwards and are never shuffled.
"""

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_replace,
    sequence,
    sha1,
    substring,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stockgap.llm.expressions import let
from stockgap.llm.runtime import Materialiser, broadcast_if_small, working_tables
from stockgap.llm.warc_records import RECORD_END, open_archive
from stockgap.operators.joins import skew_aware_join
from stockgap.session import materialize_to_scratch

_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 4 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Base32 alphabets used by Spark's conv and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


class CorruptArchiveError(ValueError):
    """Raised when an archive's chain of valid records ends before the end of the file."""


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC files."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = [
            conv(substring(hex_digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
        ]
        padded = concat(*[lpad(group, 8, "0") for group in groups])
        return translate(padded, _CONV_DIGITS, _BASE32_DIGITS)

    return let(sha1(payload), hex_to_base32)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: dt.datetime,
    min_revisit_bytes: int = 0,
) -> None:
    """Write one WARC 1.1 record per row to a new directory, with one uncompressed file per task.

    The payload is UTF-8 encoded ``html``, with nulls treated as empty. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` is written as
    a response record and the rest as revisit records. The id is stored in the ``Page-ID`` field.
    Rows with a null id are written as responses, and duplicate rows are not dropped. A null URL
    becomes ``about:blank``, and line breaks in URLs are percent-encoded.

    Output goes through Spark's text writer, so task retries do not produce duplicates.
    """
    payloads = pages.select("page_id", "url", coalesce("html", lit("")).alias("html"))
    payloads = payloads.withColumn("digest", payload_digest("html"))
    with working_tables(pages.sparkSession) as materialize:
        duplicate_digests = materialize(
            payloads.where(octet_length("html") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
            .where(col("copies") > 1)
        )
        records = skew_aware_join(
            payloads,
            broadcast_if_small(duplicate_digests, length("digest")),
            ["digest"],
        )
        records.select(_serialise_record(captured_at)).write.text(
            output_dir, lineSep=RECORD_END.decode()
        )


def read_archives(
    spark: SparkSession, input_dir: str, range_bytes: int = 8 << 20, strict: bool = True
) -> DataFrame:
    """Read all WARC records in a directory.

    Returns ``file``, ``offset``, ``fields`` (keyed by lowercase name), ``http_head`` and
    ``payload``. The payload is the content block without any HTTP header section; transfer and
    content encodings are not decoded. A corrupt file raises ``CorruptArchiveError`` if ``strict``
    is set, and otherwise yields the records before the corruption. Empty files yield no records.
    """
    file_listing = spark.read.format("binaryFile").load(input_dir)
    with working_tables(spark) as materialize:
        files = materialize(
            file_listing.select(col("_metadata.file_path").alias("file"), "length")
        )
        num_ranges = ceil(col("length") / range_bytes)
        total_ranges, max_ranges = files.agg(
            F.sum(num_ranges), F.max(num_ranges)
        ).first()
        exit_offsets = materialize(_range_exits(files, range_bytes, total_ranges or 1))
        reachable_offsets = materialize_to_scratch(
            _find_reachable_offsets(
                files, exit_offsets, max_ranges or 0, materialize
            ).join(files, "file")
        )
    if strict:
        _raise_if_corrupt(reachable_offsets)
    stop = (floor(col("offset") / range_bytes) + 1) * range_bytes
    return (
        reachable_offsets.where(col("offset") < col("length"))
        .select("file", "offset", least(stop, "length").alias("stop"))
        .repartition(total_ranges or 1)
        .mapInArrow(_read_ranges, from_arrow_schema(_RECORDS_SCHEMA))
    )


def _serialise_record(captured_at: dt.datetime) -> Column:
    """Serialise a WARC record without its terminator, omitting null-valued header fields."""
    warc_date = captured_at.astimezone(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def build_record_id(id_col: str) -> Column:
        page_key = coalesce(col(id_col).cast("string"), "url")
        uuid_name = concat_ws(" ", page_key, "digest", lit(warc_date))
        uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
        return regexp_replace(
            md5(uuid_name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    is_revisit = col("page_id") < col("original")
    url = coalesce("url", lit("about:blank"))
    block = concat(
        lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        octet_length("html"),
        lit("\r\n\r\n"),
        when(is_revisit, "").otherwise(col("html")),
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": regexp_replace(
            regexp_replace(url, "\r", "%0D"), "\n", "%0A"
        ),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Refers-To": when(is_revisit, build_record_id("original")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block),
    }
    header_lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    return concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit(""), block)


def _range_exits(files: DataFrame, range_bytes: int, num_partitions: int) -> DataFrame:
    """Map each candidate's ``offset`` to the ``target`` where its chain exits the range or ends."""

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for byte_range in (row for batch in batches for row in batch.to_pylist()):
            with open_archive(byte_range["file"]) as archive:
                candidates = list(
                    archive.candidates(
                        byte_range["start"], byte_range["start"] + range_bytes
                    )
                )
            exit_offsets: dict[int, int] = {}
            for offset, next_offset in reversed(candidates):
                exit_offsets[offset] = exit_offsets.get(next_offset, next_offset)
            if exit_offsets:
                columns = [
                    [byte_range["file"]] * len(exit_offsets),
                    list(exit_offsets),
                    list(exit_offsets.values()),
                ]
                yield pa.record_batch(columns, ["file", "offset", "target"])

    start_offsets = sequence(
        lit(0), greatest(col("length") - 1, lit(0)), lit(range_bytes)
    )
    byte_ranges = files.select(
        "file", explode(start_offsets).alias("start")
    ).repartition(num_partitions)
    return byte_ranges.mapInArrow(scan_ranges, "file string, offset long, target long")


def _find_reachable_offsets(
    files: DataFrame, exit_offsets: DataFrame, max_hops: int, materialize: Materialiser
) -> DataFrame:
    """Find the offsets where the record chain starting at offset 0 enters a byte range or ends."""
    join_keys = ["file", "offset"]
    reachable = files.select("file", lit(0).cast("long").alias("offset"))
    jumps = exit_offsets.join(
        reachable.union(exit_offsets.select("file", "target")).distinct(),
        join_keys,
        "semi",
    )
    for _ in range(max_hops.bit_length()):
        jumps = materialize(jumps)
        reachable = materialize(
            reachable.union(jumps.join(reachable, join_keys).select("file", "target"))
        )
        next_jumps = jumps.selectExpr("file", "offset AS target", "target AS beyond")
        jumps = jumps.join(next_jumps, ["file", "target"]).selectExpr(
            *join_keys, "beyond AS target"
        )
    return reachable


def _raise_if_corrupt(reachable_offsets: DataFrame) -> None:
    end_offsets = reachable_offsets.groupBy("file", "length").agg(
        F.max("offset").alias("end")
    )
    if (
        corrupt_file := end_offsets.where(col("end") < col("length"))
        .orderBy("file")
        .first()
    ):
        raise CorruptArchiveError(
            f"No record at offset {corrupt_file['end']} of {corrupt_file['file']}."
        )


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        for row in _iter_records(**byte_range):
            rows.append(row)
            buffered_bytes += len(row["payload"]) + 100 * len(row["fields"])
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _iter_records(file: str, offset: int, stop: int) -> Iterator[dict]:
    with open_archive(file) as archive:
        while offset < stop and (record := archive.record_at(offset)):
            fields, payload, next_offset = record
            http_head = None
            if fields.get("content-type", "").startswith("application/http"):
                http_head, _, payload = payload.partition(b"\r\n\r\n")
                http_head = http_head.decode("latin-1")
            yield dict(
                zip(
                    _RECORDS_SCHEMA.names,
                    (file, offset, fields, http_head, payload),
                    strict=True,
                )
            )
            offset = next_offset
