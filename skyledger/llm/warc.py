"""Read and write web archive (WARC 1.1) files as DataFrames with one row per record.

Each record has `headers`, an array of `name`/`value` structs in their original order, and a content `block`.
"""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.functions.logic import prevent_inlining, bind_value
from skyledger.scratch import resolve_hadoop_path

HEADERS_TYPE = "array<struct<name: string, value: string>>"
RECORDS_PER_FILE = 20_000
# Maximum number of records a task holds as Python objects at once.
RECORDS_PER_BATCH = 256

_STORED_RECORD_SCHEMA = f"file string, position bigint, headers {HEADERS_TYPE}, block binary, problem string"
_BATCH_BYTES = 1_000_000
_MAX_LINE_BYTES = 1 << 20
_GZIP_MAGIC, _GZIP_FORMAT = b"\x1f\x8b", 31
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_FOLDED_LINE = re.compile(r"\n[ \t]+")
# The base32 alphabets used by Spark and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def get_header(name: str) -> Column:
    """Return the first value in `headers` matching `name` (case-insensitive), or null if there is none."""
    return F.get(
        "headers", F.array_position(_lower_case_names(), name.lower()).cast("int") - 1
    )["value"]


def _lower_case_names() -> Column:
    """Lowercase the header names with an expression that Spark can compile and reuse.

    A higher-order function would interpret its lambda for each element and dominate the cost of the lookup.
    """
    return F.split(F.lower(F.array_join("headers.name", ":", "")), ":")


def digest(content: Column) -> Column:
    """Return the SHA-1 digest in the conventional WARC format: `sha1:` followed by base32."""

    def format_base32_digest(hex_digest: Column) -> Column:
        groups = (
            F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        )
        return F.concat(
            F.lit("sha1:"), F.translate(F.concat(*groups), _SPARK_DIGITS, _RFC_DIGITS)
        )

    return bind_value(F.sha1(content), format_base32_digest)


def record_id(*parts: Column) -> Column:
    """Build a deterministic UUIDv5 from `parts`, so that record IDs are stable across reruns."""

    def format_uuid(hashed: Column) -> Column:
        variant = F.substring(
            F.lit("89ab" * 4),
            F.instr(F.lit("0123456789abcdef"), hashed.substr(17, 1)),
            1,
        )
        third = F.concat(F.lit("5"), hashed.substr(14, 3))
        fourth = F.concat(variant, hashed.substr(18, 3))
        groups = F.concat_ws(
            "-",
            hashed.substr(1, 8),
            hashed.substr(9, 4),
            third,
            fourth,
            hashed.substr(21, 12),
        )
        return F.concat(F.lit("<urn:uuid:"), groups, F.lit(">"))

    hash_input = F.concat(
        F.lit(uuid.NAMESPACE_URL.bytes), F.concat_ws(" ", *parts).cast("binary")
    )
    return bind_value(F.sha1(hash_input), format_uuid)


def build_headers(fields: Mapping[str, Column | str]) -> Column:
    """Build a `headers` array from `fields`, omitting entries with a null value."""
    entries = (
        F.struct(F.lit(name), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    headers = F.array(
        *(entry.cast("struct<name: string, value: string>") for entry in entries)
    )
    return F.filter(headers, lambda field: field["value"].isNotNull())


def build_response_records(
    captures_df: DataFrame, extra_headers: Mapping[str, Column] | None = None
) -> DataFrame:
    """Build one response record per row from `url`, `captured_at` (UTC), `http_head` and `body`.

    `http_head` must include its terminating blank line. A null head or body is treated as empty, and a null URL or
    timestamp omits the corresponding header. Identical rows produce identical records.
    """
    head, body = (
        F.coalesce(F.col(name).cast("binary"), F.lit(b""))
        for name in ("http_head", "body")
    )
    # Avoid `date_format`: it converts through the session time zone, where this local time may not exist.
    timestamp = F.col("captured_at").cast("timestamp_ntz").cast("string")
    warc_date = F.concat(
        timestamp.substr(1, 10), F.lit("T"), timestamp.substr(12, 8), F.lit("Z")
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Date": warc_date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": digest(body),
        "WARC-Block-Digest": digest(F.concat(head, body)),
        "Content-Type": "application/http; msgtype=response",
    }
    headers = build_headers(fields | dict(extra_headers or {}))
    records_df = captures_df.select(
        headers.alias("headers"), F.concat(head, body).alias("block")
    )
    id_header = build_headers({"WARC-Record-ID": record_id(F.col("headers.value"))})
    return records_df.withColumn(
        "headers", prevent_inlining(F.concat(id_header, "headers"))
    )


def serialize_record() -> Column:
    """Serialize a record to bytes, recomputing Content-Length and replacing CR and LF in header values with spaces."""
    block = F.coalesce("block", F.lit(b""))
    lines = F.transform("headers", _header_line)
    length = F.concat(
        F.lit("Content-Length: "), F.octet_length(block), F.lit("\r\n\r\n")
    )
    return F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), lines, length).cast("binary"),
        block,
        F.lit(b"\r\n\r\n"),
    )


def _header_line(field: Column) -> Column:
    name = field["name"]
    value = F.coalesce(field["value"], F.lit(""))
    line = F.concat(
        name,
        F.lit(": "),
        F.replace(F.replace(value, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")),
    )
    return F.when(F.lower(name) != "content-length", line)


def write_archives(
    df: DataFrame,
    output_dir: str,
    level: int = 1,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write `*.warc.gz` files, with one gzip member per record, to a directory that must not already exist.

    Uses Spark's text writer, so any file system is supported and failed tasks leave no partial output. The writer
    appends a separator to each value, so each member's trailing zero byte is stripped and restored via `lineSep`.
    """

    def compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # This worker runs alongside another in the same task, so first release unused memory from earlier tasks.
        pa.default_memory_pool().release_unused()
        for batch in batches:
            for start in range(0, len(batch), RECORDS_PER_BATCH):
                records = batch["record"][start : start + RECORDS_PER_BATCH].to_pylist()
                yield pa.record_batch(
                    {"member": [_gzip_member(record, level)[:-1] for record in records]}
                )

    members_df = df.select(serialize_record().alias("record")).mapInArrow(
        compress_batches, "member binary"
    )
    members_df = members_df.select(F.col("member").cast("string"))
    members_df.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, compression="none", lineSep="\0"
    )
    file_system, path = resolve_hadoop_path(df.sparkSession, output_dir)
    for status in file_system.listStatus(path):
        if (name := status.getPath().getName()).endswith(".txt"):
            _, target_path = resolve_hadoop_path(
                df.sparkSession, f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
            )
            if not file_system.rename(status.getPath(), target_path):
                raise OSError(
                    f"{name} in {output_dir} could not be given its final name"
                )


def _gzip_member(record: bytes, level: int) -> bytes:
    """Gzip a record, ensuring that the output ends in a zero byte.

    The compressor's tables are sized to the record because initializing full-size tables is expensive.
    """
    window_bits = min(max(len(record).bit_length() + 1, 9), zlib.MAX_WBITS)
    compressor = zlib.compressobj(
        level, wbits=16 + window_bits, memLevel=window_bits - 7
    )
    member = compressor.compress(record) + compressor.flush()
    return member + _EMPTY_MEMBER if member[-1] else member


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files, with each record's source `file` and `position` in it.

    A task holds one whole file in memory. Corrupt records are not dropped: each produces a row with a `problem` and any
    readable headers, and parsing resumes at the next record. Only a decompression error aborts the rest of a file.
    """
    schema = to_arrow_schema(StructType.fromDDL(_STORED_RECORD_SCHEMA))

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            rows, size = [], 0
            for position, record in enumerate(_iter_records(content.as_py())):
                rows.append(record | {"file": file_path.as_py(), "position": position})
                if (
                    size := size
                    + len(record.get("block", b""))
                    + 100 * len(record["headers"])
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(parse, _STORED_RECORD_SCHEMA)
    )


def parse_fields(header_text: str) -> list[tuple[str, str]]:
    """Parse WARC or HTTP headers into (name, value) pairs, unfolding continuation lines."""
    fields = [
        line.partition(":")
        for line in _FOLDED_LINE.sub(" ", header_text.replace("\r", "")).split("\n")
    ]
    return [
        (name.strip(), value.strip(" \t")) for name, colon, value in fields if colon
    ]


class _GzipMemberReader(io.RawIOBase):
    """Reader for concatenated gzip members. Much faster than `GzipFile` when there are many small members."""

    def __init__(self, compressed: io.BytesIO):
        self._compressed = compressed
        self._inflater = zlib.decompressobj(_GZIP_FORMAT)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed:
            member_ended = self._inflater.eof
            unconsumed = (
                self._inflater.unused_data
                if member_ended
                else self._inflater.unconsumed_tail
            )
            data = unconsumed or self._compressed.read(io.DEFAULT_BUFFER_SIZE)
            if member_ended and not data:
                break
            if member_ended:
                self._inflater = zlib.decompressobj(_GZIP_FORMAT)
            if (
                not (decompressed := self._inflater.decompress(data, len(buffer)))
                and not data
            ):
                raise EOFError("The last gzip member is cut off")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _iter_records(content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(_GzipMemberReader(stream))
    lines = iter(lambda: stream.readline(_MAX_LINE_BYTES), b"")
    is_resyncing = False
    try:
        for line in lines:
            if _VERSION_LINE.fullmatch(line):
                yield (record := _read_next_record(stream))
                is_resyncing = "problem" in record
            elif line.strip() and not is_resyncing:
                is_resyncing = True
                yield {"headers": [], "problem": "bytes outside any record"}
    except (EOFError, zlib.error):
        yield {"headers": [], "problem": "damaged compression"}


def _read_next_record(stream: io.BufferedIOBase) -> dict:
    lines = []
    while (line := stream.readline()).strip(b"\r\n"):
        lines.append(line)
    headers = parse_fields(b"".join(lines).decode(errors="replace"))
    content_length = next(
        (value for name, value in headers if name.lower() == "content-length"), ""
    )
    if not re.fullmatch("[0-9]{1,18}", content_length):
        return {"headers": headers, "problem": "no valid length"}
    # Read in chunks so that a corrupt Content-Length cannot trigger a huge allocation.
    chunks, remaining = [], int(content_length)
    while remaining and (chunk := stream.read(min(remaining, _BATCH_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    return {"headers": headers, "block": b"".join(chunks)} | (
        {"problem": "cut off"} if remaining else {}
    )
