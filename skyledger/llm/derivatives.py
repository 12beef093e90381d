"""Derive metadata and plain-text records, the two most commonly used crawl outputs, from WARC responses.

Both record types reference the source response by ID and copy its date, URL and digests, so each can be traced and
verified independently. No shuffle is required.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from skyledger.llm.warc import (
    RECORDS_PER_BATCH,
    digest,
    get_header,
    build_headers,
    read_archives,
    record_id,
    write_archives,
)
from skyledger.llm.web_pages import RESPONSE_SCHEMA, read_response

METADATA, CONVERSION = "metadata", "conversion"


def derive(records: DataFrame) -> DataFrame:
    """Build a metadata record for each response in `records`, plus a conversion record for each 2xx page.

    The metadata record is JSON containing all WARC and HTTP headers in their original order, the recomputed digests,
    the page's title, meta tags and links, and any parse error. Its `WARC-Concurrent-To` header references the
    conversion record, which holds the page text (possibly empty) in UTF-8. Non-standard headers are copied to both.

    Empty, null and unparseable responses still produce a metadata record. If a response has no ID, its derived records
    do not reference it. Duplicate responses produce duplicate records with the same IDs. Other record types are ignored.
    """
    response_type = StructType.fromDDL(RESPONSE_SCHEMA)
    arrow_type = to_arrow_type(response_type)

    @F.arrow_udf(response_type)
    def parse_responses(blocks: pa.Array) -> pa.Array:
        chunks = (
            blocks[start : start + RECORDS_PER_BATCH]
            for start in range(0, len(blocks), RECORDS_PER_BATCH)
        )
        parsed_chunks = [
            pa.array(map(read_response, chunk.to_pylist()), arrow_type)
            for chunk in chunks
        ]
        # The system allocator releases large buffers immediately, whereas Arrow's default pool would retain them.
        return pa.concat_arrays(parsed_chunks, pa.system_memory_pool())

    block = F.coalesce("block", F.lit(b""))
    source_columns = {
        "source_id": get_header("WARC-Record-ID"),
        "date": get_header("WARC-Date"),
        "url": get_header("WARC-Target-URI"),
        "block_digest": digest(block),
        "payload_digest": digest(
            F.substring(block, F.col("http.head_length") + 1, F.octet_length(block))
        ),
    }
    responses = (
        records.select("headers", "block")
        .where(F.lower(get_header("WARC-Type")) == "response")
        .withColumn("http", parse_responses(block))
        .withColumns(source_columns | {"block_length": F.octet_length(block)})
    )

    def build_id(warc_type: str) -> Column:
        return record_id(
            F.lit(warc_type), *map(F.col, ("source_id", "date", "url", "block_digest"))
        )

    def build_record(
        warc_type: str,
        content_type: str,
        content: Column,
        concurrent_to: Column | None = None,
    ) -> Column:
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": build_id(warc_type),
            "WARC-Concurrent-To": concurrent_to,
        }
        record_headers = build_headers(fields | {"Content-Type": content_type}).alias(
            "own_headers"
        )
        return F.struct(record_headers, content.cast("binary").alias("block"))

    has_text = F.col("http.text").isNotNull() & F.col("http.status").between(200, 299)
    metadata = build_record(
        METADATA,
        "application/json",
        _record_metadata(),
        F.when(has_text, build_id(CONVERSION)),
    )
    conversion = F.when(
        has_text,
        build_record(CONVERSION, "text/plain; charset=utf-8", F.col("http.text")),
    )
    derived = responses.select(
        _inherited_headers().alias("inherited"),
        F.array(metadata, conversion).alias("both"),
    )
    derived = derived.select("inherited", F.inline_outer("both")).where(
        F.col("block").isNotNull()
    )
    block_headers = build_headers(
        {
            "WARC-Block-Digest": digest(F.col("block")),
            "Content-Length": F.octet_length("block"),
        }
    )
    return derived.select(
        F.concat("own_headers", "inherited", block_headers).alias("headers"), "block"
    )


def _inherited_headers() -> Column:
    reference_fields = {
        "WARC-Refers-To": F.col("source_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Refers-To-Block-Digest": F.coalesce(
            get_header("WARC-Block-Digest"), "block_digest"
        ),
        "WARC-Refers-To-Payload-Digest": F.coalesce(
            get_header("WARC-Payload-Digest"), "payload_digest"
        ),
    }
    return F.concat(
        build_headers(reference_fields),
        F.filter("headers", lambda field: ~_is_standard_header(field["name"])),
    )


def _is_standard_header(name: Column) -> Column:
    return name.startswith("WARC-") | name.rlike("(?i)^(warc|content)-")


def _record_metadata() -> Column:
    """Build the metadata JSON. Digests other than Base32 SHA-1 are kept in the headers but not verified."""
    declared_digest = get_header("WARC-Block-Digest")
    digest_matches = F.when(
        declared_digest.rlike("(?i)^sha1:[a-z2-7]{32}$"),
        F.lower(declared_digest) == F.lower("block_digest"),
    )
    return F.to_json(
        F.struct(
            F.struct(
                "headers",
                "block_length",
                "block_digest",
                digest_matches.alias("digest_matches"),
            ).alias("warc"),
            F.struct(
                "http.status_line", "http.status", "http.headers", "payload_digest"
            ).alias("http"),
            F.struct("http.charset", "http.title", "http.metas", "http.links").alias(
                "page"
            ),
            "http.problem",
        )
    )


def build_derivatives(
    spark: SparkSession, input_path: str, output_dir: str, skip_corrupt: bool = False
) -> None:
    """Derive records from all WARC files under `input_path` and write them as new WARC files in `output_dir`.

    A corrupt file fails the job with an error that includes the file name, unless `skip_corrupt` is set.
    """
    error = F.col("problem")
    raise_error = F.raise_error(F.concat_ws(": ", "file", error)).cast("boolean")
    is_valid = F.when(error.isNull(), True).otherwise(
        F.lit(False) if skip_corrupt else raise_error
    )
    write_archives(derive(read_archives(spark, input_path).where(is_valid)), output_dir)
