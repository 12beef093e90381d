"""Fetch current conditions for many locations from the weather provider's API, in parallel across executors."""

from collections.abc import Callable, Iterator
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import utc_now
from skyledger.schema import RESPONSE_SCHEMA, to_ddl

TIMEOUT_SECONDS = 10

# Takes a URL and returns the response status and body, or (None, None) if no response was received.
HttpGetter = Callable[[str], tuple[int | None, str | None]]

_LOCATION_COLUMNS = ("collector_id", "city_key", "coords")
_HTTP_RESULT_TYPE = pa.struct(
    {"requested_at": pa.timestamp("us"), "http_status": pa.int32(), "body": pa.string()}
)
_LOCATION_RESPONSE_SCHEMA = {
    name: RESPONSE_SCHEMA[name]
    for name in (*_LOCATION_COLUMNS, *(field.name for field in _HTTP_RESULT_TYPE))
}


def http_get(url: str) -> tuple[int | None, str | None]:
    """Fetch a URL's status and body. Failures are returned, not raised, so one location cannot fail the batch."""
    try:
        try:
            response = urlopen(url, timeout=TIMEOUT_SECONDS)
        except HTTPError as http_error:
            response = http_error
        with response:
            # A file: URL, such as one pointing to a recorded response, has no status code.
            return response.status or 200, response.read().decode(
                "utf-8", errors="replace"
            )
    except (OSError, HTTPException):
        return None, None


def request_locations(
    locations: DataFrame,
    batch_id: str,
    url_template: str,
    http_getter: HttpGetter = http_get,
) -> DataFrame:
    """Fetch one response per (`collector_id`, `city_key`, `coords`, `api_key`) row. The output omits `api_key`.

    `url_template` contains `{api_key}` and `{coords}` placeholders. Each core makes one request at a time. The requests
    are sent every time the result is evaluated, so materialize it before use.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = (
                url_template.format(
                    api_key=quote(row["api_key"], safe=""),
                    coords=quote(row["coords"] or "", safe=","),
                )
                for row in batch.to_pylist()
            )
            responses = pa.array(
                [(utc_now(), *http_getter(url)) for url in urls], _HTTP_RESULT_TYPE
            )
            yield pa.record_batch(
                batch.select(_LOCATION_COLUMNS).columns + responses.flatten(),
                list(_LOCATION_RESPONSE_SCHEMA),
            )

    return (
        locations.repartition(locations.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(fetch_partition, to_ddl(_LOCATION_RESPONSE_SCHEMA))
        .withColumn("batch_id", F.lit(batch_id))
        .withColumn(
            "request_id", F.xxhash64("collector_id", "city_key", "requested_at")
        )
        .select(*RESPONSE_SCHEMA)
    )
