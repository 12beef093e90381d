"""Naming conventions for batches, ingested documents and quality reports."""

import re
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.clock import utc_now

# Collectors and downstream tools depend on these name formats.
DOCUMENT_INFIX = "_weather_"
DOCUMENT_SUFFIX = ".json"
BATCH_ID_FORMAT = "%04d%02d%02d_%02d%02d%02d"
BATCH_SUFFIX_PATTERN = r"_(\d{8}_\d{6})\.json\z"
REPORT_NAME_FORMAT = "invalid_records_%Y-%m-%d_%H-%M-%S.csv"

_BATCH_ID_PARTS = r"\A(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\z"
_LEADING_DATE = r"\A[12][0-9]{3}[01][0-9][0-3][0-9]"
_REPORT_DATE = r"\Ainvalid_records_([12][0-9]{3}-[01][0-9]-[0-3][0-9])"
_UNDATED = "undated"


def slugify(city_key: Column) -> Column:
    return F.replace(F.lower(city_key), F.lit(" "), F.lit("_"))


def document_name(city_key: Column, batch_id: Column) -> Column:
    return F.concat(
        slugify(city_key), F.lit(DOCUMENT_INFIX), batch_id, F.lit(DOCUMENT_SUFFIX)
    )


def batch_of_document(file_name: Column) -> Column:
    """Extract the batch id from the end of a document's file name, or return null if the name does not match."""
    return F.nullif(F.regexp_extract(file_name, BATCH_SUFFIX_PATTERN, 1), F.lit(""))


def format_batch_id(timestamp: Column) -> Column:
    """Format a batch's start timestamp as its id: yyyyMMdd_HHmmss."""
    extractors = (F.year, F.month, F.dayofmonth, F.hour, F.minute, F.second)
    return F.format_string(
        BATCH_ID_FORMAT, *(extract(timestamp) for extract in extractors)
    )


def new_batch_id() -> str:
    """Generate a batch id from the current UTC time."""
    return BATCH_ID_FORMAT % utc_now().timetuple()[:6]


def parse_batch_timestamp(batch_id: Column) -> Column:
    """Parse a batch id as a timestamp, or return null if it does not encode a valid one."""
    timestamp_str = F.regexp_replace(batch_id, _BATCH_ID_PARTS, "$1-$2-$3 $4:$5:$6")
    return F.when(
        batch_id.rlike(_BATCH_ID_PARTS), timestamp_str.try_cast("timestamp_ntz")
    )


def batch_day(batch_id: Column) -> Column:
    """Return the yyyyMMdd prefix of a batch id."""
    return F.substring(batch_id, 1, len("yyyyMMdd"))


def day_folder(batch_id: Column) -> Column:
    """Return a batch's daily partition. Ids without a date prefix share one partition instead of getting one each."""
    return F.when(batch_id.rlike(_LEADING_DATE), batch_day(batch_id)).otherwise(
        _UNDATED
    )


def day_folders(batch_ids: Iterable[str]) -> set[str]:
    """Return the daily partitions for the given batch ids. Driver-side equivalent of `day_folder`."""
    matches = (re.match(_LEADING_DATE, batch_id) for batch_id in batch_ids)
    return {match.group() if match else _UNDATED for match in matches}


def report_name(written_at: datetime) -> str:
    return written_at.strftime(REPORT_NAME_FORMAT)


def report_day(file_name: Column) -> Column:
    """Return a report's daily partition from the date in its file name. Undated names share one partition."""
    return F.when(
        file_name.rlike(_REPORT_DATE), F.regexp_extract(file_name, _REPORT_DATE, 1)
    ).otherwise(_UNDATED)
