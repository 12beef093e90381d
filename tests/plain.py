"""Row-by-row, pure-Python reference implementations used to verify the library's Spark results."""

import json
import math
import re
import statistics
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from skyledger.schema import FIELD_NAMES, FIELDS, MEASURE_FIELDS

WHITESPACE = " \t\n\r\x0b\x0c"
INVALID = object()


def number(text: str | None) -> float | None:
    if text is None or not set(text.strip(WHITESPACE)) <= set("0123456789+-.eE"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def whole(text: str | None) -> int | None:
    value = number(text)
    rounded = (
        None if value is None else int(Decimal(value).to_integral_value(ROUND_HALF_UP))
    )
    return rounded if rounded is not None and -(2**31) <= rounded < 2**31 else None


def time(text: str | None) -> datetime | None:
    pattern = (
        r"(\d{4})-(\d\d?)-(\d\d?)(?:[ T](\d\d?):(\d\d?)(?::(\d\d?)(?:\.(\d+))?)?)?"
    )
    match = re.fullmatch(pattern, (text or "").strip(WHITESPACE), re.ASCII)
    if not match:
        return None
    *fields, fraction = match.groups("0")
    try:
        return datetime(*map(int, fields), int(fraction[:6].ljust(6, "0")))
    except ValueError:
        return None


def parse_strict_json(text: str | None, read_number: Callable | None = None):
    """Parse strict JSON (no NaN or Infinity literals), returning INVALID on failure."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=read_number,
            parse_float=read_number,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return INVALID


def is_usable(response: dict) -> bool:
    status = response["http_status"]
    body = parse_strict_json(response["body"])
    return status is not None and status < 400 and isinstance(body, dict) and body != {}


def flatten_document(content: str) -> list[dict]:
    """Flatten a JSON file's content into rows. Assumes no extracted field is an object or array."""

    def extract_field(node, path: str) -> str | None:
        for key in path.split("."):
            node = node.get(key) if isinstance(node, dict) else None
        return json.dumps(node) if isinstance(node, bool) else node

    value = parse_strict_json(content, read_number=str)
    documents = (
        value
        if isinstance(value, list)
        else [value] if content.strip(WHITESPACE) else []
    )
    return [
        {field.name: extract_field(document, field.path) for field in FIELDS}
        for document in documents
    ]


def get_quarantine_rows(flat_rows: Iterable[dict]) -> list[dict]:
    """Return one quarantine row per distinct flat row and violated rule."""
    parsers = dict.fromkeys(MEASURE_FIELDS, number) | {
        "humidity": whole,
        "local_time": time,
    }
    quarantine_rows = []
    for items, dup_count in Counter(tuple(row.items()) for row in flat_rows).items():
        row = dict(items)
        violations = {
            "null_fields": any(row[name] is None for name in FIELD_NAMES),
            "bad_timestamps": not time(row["local_time"]) or not observed_at(row),
            "duplicate_fields": dup_count > 1,
            "bad_datatypes": any(
                row[name] is not None and parse(row[name]) is None
                for name, parse in parsers.items()
            ),
        }
        for rule in filter(violations.get, violations):
            quarantine_rows.append(
                row
                | {
                    "dq_type": rule,
                    "dup_count": dup_count if rule == "duplicate_fields" else None,
                }
            )
    return quarantine_rows


def observed_at(row: dict) -> datetime | None:
    """Return the row's observation timestamp, or None if it is missing, unparseable or before 1900."""
    value = time(row["last_updated"])
    return value if value and value.year >= 1900 else None


def get_distinct_readings(history: Iterable[dict]) -> list[dict]:
    """Deduplicate readings, ignoring batch_id and local_time, and keep those with a valid observation timestamp."""
    distinct = {
        tuple((row | {"batch_id": None, "local_time": None}).values()): row
        for row in history
    }
    return [row for row in distinct.values() if observed_at(row)]


def group_rows(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def compute_sigma_clipped_stats(
    values: list[float],
) -> tuple[int, int, int, float, float]:
    """Apply iterative three-sigma clipping and return (input count, inlier count, iterations, inlier mean, inlier stddev)."""
    inliers, iterations = values, 0
    while True:
        mean, stddev = statistics.fmean(inliers), statistics.pstdev(inliers)
        within_bounds = [
            value for value in inliers if abs(value - mean) <= 3 * stddev + 1e-9
        ]
        if len(within_bounds) == len(inliers):
            return len(values), len(inliers), iterations, mean, stddev
        inliers, iterations = within_bounds, iterations + 1
