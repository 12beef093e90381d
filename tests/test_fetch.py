"""Tests for fetching from a stubbed provider. All API keys and URLs are dummy values."""

import io
import json
from datetime import timedelta
from urllib.error import HTTPError

import pytest

from skyledger.plans.fetch import UnusableSettingsError, fetch_batch
from skyledger.schema import RESPONSE_SCHEMA, SETTINGS_FILE_SCHEMA
from skyledger.sources import provider, tables
from tests.helpers import BATCH_ID, NOW, make_dataframe, values

URL = "https://provider.invalid/now?key={api_key}&q={coords}"


def settings_files(spark, *versions: tuple[int, dict]):
    rows = (
        {
            "settings_id": i,
            "collector_id": collector_id,
            "saved_at": NOW + timedelta(i),
            "content": json.dumps(content),
        }
        for i, (collector_id, content) in enumerate(versions)
    )
    return make_dataframe(spark, rows, SETTINGS_FILE_SCHEMA)


def test_requests_each_current_location_and_records_failures(spark, warehouse):
    def fake_get(url: str):
        return {"key=a%26b&q=1,%202": (200, "{}"), "key=c&q=3,4": (429, "")}.get(
            url.partition("?")[2], (None, None)
        )

    settings_df = settings_files(
        spark,
        (1, {"api_key": "old", "cities": {"Gone": "0,0"}}),
        (1, {"api_key": "a&b", "cities": {"Alderby": "1, 2", "Lost": None}}),
        (2, {"api_key": "c", "cities": {"Brenna": "3,4"}}),
        (3, {"cities": {"Keyless": "5,6"}}),
    )
    responses_df = fetch_batch(warehouse, settings_df, BATCH_ID, URL, fake_get)
    assert responses_df.dtypes == list(RESPONSE_SCHEMA.items())
    expected = [("Alderby", 200, "{}"), ("Brenna", 429, ""), ("Lost", None, None)]
    assert values(responses_df, "city_key", "http_status", "body") == expected


def test_unusable_settings_fail_ingestion(spark, warehouse):
    with pytest.raises(UnusableSettingsError):
        fetch_batch(
            warehouse,
            settings_files(spark, (1, {"api_key": "a", "cities": {}})),
            BATCH_ID,
            URL,
        )
    assert values(warehouse.table(tables.AUDIT).read(), "phase", "status") == [
        ("ingest", "failed")
    ]


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (HTTPError(URL, 429, "", None, io.BytesIO(b"Slow down")), (429, "Slow down")),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_returns_result_on_http_error_or_timeout(monkeypatch, error, expected):
    def fake_urlopen(url: str, timeout: float):
        raise error

    monkeypatch.setattr(provider, "urlopen", fake_urlopen)
    assert provider.http_get(URL) == expected
