"""Tests that micro-batch cost depends on input size, not stored history: unaffected day partitions are never read."""

from pathlib import Path

import pytest

from skyledger.operators.readings import filter_timestamped_rows
from skyledger.schema import FINAL_SCHEMA, FLAT_SCHEMA, RESPONSE_SCHEMA
from skyledger.streaming import documents, quality, tables, weather
from tests.helpers import (
    list_data_files,
    make_document,
    make_flat_row,
    make_dataframe,
    hour,
    reading,
    make_response,
    values,
)

# Hour offsets for 30 days of history and for the day the micro-batch updates, a week later.
OLD_DAYS, TODAY = range(0, 30 * 24, 24), 37 * 24
DATE = f"{hour(TODAY):%Y-%m-%d}"
BATCH_DAY = f"{hour(TODAY):%Y%m%d}"
CORRUPT_BYTES = b"Damaged on purpose, so that any job that opens this file fails."


@pytest.fixture
def spoil_old_days(warehouse):
    """Yield a function that corrupts all files outside today's partition. Verify on teardown that none were rewritten."""
    corrupted_files: list[Path] = []

    def corrupt_old_partitions(*specs):
        for spec in specs:
            files = list_data_files(warehouse.table(spec).location)
            old_files = [
                file
                for file in files
                if f"={DATE}/" not in str(file) and f"={BATCH_DAY}/" not in str(file)
            ]
            assert len(old_files) >= len(OLD_DAYS)
            corrupted_files.extend(old_files)
        for file in corrupted_files:
            file.write_bytes(CORRUPT_BYTES)

    yield corrupt_old_partitions
    assert {file.read_bytes() for file in corrupted_files} == {CORRUPT_BYTES}


def test_gust_alerts_skip_old_partitions(spark, warehouse, spoil_old_days):
    def process_batch(epoch_id, hour_offsets):
        gusts_df = make_dataframe(
            spark,
            (reading(offset, gust_kph=80.0) for offset in hour_offsets),
            FINAL_SCHEMA,
        )
        weather.absorb_gusts(warehouse, filter_timestamped_rows(gusts_df), epoch_id)

    process_batch(0, [*OLD_DAYS, TODAY])
    spoil_old_days(tables.GUSTS, tables.GUST_ALERTS)
    process_batch(1, [TODAY + 1])
    assert values(warehouse.table(tables.GUST_ALERTS).read([DATE]), "gust_times") == [2]


def test_loading_readings_skips_old_partitions(spark, warehouse, spoil_old_days):
    def process_batch(epoch_id, hour_offsets):
        responses = (
            make_response(offset, body=make_document(last_updated=str(hour(offset))))
            for offset in hour_offsets
        )
        documents.absorb_responses(
            warehouse, make_dataframe(spark, responses, RESPONSE_SCHEMA), epoch_id
        )

    process_batch(0, [*OLD_DAYS, TODAY])
    spoil_old_days(tables.READINGS)
    process_batch(1, [TODAY, TODAY + 1])
    assert values(warehouse.table(tables.READINGS).read([DATE]), "observed_at") == [
        hour(TODAY),
        hour(TODAY + 1),
    ]


def test_quality_checks_skip_old_partitions(spark, warehouse, spoil_old_days):
    def process_batch(epoch_id, hour_offsets):
        rows = (
            make_flat_row(batch_id=f"{hour(offset):%Y%m%d_%H%M%S}")
            for offset in hour_offsets
        )
        quality.absorb_flat_rows(
            warehouse, make_dataframe(spark, rows, FLAT_SCHEMA), epoch_id
        )

    process_batch(0, [*OLD_DAYS, TODAY])
    spoil_old_days(tables.STAGING, tables.SEEN_ROWS, tables.DQ_RESULTS)
    process_batch(1, [TODAY])
    assert values(
        warehouse.table(tables.DQ_RESULTS).read([BATCH_DAY]), "duplicate_fields"
    ) == [2]
