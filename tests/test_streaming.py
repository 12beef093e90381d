"""Tests for streaming jobs with late-arriving data, restarts, and reprocessed micro-batches."""

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from skyledger.operators.readings import filter_timestamped_rows
from skyledger.schema import (
    COLLECTOR_AUDIT_SCHEMA,
    FINAL_SCHEMA,
    FLAT_SCHEMA,
    RAW_FILE_SCHEMA,
    to_ddl,
)
from skyledger.sources.datasets import DATASET_SCHEMAS
from skyledger.streaming import documents, quality, runs, tables, weather
from skyledger.streaming.runner import run_until_caught_up, replay
from tests import plain
from tests.helpers import (
    BATCH_ID,
    LATER_BATCH_ID,
    NOW,
    make_arrow_table,
    assert_same_rows,
    make_audit_row,
    list_data_files,
    make_document,
    make_final_row,
    make_flat_row,
    make_dataframe,
    make_raw_file,
    make_response,
    values,
)


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Set up a job on an input directory and return a function that sends it one micro-batch.

    Each micro-batch is processed twice: its commit file is deleted to simulate a failure just before the commit.
    """

    def start_job(job, schema):
        writer = job(
            warehouse, spark.readStream.schema(to_ddl(schema)).parquet(str(tmp_path))
        )

        def send_batch(*rows):
            epoch_id = len(list(tmp_path.iterdir()))
            pq.write_table(
                make_arrow_table(rows, schema), tmp_path / f"{epoch_id}.parquet"
            )
            run_until_caught_up(writer)
            (commits_dir,) = Path(
                warehouse.folder("checkpoints").removeprefix("file:")
            ).glob("*/commits")
            (commits_dir / str(epoch_id)).unlink()
            (commits_dir / f".{epoch_id}.crc").unlink(missing_ok=True)
            run_until_caught_up(writer)

        return send_batch

    return start_job


def test_replay_delivers_each_row_once_across_micro_batches(spark, tmp_path):
    micro_batches = []

    def build_writer(stream_df):
        writer = stream_df.writeStream.option("checkpointLocation", str(tmp_path))
        return writer.foreachBatch(
            lambda batch_df, epoch_id: micro_batches.append(values(batch_df, "id"))
        )

    replay(spark.range(300, numPartitions=2), build_writer)
    assert sum(micro_batches, []) == list(range(300))
    assert [len(ids) for ids in micro_batches] == pytest.approx([100] * 3, abs=10)


def test_late_file_is_appended_to_its_batch(warehouse, feed):
    send_batch = feed(documents.flatten_files, RAW_FILE_SCHEMA)
    send_batch(
        make_raw_file("a", make_document()),
        make_raw_file("a", make_document(), LATER_BATCH_ID),
    )
    send_batch(make_raw_file("late", make_document()))
    assert values(documents.read_flattened_rows(warehouse), "batch_id") == [
        BATCH_ID,
        BATCH_ID,
        LATER_BATCH_ID,
    ]


def test_readings_are_deduplicated_regardless_of_formatting(warehouse, feed):
    send_batch = feed(documents.load_readings, DATASET_SCHEMAS["api_responses"])
    send_batch(
        make_response(1, body=make_document()),
        make_response(2, body=make_document(humidity=None)),
        make_response(3, body="{}"),
    )
    reformatted_body = make_document(
        temperature_c="1.25e1", precip_mm=-0.0, last_updated="2024-3-5T9:15:00"
    )
    send_batch(
        make_response(4, body=reformatted_body, batch_id=LATER_BATCH_ID),
        make_response(5, body=make_document(temperature_c=13)),
    )
    assert values(warehouse.table(tables.READINGS).read(), "temperature_c") == [
        12.5,
        13.0,
    ]
    rejected_df = warehouse.table(tables.REJECTED_RESPONSES).read()
    assert values(rejected_df, "request_id", "body") == [
        (2, make_document(humidity=None))
    ]


def test_late_duplicate_fails_previously_passing_batch(warehouse, feed):
    send_batch = feed(quality.check_rows, FLAT_SCHEMA)
    dq_results_table = warehouse.table(tables.DQ_RESULTS)
    columns = ("batch_id", "row_count", "duplicate_fields", "dq_passed")
    incomplete_row = make_flat_row(city=None, batch_id=LATER_BATCH_ID)
    send_batch(make_flat_row(), incomplete_row)
    assert values(dq_results_table.read(), *columns) == [
        (BATCH_ID, 1, 0, True),
        (LATER_BATCH_ID, 1, 0, False),
    ]
    send_batch(make_flat_row(), make_flat_row())
    assert values(dq_results_table.read(), *columns) == [
        (BATCH_ID, 3, 3, False),
        (LATER_BATCH_ID, 1, 0, False),
    ]
    assert warehouse.table(tables.STAGING).read().count() == 3
    assert_same_rows(
        quality.read_quarantined_rows(warehouse),
        plain.get_quarantine_rows([incomplete_row] + [make_flat_row()] * 3),
    )


def test_stale_row_does_not_overwrite_current_conditions(warehouse, feed):
    send_batch = feed(weather.track_conditions, FINAL_SCHEMA)
    send_batch(
        make_final_row(last_updated="2024-03-05 10:00", temperature_c=1.0),
        make_final_row(city="Brenna"),
    )
    send_batch(make_final_row(last_updated="2024-03-05 9:45", batch_id=LATER_BATCH_ID))
    current_df = weather.read_current_conditions(warehouse)
    assert values(current_df, "city", "temperature_c") == [
        ("Alderby", 1.0),
        ("Brenna", 12.5),
    ]


def test_micro_batch_writes_only_its_cities_and_slot_reuse_loses_no_data(
    spark, warehouse
):
    def process_batch(epoch_id, city_ids, **overrides):
        batch_df = make_dataframe(
            spark,
            (
                make_final_row(city=f"City {city_id}", **overrides)
                for city_id in city_ids
            ),
            FINAL_SCHEMA,
        )
        weather.absorb_conditions(
            warehouse, filter_timestamped_rows(batch_df), epoch_id
        )

    process_batch(0, range(500))
    process_batch(tables.CHANGE_SLOTS - 1, [500])
    compacted_files = list_data_files(
        warehouse.table(tables.CURRENT_CONDITIONS).location
    )
    process_batch(tables.CHANGE_SLOTS, [7], temperature_c=30.0)
    assert (
        list_data_files(warehouse.table(tables.CURRENT_CONDITIONS).location)
        == compacted_files
    )
    assert warehouse.table(tables.CONDITION_CHANGES).read().count() == 2
    assert values(weather.read_current_conditions(warehouse), "temperature_c") == [
        12.5
    ] * 500 + [30.0]


def test_overlapping_readings_are_limited_to_incoming_hours(spark, warehouse):
    readings_table = warehouse.table(tables.READINGS)
    readings_table.append(
        filter_timestamped_rows(
            make_dataframe(spark, map(gust, range(100)), FINAL_SCHEMA)
        )
    )
    incoming_df = filter_timestamped_rows(
        make_dataframe(spark, map(gust, (3, 70, 71)), FINAL_SCHEMA)
    )
    assert values(
        documents.read_overlapping_readings(readings_table, incoming_df), "gust_kph"
    ) == [53.0, 120.0, 121.0]


def test_late_row_is_counted_once_in_both_sliding_windows(spark, warehouse, feed):
    places_df = make_dataframe(
        spark, [{"city": "Alderby", "country": "Arland"}], DATASET_SCHEMAS["places"]
    )
    send_batch = feed(partial(weather.track_regions, places=places_df), FINAL_SCHEMA)
    send_batch(make_final_row(), make_final_row(last_updated="2025-01-01"))
    send_batch(make_final_row(temperature_c=2.5))
    periods_df = weather.read_region_periods(warehouse).filter(
        "country = 'Arland' AND region = '(unknown)'"
    )
    assert values(periods_df, "period_start", "row_count", "mean_temp_c") == [
        (datetime(2024, 3, 5, 6), 2, 7.5),
        (datetime(2024, 3, 5, 9), 2, 7.5),
        (datetime(2024, 12, 31, 21), 1, 12.5),
        (datetime(2025, 1, 1), 1, 12.5),
    ]


def gust(hour: int) -> dict:
    return make_final_row(
        last_updated=str(NOW + timedelta(hours=hour)), gust_kph=50.0 + hour
    )


def test_late_gust_merges_alerts_across_days(warehouse, feed):
    send_batch = feed(weather.track_gusts, FINAL_SCHEMA)
    alerts_table = warehouse.table(tables.GUST_ALERTS)
    send_batch(gust(0), *map(gust, range(10, 101, 2)), gust(104))
    assert values(alerts_table.read(), "gust_times") == [1, 1, 46]
    send_batch(gust(102))
    assert values(
        alerts_table.read(), "started_at", "ended_at", "gust_times", "peak_gust_kph"
    ) == [
        (NOW, NOW, 1, 50.0),
        (NOW + timedelta(hours=10), NOW + timedelta(hours=104), 48, 154.0),
    ]


def test_alerts_are_correct_after_each_out_of_order_micro_batch(spark, warehouse):
    rng = Random(0)
    hour_batches = [
        list(range(start, start + 30, 2)) for start in range(0, 330, 30) if start != 150
    ]
    seen_hours = []
    for epoch_id, batch_hours in enumerate(rng.sample(hour_batches, len(hour_batches))):
        weather.absorb_gusts(
            warehouse,
            filter_timestamped_rows(
                make_dataframe(spark, map(gust, batch_hours), FINAL_SCHEMA)
            ),
            epoch_id,
        )
        seen_hours = sorted(seen_hours + batch_hours)
        sessions = plain.group_rows(
            seen_hours, lambda hour: hour - 2 * seen_hours.index(hour)
        ).values()
        expected = [(NOW + timedelta(hours=hours[0]), len(hours)) for hours in sessions]
        assert (
            values(
                warehouse.table(tables.GUST_ALERTS).read(), "started_at", "gust_times"
            )
            == expected
        )


def test_very_late_gust_does_not_rewrite_intervening_days(warehouse, feed):
    send_batch = feed(weather.track_gusts, FINAL_SCHEMA)
    alerts_table = warehouse.table(tables.GUST_ALERTS)
    send_batch(gust(200))
    files_before = list_data_files(alerts_table.location)
    send_batch(gust(0), gust(400))
    assert files_before < list_data_files(alerts_table.location)


def test_run_result_is_updated_regardless_of_arrival_order(warehouse, feed):
    send_batch = feed(runs.track_runs, COLLECTOR_AUDIT_SCHEMA)
    send_batch(make_audit_row("ingest"), make_audit_row("load", collector_id=2))
    assert values(runs.read_run_results(warehouse), "collector_id", "verdict") == [
        (1, "unfinished")
    ]
    send_batch(
        make_audit_row("load", at=NOW + timedelta(days=3)),
        make_audit_row("ingest", collector_id=2),
    )
    assert values(runs.read_run_results(warehouse), "collector_id", "verdict") == [
        (1, "late"),
        (2, "on_time"),
    ]
