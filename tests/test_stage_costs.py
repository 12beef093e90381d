"""Test how many times each stage scans its input, and that reused row counts are correct for edge cases."""

from dataclasses import replace
from datetime import timedelta

import pytest

from skyledger.operators.rules import WEATHER_RULES
from skyledger.plans import check, run
from skyledger.queries import stages
from skyledger.schema import FLAT_SCHEMA, RAW_FILE_SCHEMA
from skyledger.sources import tables
from tests.helpers import (
    BATCH_ID,
    LATER_BATCH_ID,
    NEXT_DAY_BATCH_ID,
    NOW,
    make_document,
    make_flat_row,
    make_dataframe,
    make_raw_file,
    values,
)

# Synthetic rows for each outcome: clean, both staged and quarantined, quarantined only, and neither.
EDGE_CASE_ROWS = [
    make_flat_row(),
    *[make_flat_row(city="twice")] * 2,
    *[make_flat_row(city=None)] * 3,
    make_flat_row(local_time="1899-12-30 0:00"),
    make_flat_row(local_time=None, batch_id=LATER_BATCH_ID),
]


@pytest.fixture
def rows_read(spark):
    return spark.sparkContext.accumulator(0)


def with_read_counter(df, accumulator):
    """Return the same rows, incrementing `accumulator` each time a row is read."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def test_files_are_scanned_once_for_counts_and_once_per_run(
    spark, monkeypatch, rows_read
):
    before_cutoff = NOW - timedelta(seconds=1)
    files = [make_raw_file("a", make_document(), BATCH_ID, before_cutoff)] * 2 + [
        make_raw_file("b", None, LATER_BATCH_ID)
    ]
    files += [
        make_raw_file("undated", make_document(), batch_id, None)
        for batch_id in (BATCH_ID, NEXT_DAY_BATCH_ID)
    ]
    files += [
        make_raw_file("stray", make_document()) | {"file_name": name}
        for name in (None, "", "notes.txt")
    ]
    monkeypatch.setattr(
        stages,
        "read_dataset",
        lambda *_: with_read_counter(
            make_dataframe(spark, files, RAW_FILE_SCHEMA), rows_read
        ),
    )
    result_df = stages.reprocess_changed_batches(spark, "", NOW)
    assert values(result_df, *result_df.columns) == [
        (BATCH_ID, 2, 0, "kept", 2, 2, 1, 2),
        (LATER_BATCH_ID, 0, 1, "new", 0, 1, 2, 0),
    ]
    assert rows_read.value == 3 * len(files)


def test_check_counts_all_rows_without_extra_scan(spark, warehouse, rows_read):
    flat_df = with_read_counter(
        make_dataframe(spark, EDGE_CASE_ROWS, FLAT_SCHEMA), rows_read
    )
    check.check_batches(
        warehouse, flat_df, [BATCH_ID, LATER_BATCH_ID, NEXT_DAY_BATCH_ID]
    )
    counts = values(
        warehouse.table(tables.DQ_RESULTS).read(),
        "batch_id",
        "row_count",
        "valid_rows",
        "quarantine_rows",
    )
    assert counts == [
        (BATCH_ID, 7, 3, 3),
        (LATER_BATCH_ID, 1, 0, 2),
        (NEXT_DAY_BATCH_ID, 0, 0, 0),
    ]
    assert rows_read.value == 2 * len(EDGE_CASE_ROWS)


def test_duplicates_with_only_one_valid_representation_are_each_counted_once(
    spark, warehouse
):
    rules = replace(
        WEATHER_RULES, by_value=("humidity",), sorts_after={"humidity": "1"}
    )
    flat_df = make_dataframe(
        spark,
        [make_flat_row(humidity="70"), make_flat_row(humidity="070")],
        FLAT_SCHEMA,
    )
    check.check_batches(warehouse, flat_df, [BATCH_ID], rules)
    assert values(
        warehouse.table(tables.DQ_RESULTS).read(),
        "row_count",
        "valid_rows",
        "duplicate_fields",
    ) == [(2, 1, 2)]


def test_resume_reuses_staged_rows_and_counts_from_check(
    spark, warehouse, monkeypatch, rows_read
):
    warehouse.table(tables.PROCESSED).append(
        make_dataframe(spark, EDGE_CASE_ROWS, FLAT_SCHEMA)
    )
    for table in map(warehouse.table, (tables.PROCESSED, tables.STAGING)):
        monkeypatch.setattr(
            table,
            "read",
            lambda *batches, read=table.read: with_read_counter(
                read(*batches), rows_read
            ),
        )
    run.resume_batches(warehouse)
    loaded_cities = values(warehouse.table(tables.FINAL).read(), "city")
    assert loaded_cities == ["Alderby", "twice", "twice"]
    load_audit_df = warehouse.table(tables.AUDIT).read().filter("phase = 'load'")
    assert values(load_audit_df, "batch_id", "status", "rows_processed") == [
        (BATCH_ID, "success", 3),
        (LATER_BATCH_ID, "success", 0),
    ]
    assert rows_read.value == 2 * len(EDGE_CASE_ROWS) + 2 * len(loaded_cities)
