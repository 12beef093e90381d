"""Tests for data correction jobs and for loading without data loss, checked against hand-computed rows."""

import json
from datetime import timedelta

from skyledger.plans import check, corrections, run, upkeep
from skyledger.plans.load import load_batches
from skyledger.queries import stages
from skyledger.schema import (
    FINAL_SCHEMA,
    FLAT_SCHEMA,
    QUARANTINE_SCHEMA,
    RESPONSE_SCHEMA,
)
from skyledger.sources import tables
from skyledger.sources.warehouse import Warehouse
from tests.helpers import (
    BATCH_ID,
    LATER_BATCH_ID,
    NEXT_DAY_BATCH_ID,
    NOW,
    list_data_files,
    make_document,
    make_final_row,
    make_flat_row,
    make_dataframe,
    make_raw_file,
    make_response,
    values,
    write_datasets,
)


def test_resume_loads_batch_overwritten_in_staging_exactly_once(spark, warehouse):
    processed = warehouse.table(tables.PROCESSED)
    processed.append(
        make_dataframe(
            spark,
            [
                make_flat_row(),
                make_flat_row(city="Brenna"),
                make_flat_row(batch_id=LATER_BATCH_ID),
            ],
            FLAT_SCHEMA,
        )
    )
    for batch_id in (BATCH_ID, LATER_BATCH_ID):
        check.check_batches(warehouse, processed.read(), [batch_id])
    load_batches(
        warehouse, warehouse.table(tables.STAGING).read(), [BATCH_ID, LATER_BATCH_ID]
    )
    run.resume_batches(warehouse)
    inventory = values(
        run.build_batch_inventory(warehouse), "batch_id", "loaded_rows", "load_audits"
    )
    assert inventory == [(BATCH_ID, 2, 1), (LATER_BATCH_ID, 1, 1)]


def test_load_clears_rechecked_batch_without_valid_rows_and_preserves_unchecked_batch(
    spark, warehouse
):
    final = warehouse.table(tables.FINAL)
    long_id = "it's ${long} " * 30
    final.append(
        make_dataframe(
            spark,
            [make_final_row(), make_final_row(batch_id=LATER_BATCH_ID)],
            FINAL_SCHEMA,
        )
    )
    invalid = make_dataframe(
        spark,
        [make_flat_row(city=None), make_flat_row(city=None, batch_id=long_id)],
        FLAT_SCHEMA,
    )
    check.check_batches(warehouse, invalid, [BATCH_ID, long_id])
    load_batches(
        warehouse, warehouse.table(tables.STAGING).read(), [BATCH_ID, LATER_BATCH_ID]
    )
    assert values(final.read(), "batch_id") == [LATER_BATCH_ID]
    assert values(check.read_quality_reports(warehouse), "batch_id") == [
        BATCH_ID,
        long_id,
    ]


def test_only_batches_with_new_files_are_reprocessed(spark, tmp_path):
    before_cutoff = NOW - timedelta(seconds=1)
    files = [
        make_raw_file("a", "{", BATCH_ID, before_cutoff),
        make_raw_file("a", make_document(), LATER_BATCH_ID, before_cutoff),
    ]
    files += [
        make_raw_file("_b", make_document(), LATER_BATCH_ID),
        make_raw_file(".c", "", NEXT_DAY_BATCH_ID),
    ]
    result = stages.reprocess_changed_batches(
        spark, str(write_datasets(tmp_path, raw_files=files)), NOW
    )
    assert values(result, *result.columns) == [
        (BATCH_ID, 1, 0, "kept", 0, 1, 2, 0),
        (LATER_BATCH_ID, 1, 1, "redone", 1, 2, 1, 2),
        (NEXT_DAY_BATCH_ID, 0, 1, "new", 0, 0, 0, 0),
    ]


def test_dq_results_count_violations_per_rule_comparing_measures_by_value(
    spark, tmp_path
):
    rows = [
        make_flat_row(precip_mm=text, wind_dir=None) for text in ("0", "-0", " 0e1 ")
    ]
    rows += [make_flat_row(humidity=text) for text in ("81.5", "82", "n/a", "N/A")] + [
        make_flat_row(batch_id=LATER_BATCH_ID)
    ]
    result = stages.dq_verdicts_by_value(
        spark, str(write_datasets(tmp_path, processed_weather=rows))
    )
    expected = [
        (BATCH_ID, 7, 4, 3, 0, 3, 2, 4, False),
        (LATER_BATCH_ID, 1, 1, 0, 0, 0, 0, 0, True),
    ]
    assert values(result, *result.columns) == expected


def test_city_names_are_canonicalized_to_most_frequent_spelling_without_rewriting_other_partitions(
    spark, warehouse
):
    final = warehouse.table(tables.FINAL)
    rows = [make_final_row(city=city) for city in ("élan", "élan", "ELAN ", "b", "B")]
    final.append(
        make_dataframe(
            spark,
            [*rows, make_final_row(city=" alone", batch_id=LATER_BATCH_ID)],
            FINAL_SCHEMA,
        )
    )
    unaffected_files = list_data_files(f"{final.location}/batch_id={LATER_BATCH_ID}")
    corrections.canonicalize_city_names(warehouse)
    assert values(final.read(), "city") == [" alone", "B", "B", "élan", "élan", "élan"]
    assert unaffected_files < list_data_files(final.location)


def test_purge_deduplicates_and_archives_removed_rows_idempotently(spark, warehouse):
    final = warehouse.table(tables.FINAL)
    cities = ["twice", "twice", "twice", "", "", "unnamed", "unnamed"]
    final.append(
        make_dataframe(
            spark, (make_final_row(city=city) for city in cities), FINAL_SCHEMA
        )
    )
    quarantine_rows = [
        make_flat_row(
            city="twice",
            temperature_c="12.50",
            humidity="69.5",
            dq_type="duplicate_fields",
        ),
        make_flat_row(city=None, dq_type="duplicate_fields"),
        make_flat_row(city=None, dq_type="bad_timestamps"),
        make_flat_row(city="unnamed", gust_kph="n/a", dq_type="bad_datatypes"),
    ]
    for _ in range(2):
        corrections.purge_quarantined(
            warehouse, make_dataframe(spark, quarantine_rows, QUARANTINE_SCHEMA)
        )
        assert values(final.read(), "city") == ["twice", "unnamed", "unnamed"]
        assert values(warehouse.table(tables.PURGED).read(), "city") == [
            "",
            "",
            "twice",
            "twice",
        ]


def test_missing_place_attributes_are_filled_from_latest_response_with_valid_value(
    spark, warehouse
):
    places = warehouse.table(tables.PLACES)
    existing_rows = [
        {"city": "A", "country": "Listed", "lat": 1.0, "change": "kept"},
        {"city": "B", "change": "kept"},
    ]
    places.append(make_dataframe(spark, existing_rows, tables.PLACES.columns))
    locations = [
        {"name": "A", "region": "Old", "country": "Other", "lat": "90", "lon": -180},
        {"name": "A", "region": "New", "lat": 90.1, "lon": 0},
        {"name": "A", "region": ""},
        {"name": "C", "region": ["x"], "country": "Far", "lat": 1.50, "lon": "2"},
        {"name": 5},
    ]
    responses = (
        make_response(n, body=json.dumps({"location": location}))
        for n, location in enumerate(locations)
    )
    corrections.refresh_places(
        warehouse, make_dataframe(spark, responses, RESPONSE_SCHEMA)
    )
    assert values(places.read(), *tables.PLACES.columns) == [
        ("A", "New", "Listed", 90.0, -180.0, "completed"),
        ("B", None, None, None, None, "kept"),
        ("C", None, "Far", 1.5, 2.0, "inserted"),
    ]


def test_latest_compaction_is_readable_from_another_catalog(spark, warehouse):
    for batch_id in (BATCH_ID, LATER_BATCH_ID, NEXT_DAY_BATCH_ID):
        upkeep.compact(
            warehouse,
            make_dataframe(
                spark, [make_final_row(batch_id=batch_id)] * 2, FINAL_SCHEMA
            ),
        )
    other_warehouse = Warehouse(spark, warehouse.root, f"{warehouse.prefix}again_")
    assert values(upkeep.read_compacted(other_warehouse), "batch_id") == [
        NEXT_DAY_BATCH_ID
    ]
