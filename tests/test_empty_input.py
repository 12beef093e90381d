"""Tests that queries return empty results for empty input instead of raising."""

from concurrent.futures import ThreadPoolExecutor

from skyledger.queries import by_name
from tests.helpers import write_datasets

# This query intentionally raises on an empty history, which is tested separately.
REQUIRES_NONEMPTY_INPUT = {"unusual_reading_scores"}


def test_entry_points_return_no_rows_for_empty_datasets(spark, tmp_path):
    data_dir = str(write_datasets(tmp_path))
    queries = {
        name: query
        for name, query in by_name().items()
        if name not in REQUIRES_NONEMPTY_INPUT
    }
    with ThreadPoolExecutor(5) as pool:
        counts = pool.map(
            lambda query: query(spark, data_dir).count(), queries.values()
        )
        assert dict(zip(queries, counts)) == dict.fromkeys(queries, 0)
