"""Fetch: send one batch's requests to the provider and store the responses, including failures."""

from pyspark.sql import DataFrame

from skyledger.operators.settings import get_current_locations
from skyledger.plans.audit import audited
from skyledger.sources import tables
from skyledger.sources.provider import HttpGetter, http_get, request_locations
from skyledger.sources.warehouse import Warehouse


class UnusableSettingsError(ValueError):
    """Raised when no collector has both an API key and locations configured."""


def fetch_batch(
    warehouse: Warehouse,
    settings_files_df: DataFrame,
    batch_id: str,
    url_template: str,
    http_getter: HttpGetter = http_get,
) -> DataFrame:
    """Request every location in each collector's latest settings and return the batch's stored responses.

    Re-fetching a batch appends the responses as retries. If there is nothing to request, ingest is audited as failed.
    """
    with audited(warehouse, "ingest", [batch_id]):
        locations_df = get_current_locations(settings_files_df)
        if locations_df.isEmpty():
            raise UnusableSettingsError(
                "No current settings file has both an API key and cities"
            )
        responses_table = warehouse.table(tables.RESPONSES)
        responses_table.append(
            request_locations(locations_df, batch_id, url_template, http_getter)
        )
        return responses_table.read([batch_id])
