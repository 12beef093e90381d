"""Entry points for reports on collector settings, requests and runs."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.rules import AUDIT_RULES, build_quarantine_rows
from skyledger.reports import audit, fetches, locations, places
from skyledger.sources.datasets import read_dataset


def settings_location_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the locations in every settings file, with numeric coordinates."""
    return locations.list_locations(read_dataset(spark, data_dir, "settings_files"))


def settings_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each settings file has the fields ingest requires, and identify each collector's active file."""
    return locations.validate_settings(read_dataset(spark, data_dir, "settings_files"))


def location_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each location's configured coordinates."""
    return locations.build_change_history(
        read_dataset(spark, data_dir, "settings_files")
    )


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find configured locations for which a run received no document, using the settings in effect at the time."""
    responses_df = read_dataset(spark, data_dir, "api_responses")
    return locations.find_coverage_gaps(
        responses_df, read_dataset(spark, data_dir, "settings_files")
    )


def location_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map configured city keys to the city names returned by the provider."""
    return fetches.build_city_name_mapping(
        read_dataset(spark, data_dir, "api_responses")
    )


def colocated_place_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of places linked within 5 km, which likely share a station and waste API calls."""
    return places.find_colocated_groups(read_dataset(spark, data_dir, "places"))


def fetch_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's usable responses, and its skipped requests by reason."""
    return fetches.summarise_outcomes(read_dataset(spark, data_dir, "api_responses"))


def fetch_rate_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collector's daily and peak per-minute request counts, to compare with the provider's rate limits."""
    return fetches.compute_peak_request_rates(
        read_dataset(spark, data_dir, "api_responses")
    )


def dq_declared_rules_on_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality check to the run audit using its own declarative rules; return the failing rows."""
    return build_quarantine_rows(
        read_dataset(spark, data_dir, "run_audit"), AUDIT_RULES
    )


def audit_run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run with the latest status of each phase, the attempt count and the duration."""
    return audit.summarise_runs(read_dataset(spark, data_dir, "run_audit"))


def audit_restart_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incomplete runs and the phase each must restart from."""
    return audit.build_restart_plan(read_dataset(spark, data_dir, "run_audit"))


def audit_phase_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each phase's duration and failure frequency by day."""
    return audit.summarise_phase_durations(read_dataset(spark, data_dir, "run_audit"))


def audit_missed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a collector's job never started, and assign each a backfill batch ID."""
    return audit.find_missed_hours(read_dataset(spark, data_dir, "run_audit"))


def backfill_request_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one backfill request per missed hour and location configured at the time."""
    settings_df = read_dataset(spark, data_dir, "settings_files")
    return locations.build_backfill_requests(
        read_dataset(spark, data_dir, "run_audit"), settings_df
    )


def audit_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages, where consecutive runs of a collector loaded no data."""
    return audit.find_failure_streaks(read_dataset(spark, data_dir, "run_audit"))


def audit_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise failures by phase and error type to show which are most frequent and widespread."""
    return audit.summarise_errors(read_dataset(spark, data_dir, "run_audit"))


def reconcile_loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile audited load counts with the final table to detect missing audit rows and duplicate loads."""
    history_df = read_dataset(spark, data_dir, "weather_history")
    return audit.reconcile_loads(read_dataset(spark, data_dir, "run_audit"), history_df)


def reconcile_quality_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile audited quality check failures with the CSV reports to detect missing reports and audit rows."""
    reports_df = read_dataset(spark, data_dir, "quality_reports")
    return audit.reconcile_reports(
        read_dataset(spark, data_dir, "run_audit"), reports_df
    )
