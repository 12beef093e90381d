"""Registry of the streaming jobs and their source datasets."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter

from skyledger.sources.datasets import read_dataset_stream, read_dataset
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import documents, quality, runs, weather


@dataclass(frozen=True)
class StreamJob:
    """A job with its streaming source dataset (`follows`) and static lookup datasets (`consults`)."""

    job: Callable[..., DataStreamWriter]
    follows: str
    consults: tuple[str, ...] = ()

    def writer(self, warehouse: Warehouse, data_dir: str) -> DataStreamWriter:
        """Build the job's stream writer over the datasets in `data_dir`, ready to be started."""
        static_dfs = (
            read_dataset(warehouse.spark, data_dir, name) for name in self.consults
        )
        return self.job(
            warehouse,
            read_dataset_stream(warehouse.spark, data_dir, self.follows),
            *static_dfs
        )


STREAMS = {
    "flatten": StreamJob(documents.flatten_files, "raw_files"),
    "check": StreamJob(quality.check_rows, "processed_weather"),
    "readings": StreamJob(documents.load_readings, "api_responses"),
    "conditions": StreamJob(weather.track_conditions, "weather_history"),
    "regions": StreamJob(
        weather.track_regions, "weather_history", consults=("places",)
    ),
    "gusts": StreamJob(weather.track_gusts, "weather_history"),
    "runs": StreamJob(runs.track_runs, "run_audit"),
}
