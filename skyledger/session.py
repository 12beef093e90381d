"""SparkSession builders for the CLI and local development. The library itself does not require these settings."""

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Pipeline stages and streaming micro-batches rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_LOCAL_SPARK_CONF = {
    "spark.ui.showConsoleProgress": "false",
    # Listing and opening local files is cheap: list on the driver, and parallelize small inputs across the cores.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Each small task would otherwise zero a memory page of up to 64 MB.
    "spark.buffer.pageSize": "4m",
    # Starting a streaming query clones the session; a shared class loader lets the clones reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master set by spark-submit, with `extra_conf` overriding the defaults."""
    return (
        SparkSession.builder.appName("skyledger")
        .config(map=_DEFAULT_SPARK_CONF | (extra_conf or {}))
        .getOrCreate()
    )


def build_local_session(
    cores: int, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with `cores` worker threads."""
    parallelism_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session(_LOCAL_SPARK_CONF | parallelism_conf | (extra_conf or {}))
