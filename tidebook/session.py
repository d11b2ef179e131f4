"""A SparkSession with the recommended settings for these jobs. Any other session works too."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Settings that limit a job's disk and memory usage and can be changed at runtime.
RESOURCE_SETTINGS = {
    # A completed write's shuffle files are never read again, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A task holds several copies of an Arrow batch in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
}

SETTINGS = {
    **RESOURCE_SETTINGS,
    "spark.app.name": "tidebook",
    "spark.sql.session.timeZone": "UTC",
    # Parquet keeps statistics for this encoding, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A job's plans exceed the default 100 cache entries, so every micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. The master, the resources and `spark.checkpoint.dir` are left to the cluster."""
    conf = SparkConf().setAll(list({**SETTINGS, **(overrides or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def apply_default_settings(spark: SparkSession) -> None:
    """Apply `RESOURCE_SETTINGS` to an existing session without overriding values that are already set."""
    for key, value in RESOURCE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
