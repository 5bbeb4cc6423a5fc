"""Spark session setup for standalone runs. Library code uses the caller's session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These do not affect results or resources; master, memory and partitions are left to the cluster.
DEFAULT_SPARK_CONF = {
    # Call site capture costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run has several hundred distinct stages; the default cache size would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class loaders slow compilation and are unnecessary with a single session.
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with the package defaults and any `settings`."""
    if session := SparkSession.getActiveSession():
        return session
    builder = SparkSession.builder.appName("placegraph")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
