"""Build a Spark session tuned for these jobs. Any other session gives the same results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configs that must be set before the session starts.
STARTUP_SETTINGS = {
    # The jobs run unattended, so the Spark UI is disabled by default.
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A payout run exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
# Adaptive query execution (AQE) defaults, applied only when not already configured.
ADAPTIVE_SETTINGS = {
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` override this module's defaults."""
    builder = SparkSession.builder.appName("bonusbook")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in ADAPTIVE_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
