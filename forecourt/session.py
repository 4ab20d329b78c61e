"""A Spark session tuned for these jobs. The tuning is optional: any other session gives the same results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These take effect only when the session starts.
_STARTUP_CONFIG = {
    # Capturing the Python call site of every column expression costs more than planning most of these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The payout alone generates more classes than the default cache size of 100, and streaming queries reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_TUNING_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Large enough to broadcast a catalogue of a few million products; Spark shuffles anything larger.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Use a shuffled hash join when every partition of the smaller side fits, to avoid sorting the ledger.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep one sketch per region or category and month in memory instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Streaming state grows with the number of dealer-months, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Settings from ``config`` or ``spark-submit`` override the tuning defaults."""
    builder = SparkSession.builder.appName("forecourt").config(
        map={**_STARTUP_CONFIG, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _TUNING_CONFIG.items():
        if not spark_conf.contains(key) and key not in (config or {}):
            spark.conf.set(key, value)
    return spark
