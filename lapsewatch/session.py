"""Spark session configuration tuned for these jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Per-user tables join one-to-one, so a shuffled hash join avoids both sorts when AQE finds the partitions small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming queries keep one state row per user, so store state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Delete checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Create or join a session. The master, memory and ``spark.checkpoint.dir`` come from the deployment."""
    return (
        SparkSession.builder.appName("lapsewatch")
        .config(map=SPARK_CONF | (overrides or {}))
        .getOrCreate()
    )
