"""Helpers for running streaming queries. Jobs return configured, unstarted writers so callers can use any trigger."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hooplake.workspace import is_local

STATE_STORE_CONF = {
    # Keep state off the heap in RocksDB, with changelog checkpointing and one store per join partition.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # No output depends on a watermark advancing, so state eviction can wait for the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def build_stateful_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session configured for stateful streaming, leaving `spark` unchanged.

    Settings on `spark` override `STATE_STORE_CONF`. Its shuffle partition count, which is fixed for the
    life of a checkpoint, is also preserved. In local mode only, the count defaults to one per core,
    because Spark never coalesces state partitions and commits each one in every micro-batch.
    """
    session = spark.newSession()
    defaults = dict(STATE_STORE_CONF)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for name, value in {**defaults, **spark.conf.getAll}.items():
        if name in STATE_STORE_CONF or spark.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def drain_stream(writer: DataStreamWriter) -> None:
    """Start a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
