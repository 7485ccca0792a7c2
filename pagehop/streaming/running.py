"""Helpers for starting and awaiting streaming queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pagehop.session import session_settings
from pagehop.sources.scratch import temporary_tables

# State holds one row per page or search, which is too large for the heap. Default to RocksDB
# unless the session configures its own state store provider.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``checkpoint_dir``.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs indefinitely. Without one,
    it processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with session_settings(
        spark,
        {STATE_STORE_SETTING: spark.conf.get(STATE_STORE_SETTING, ROCKSDB_PROVIDER)},
    ):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def for_each_batch(
    df: DataFrame, handler: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Pass new and updated rows to ``handler``. A micro-batch may be replayed after a restart."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with temporary_tables():
            handler(batch)

    return df.writeStream.outputMode("update").foreachBatch(process_batch)


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active = list(queries)
    try:
        while active:
            active = [
                query for query in active if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active:
            query.stop()
