"""Shared helpers for streaming jobs that read Parquet files from a directory and write to stored tables."""

import threading
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from aidlens.session import temporary_settings
from aidlens.workspace import materialize, scratch_scope

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Arrivals:
    """A streaming source backed by a directory of Parquet files.

    With a trigger ``interval`` such as ``"1 minute"``, the job keeps polling for new files. Without
    one, it processes the available files and stops, then resumes from its checkpoint on the next run.

    A stateful job splits its state into ``state_partitions`` partitions, by default the session's
    shuffle partition count. The number is fixed when the job first starts.
    """

    path: str
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        rate_limit = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return (
            spark.readStream.schema(schema)
            .options(recursiveFileLookup=True, **rate_limit)
            .parquet(self.path)
        )


def deduplicate_locally(stream_df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    On a stream, ``dropDuplicates`` sends every copy of a row to one task. Running this step first
    reduces skew, since a heavily duplicated row reaches that task only once per Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


def start_foreach_batch(
    stream_df: DataFrame,
    source: Arrivals,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch of ``stream_df`` and its batch id.

    After a restart, the last batch may be replayed with the same id and rows, so ``process_batch``
    must be idempotent. Batches are materialized, so they can be read any number of times.
    """
    spark = stream_df.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # The stream's session disables adaptive query execution, so read the batch with the caller's session.
            process_batch(materialize(batch_df, reader=spark), batch_id)

    trigger = (
        {"processingTime": source.interval}
        if source.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
    )
    # Unbounded state must stay off the heap, so default to RocksDB. A query copies the settings when it starts.
    settings = {_STATE_STORE: spark.conf.get(_STATE_STORE, None) or _ROCKSDB}
    if source.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(source.state_partitions)
    with _query_start_lock, temporary_settings(spark, settings):
        return writer.start()
