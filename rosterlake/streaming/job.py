"""Shared support for streaming jobs: checkpointing and exactly-once writes to a result table.

Rosters can arrive months late and must still be processed, so no job sets a watermark.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterlake.session import use_bulk_settings, default_settings
from rosterlake.sources.folder import Folder
from rosterlake.sources.layer import Layer
from rosterlake.sources.scratch import working_tables

# State is unbounded without a watermark, so store it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def track_keys(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream for update mode, setting ``is_new`` in each key's first batch.

    Deduplicates like ``dropDuplicates``, but with partial aggregation before the shuffle. In a
    stream, ``current_timestamp`` is the batch timestamp, which is stable across replays.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    timestamped = stream.withColumn("batch_time", F.current_timestamp())
    return timestamped.groupBy(*keys).agg(is_new.alias("is_new"), *aggregates)


def is_first_match(condition: Column) -> Column:
    """Flag the first batch in which a key meets ``condition``. For use with :func:`track_keys`."""
    return F.min(F.when(condition, F.col("batch_time"))).eqNullSafe(F.max("batch_time"))


class StreamJob(ABC):
    """Base class for jobs that store their checkpoint and result ``table`` in ``folder``."""

    schema: str
    by_period = False
    output_mode = "append"

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self.table = Layer(folder / "table", self.schema, self.by_period, self.current)

    def current(self, stored: DataFrame) -> DataFrame:
        """Return the rows that are not superseded by another row in ``stored``."""
        return stored

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query."""

    @abstractmethod
    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch of :meth:`prepare` output into the table and record its ``batch_id``."""

    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""
        return self.table.read()

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger``, it stops once it has caught up."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.folder.join("progress"))
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self.take_batch)
        )
        spark = stream.sparkSession
        with use_bulk_settings(spark), default_settings(spark, _STATE_SETTINGS):
            return writer.start()

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch idempotently, skipping it if it was already committed before a restart."""
        if batch_id > self.table.version().notes.get("batch_id", -1):
            with working_tables():
                self.merge(batch, batch_id)
        else:
            # Spark saves a batch's state only if its rows are computed.
            batch.write.format("noop").mode("append").save()
