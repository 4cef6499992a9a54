"""Write a stream to a keyed table with exactly-once semantics."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill import files
from tallymill.errors import StateMismatchError
from tallymill.session import sql_settings
from tallymill.sinks.keyed_table import KeyedTable

# State has a row for every key ever seen, so store it on disk in RocksDB. Existing session settings take precedence.
_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": True,
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": False,
}
PER_KEY_NUM_SLOTS = 1 << 62


@dataclass(frozen=True)
class StreamTarget:
    """The directory for a stream's output table and checkpoint, plus its trigger options.

    Restarting a job with the same directory resumes from the checkpoint. By default the query processes all available
    data and stops; pass a trigger such as ``{"processingTime": "1 minute"}`` to keep it running.

    A stream with custom state hashes its keys into ``state_slots`` state store entries. This number must never change
    between runs. By default each key has its own slot. A few dozen keys per slot make micro-batches that update most
    keys much cheaper.
    """

    path: str
    trigger: Mapping[str, object] = field(
        default_factory=lambda: {"availableNow": True}
    )
    state_slots: int = PER_KEY_NUM_SLOTS

    def table(
        self, spark: SparkSession, key: Sequence[str] | None = None
    ) -> KeyedTable:
        """Open the stream's output table."""
        return KeyedTable(spark, files.join(self.path, "table"), key)

    def start(
        self,
        df: DataFrame,
        output_mode: str,
        batch_fn: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that calls ``batch_fn`` with each micro-batch of ``df`` and its batch ID."""
        spark = df.sparkSession
        writer = (
            df.writeStream.outputMode(output_mode)
            .trigger(**self.trigger)
            .foreachBatch(batch_fn)
        )
        defaults = {
            name: value
            for name, value in STATE_SETTINGS.items()
            if spark.conf.get(name, None) is None
        }
        with sql_settings(spark, defaults):
            return writer.option(
                "checkpointLocation", files.join(self.path, "checkpoint")
            ).start()

    def maintain(
        self,
        df: DataFrame,
        output_mode: str,
        key: Sequence[str],
        transform: Callable[
            [DataFrame, KeyedTable], DataFrame
        ] = lambda batch_df, table: batch_df,
        replace: bool = False,
    ) -> StreamingQuery:
        """Start a query that upserts ``transform(batch_df, table)`` into the output table.

        If ``replace`` is true, each micro-batch overwrites the table instead.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            table = self.table(batch_df.sparkSession, key)
            if table.notes.get("state_slots", self.state_slots) != self.state_slots:
                raise StateMismatchError(
                    f"{self.path} was started with {table.notes['state_slots']} state slots"
                )
            if is_batch_written(table, batch_id):
                write_to_noop_sink(batch_df)
            else:
                metadata = {"batch": batch_id, "state_slots": self.state_slots}
                (table.replace if replace else table.upsert)(
                    transform(batch_df, table), metadata
                )

        return self.start(df, output_mode, write_batch)


def is_batch_written(table: KeyedTable, batch_id: int) -> bool:
    """Whether the table already holds this batch, which Spark repeats if it stopped before noting it as done."""
    last_batch_id = table.notes.get("batch", -1)
    if batch_id not in (last_batch_id, last_batch_id + 1):
        raise StateMismatchError(
            f"{table.path} is at batch {last_batch_id}, but its stream at batch {batch_id}"
        )
    return batch_id == last_batch_id


def write_to_noop_sink(batch_df: DataFrame) -> None:
    """Execute a micro-batch and discard its output. Spark commits a batch's state only when its rows are consumed."""
    batch_df.write.format("noop").mode("append").save()
