"""Sources, sinks and execution helpers for the streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starsift.functions.json_text import UNLIMITED_LENGTH_OPTIONS
from starsift.schemas import TABLE_SCHEMAS
from starsift.session import is_local, session_settings
from starsift.sources import files
from starsift.sources.json_lines import read_json
from starsift.sources.stored_table import StoredTable
from starsift.sources.tables import table_path

BATCH_BYTES_PER_CORE = 256 * 2**20
MIN_CLUSTER_STATE_PARTITIONS = 512

_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# State grows with the data, so store it on disk and checkpoint only each micro-batch's changelog.
_STATE_DEFAULTS = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "json",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the files under ``path`` in micro-batches of about ``batch_bytes``.

    The default batch size scales with the cluster. Files are read regardless of modification time.
    """
    max_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_bytes, maxFileAge="36500d", **UNLIMITED_LENGTH_OPTIONS
    )
    return reader.load(path, file_format, schema)


def stream_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table's existing and future files as a stream."""
    # Spark accepts a single-file table as a streaming source only if its path is a glob.
    return read_file_stream(
        spark, table_path(folder, f"{{{table}}}"), TABLE_SCHEMAS[table], "parquet"
    )


def _state_settings(spark: SparkSession, num_partitions: int | None) -> dict[str, str]:
    """Return a stream's state settings. Values set on the session override the defaults."""
    cores = spark.sparkContext.defaultParallelism
    default_partitions = (
        cores if is_local(spark) else max(cores, MIN_CLUSTER_STATE_PARTITIONS)
    )
    defaults = {**_STATE_DEFAULTS, _PARTITIONS: str(default_partitions)}
    settings = {key: spark.conf.get(key, value) for key, value in defaults.items()}
    return settings | ({_PARTITIONS: str(num_partitions)} if num_partitions else {})


@dataclass(frozen=True)
class StreamJob:
    """A streaming query and its sink. ``result`` reads the sink's current contents.

    ``state_partitions`` cannot change after the first run, so choose it for the eventual state
    size. It defaults to ``spark.sql.shuffle.partitions`` if that is set, and otherwise to one
    partition per core, with a minimum of 512 on a cluster.
    """

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    result: Callable[[], DataFrame]

    def start(
        self, interval: str = "1 minute", state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query, polling for new files every ``interval`` until it is stopped."""
        return self._start(state_partitions, processingTime=interval)

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the result."""
        query = self._start(state_partitions, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _start(self, state_partitions: int | None, **trigger: object) -> StreamingQuery:
        with session_settings(
            self.spark, _state_settings(self.spark, state_partitions)
        ):
            checkpoint_path = files.join(self.folder, "progress")
            return self.writer.trigger(**trigger).start(
                checkpointLocation=checkpoint_path
            )


def output_path(folder: str) -> str:
    """Return a job's output path, a sibling of its checkpoint folder."""
    return files.join(folder, "output")


def append_json(stream: DataFrame, folder: str) -> StreamJob:
    """Append the stream to a JSON Lines folder with exactly-once semantics."""
    spark = stream.sparkSession
    sink_path = output_path(folder)
    writer = stream.writeStream.format("json").options(
        path=sink_path, ignoreNullFields=True
    )
    return StreamJob(
        spark, writer, folder, lambda: read_json(spark, sink_path, stream.schema)
    )


def merge_into(
    stream: DataFrame,
    table: StoredTable,
    folder: str,
    merge_fn: Callable[[DataFrame], None] | None = None,
) -> StreamJob:
    """Merge each micro-batch exactly once into a table, which must have no other writers.

    ``merge_fn`` replaces ``table.merge`` when a batch must be transformed before it is merged.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_step = table.last_step()
        if batch_id == last_step + 1:
            (merge_fn or table.merge)(batch_df)
        elif batch_id == last_step:
            # Already merged before a restart. The replayed batch must still run to advance state.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"batch {batch_id} does not follow step {last_step} of {table.folder}"
            )

    writer = stream.writeStream.foreachBatch(merge_batch)
    return StreamJob(stream.sparkSession, writer, folder, table.read)
