"""Run streaming queries that apply each micro-batch to a table exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.sales import CHANGE_SCHEMA
from tillhouse.sources.files import literal_path
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.table import CommitMetadata, Table


@dataclass(frozen=True)
class MicroBatch:
    """The rows of a single trigger.

    Spark may replay the last micro-batch after a restart. To stay idempotent, a job commits
    `receipt` with each write and only writes to tables for which `is_due` returns True.
    """

    rows: DataFrame
    stream: str
    number: int

    @property
    def receipt(self) -> CommitMetadata:
        """The commit metadata that marks this micro-batch as applied."""
        return {self.stream: self.number}

    def is_due(self, table: Table) -> bool:
        """Return True if this micro-batch has not yet been committed to `table`."""
        return table.note(self.stream, -1) < self.number


@dataclass(frozen=True)
class Runner:
    """Starts streaming queries with a checkpoint location and trigger.

    With an `interval` such as '5 minutes', the query runs on a processing-time trigger. Without
    one, it processes the available data and stops; the next run resumes from the checkpoint.
    """

    checkpoint: str
    interval: str | None = None

    def branch(self, name: str) -> "Runner":
        """Return a runner with its own checkpoint, for one query of a multi-query job."""
        return Runner(f"{self.checkpoint}/{name}", self.interval)

    def for_each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[MicroBatch], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to `handler`."""

        @scratch_scope()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query id is tied to the checkpoint, so batch ids from earlier queries are ignored.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(MicroBatch(batch_df, f"stream {query_id}", batch_id))

        return self._start(
            stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def append_to(self, stream_df: DataFrame, path: str) -> StreamingQuery:
        """Start a query that appends Parquet files to `path` using Spark's exactly-once sink."""
        return self._start(stream_df.writeStream.format("parquet").option("path", path))

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def await_streams(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for a job's queries to terminate. If one fails, stop the others and raise."""
    query_list = queries if isinstance(queries, list) else [queries]
    try:
        for query in query_list:
            query.awaitTermination()
    finally:
        for query in query_list:
            query.stop()


def read_file_stream(
    spark: SparkSession,
    landing_path: str,
    file_format: str,
    schema: str,
    **options: str | int,
) -> DataFrame:
    """Recursively read the files arriving under `landing_path` as a stream.

    `maxFileAge` is raised because by default Spark ignores files over a week older than the
    newest, which could drop late-arriving files.
    """
    options = {"recursiveFileLookup": True, "maxFileAge": "36500d", **options}
    return spark.readStream.load(
        literal_path(landing_path), file_format, schema, **options
    )


def read_change_stream(
    spark: SparkSession, landing_path: str, **options: str | int
) -> DataFrame:
    """Read raw change records from the Parquet files under `landing_path` as a stream."""
    return read_file_stream(spark, landing_path, "parquet", CHANGE_SCHEMA, **options)
