"""Read input tables as streams and commit each micro-batch to the warehouse exactly once."""

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kinfold.operators.staging import union_sources
from kinfold.scratch import materialize
from kinfold.session import map_in_parallel, is_local
from kinfold.sources.filesystem import HadoopPath
from kinfold.sources.inputs import (
    SCHEMAS,
    create_empty_table,
    read_table,
    get_table_path,
)
from kinfold.sources.systems import SourceSystem
from kinfold.sources.warehouse import Change, Warehouse

_CHUNK_BYTES = 2 * 1024 * 1024


class InputChangedError(RuntimeError):
    """Raised when a single-file input table has changed since a stream ingested it."""


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a stream.

    Attributes:
        batches: Approximate number of micro-batches used to process the backlog before stopping.
        poll_every: A processing-time interval such as ``"1 minute"``. If set, the stream runs
            indefinitely and polls for new files at that interval.
        max_batch_bytes: Maximum bytes read per table in a micro-batch, unless a single file is
            larger. Remaining files are deferred to the next micro-batch.
    """

    batches: int = 3
    poll_every: str | None = None
    max_batch_bytes: int = 4 * 1024**3


CATCH_UP_TRIGGER = TriggerConfig()


@dataclass(frozen=True)
class StreamJob:
    """A named stream from an input directory to a warehouse, which also stores its checkpoint."""

    name: str
    input_dir: str
    warehouse: Warehouse
    pace: TriggerConfig = CATCH_UP_TRIGGER

    def state_table(self, name: str) -> str:
        """Return the qualified name of a state table private to this stream."""
        return f"state.{self.name}_{name}"

    def staged(self, sources: Sequence[SourceSystem]) -> DataFrame:
        """Union the sources' raw tables into a single stream of staged rows."""
        streams = self._streams({source.table: source.raw_schema for source in sources})
        return union_sources(list(zip(sources, streams, strict=True)))

    def table(self, table: str) -> DataFrame:
        """Read an input table as a stream."""
        return self._streams({table: SCHEMAS[table]})[0]

    def _streams(self, schemas: Mapping[str, str]) -> list[DataFrame]:
        """Create a file stream over each table's directory.

        A single-file table can't be monitored for new files or read in micro-batches, so it is
        repartitioned once into a multi-file replay table, which is streamed instead.

        Raises:
            InputChangedError: If such a file has changed since its replay table was written.
        """
        spark = self.warehouse.spark
        warehouse = self.warehouse
        paths = {table: get_table_path(self.input_dir, table) for table in schemas}

        def read_and_validate(table: str) -> tuple[str, DataFrame]:
            return table, read_table(spark, self.input_dir, table, schemas[table])

        inputs = dict(map_in_parallel(spark, read_and_validate, schemas))
        replay_tables = {
            t: f"replay.{t}"
            for t, path in paths.items()
            if HadoopPath(spark, path).is_file()
        }
        fingerprints = {
            replay: HadoopPath(spark, paths[table]).stamp()
            for table, replay in replay_tables.items()
        }
        for table, replay in replay_tables.items():
            if warehouse.mark(replay) not in (None, fingerprints[replay]):
                raise InputChangedError(
                    f"{paths[table]} has changed. To add rows to a stream, keep the table as a"
                    " folder and add files to it"
                )
        repartitioned = {
            replay: inputs[table].repartition(self._pieces(paths[table]))
            for table, replay in replay_tables.items()
            if not warehouse.has(replay)
        }
        warehouse.publish(
            repartitioned, {replay: fingerprints[replay] for replay in repartitioned}
        )
        paths |= {
            table: warehouse.folders(replay)[0]
            for table, replay in replay_tables.items()
        }
        return [self._watch(paths[table], schema) for table, schema in schemas.items()]

    def _pieces(self, file_path: str) -> int:
        file_bytes = HadoopPath(self.warehouse.spark, file_path).size()
        return self.pace.batches * math.ceil(
            file_bytes / (self.pace.batches * _CHUNK_BYTES)
        )

    def _watch(self, path: str, schema: str) -> DataFrame:
        spark = self.warehouse.spark
        limit = self.pace.max_batch_bytes
        if not self.pace.poll_every:
            # Add 10% headroom: file sizes vary, so an exact split would need an extra micro-batch.
            bytes_per_batch = 1.1 * HadoopPath(spark, path).size() / self.pace.batches
            limit = min(limit, int(bytes_per_batch) + 1)
        return (
            spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", limit)
            .parquet(path)
        )

    def run(
        self,
        stream: DataFrame,
        build_changes: Callable[[DataFrame], Mapping[str, Change]],
        output_mode: str = "append",
    ) -> None:
        """Commit each micro-batch's changes until the stream has caught up or is stopped.

        The batch ID is committed with its changes, so writes are idempotent when Spark replays a
        batch after a failure. If no batch has ever been processed, empty tables are published.
        """
        warehouse = self.warehouse
        progress_key = f"stream.{self.name}"

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # A replayed batch must still be consumed so that the state store advances.
            rows = _rebind_to_session(materialize(batch), warehouse.spark)
            last_batch_id = warehouse.mark(progress_key)
            if last_batch_id is None or batch_id > last_batch_id:
                warehouse.publish(build_changes(rows), {progress_key: batch_id})

        interval = self.pace.poll_every
        writer = (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{warehouse.root}/_streams/{self.name}")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        _start_stream(writer, warehouse.spark).awaitTermination()
        if warehouse.mark(progress_key) is None:
            warehouse.publish(
                build_changes(create_empty_table(warehouse.spark, stream.schema))
            )


def _start_stream(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a streaming query, defaulting to one state partition per core in local mode.

    State partitions are never coalesced, and Spark's default of 200 would slow every batch.
    """
    conf_key = "spark.sql.shuffle.partitions"
    sc = spark.sparkContext
    if not is_local(sc.master) or spark.conf.get(conf_key, None) is not None:
        return writer.start()
    spark.conf.set(conf_key, sc.defaultParallelism)
    try:
        return writer.start()
    finally:
        spark.conf.unset(conf_key)


def _rebind_to_session(batch: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a micro-batch to the main session, since the stream's session may disable AQE."""
    view_name = f"batch_{uuid.uuid4().hex}"
    batch.createGlobalTempView(view_name)
    rows = spark.table(f"global_temp.{view_name}")
    spark.catalog.dropGlobalTempView(view_name)
    return rows
