"""Writers for streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ticketlake.sources.tables import read_or_empty
from ticketlake.sources.versions import VersionedWriter

BATCH_COLUMN = "batch_id"


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` processes what is available and stops; otherwise a
    processing-time interval such as ``"5 seconds"``."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def append_parquet(stream: DataFrame, path: str, checkpoint: str, trigger: str | None,
                   name: str | None = None, partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table through the file sink, whose
    metadata log makes each batch visible exactly once."""
    writer = stream.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start(path)


def _finished(write: Callable[[DataFrame], None], finish: Callable[[DataFrame], DataFrame] | None):
    """``write`` for micro-batches that ``finish`` changes first.

    It may use the batch several times; the batch is persisted meanwhile, so
    that the stream's input and state are read once.
    """
    def run(batch: DataFrame) -> None:
        if finish is None:
            return write(batch)
        batch.persist()
        try:
            write(finish(batch))
        finally:
            batch.unpersist()
    return run


def rewrite_table(path: str, finish: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch function that replaces the table with the batch's rows.

    Readers see the table before or after a batch, never in between.
    """
    replace = _finished(VersionedWriter(path).replace, finish)
    return lambda batch, batch_id: replace(batch)


def batch_folder_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch function that writes each batch under ``path/batch_id=N``.

    A batch replayed after a failure overwrites its own folder, so the table
    holds each batch once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path}/{BATCH_COLUMN}={batch_id}"
        _finished(lambda rows: rows.write.mode("overwrite").parquet(folder), transform)(batch)
    return write


def read_batch_folders(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table written by ``batch_folder_writer``, without the batch column."""
    with_batch = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    return read_or_empty(spark, path, with_batch).drop(BATCH_COLUMN)


def start_foreach(stream: DataFrame, fn, checkpoint: str, trigger: str | None, mode: str = "append",
                  name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()
