"""The receipt topic.

Messages have the Kafka source's shape: ``key, value, topic, partition,
offset, timestamp, timestampType``.  The topic is read from Kafka when the
format is ``kafka`` (the connector must be on the classpath), or from Parquet
files of the same shape, such as an export of the topic.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from ticketlake.schemas import MESSAGE, RECEIPT_FIELDS, RECEIPT_TOPIC, UNIQUE_POSITIONS
from ticketlake.sources.tables import read_table, spread, stream_table


def read_messages(spark: SparkSession, folder: str, name: str = "receipt_messages") -> DataFrame:
    """Batch read of an exported topic table."""
    return spread(read_table(spark, folder, name, MESSAGE))


def stream_messages(spark: SparkSession, folder: str, name: str = "receipt_messages",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream an exported topic table as its files arrive."""
    return spread(stream_table(spark, folder, name, MESSAGE, max_files_per_trigger))


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topic: str = RECEIPT_TOPIC,
                 starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                 min_partitions: int | None = None) -> DataFrame:
    """Subscribe to the receipt topic from the earliest offset.

    ``max_offsets_per_trigger`` bounds each micro-batch, so catching up on a
    long backlog runs as several batches; ``min_partitions`` splits topic
    partitions into more tasks than the topic has partitions.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return mark_unique_positions(reader.load())


def mark_unique_positions(messages: DataFrame) -> DataFrame:
    """Mark ``offset`` as unique per position, for input read through the
    topic's offsets, so jobs skip de-duplication by position."""
    return messages.withColumn("offset", F.col("offset").alias("offset", metadata={UNIQUE_POSITIONS: True}))


def read_receipt_stream(spark: SparkSession, source: str, fmt: str = "kafka", **options) -> DataFrame:
    """The receipt topic as a stream: Kafka bootstrap servers, or a folder of
    exported files of the same shape (``fmt`` = ``parquet``)."""
    if fmt == "kafka":
        return stream_kafka(spark, source, **options)
    return spark.readStream.schema(MESSAGE).format(fmt).load(source)


def receipt_messages(receipts: DataFrame, key: str = "ticket_id") -> DataFrame:
    """One ``(key, value)`` message per receipt row: the value is compact JSON
    of the ten receipt fields (null fields left out), the key the receipt id."""
    fields = [F.col(f) for f in RECEIPT_FIELDS if f in receipts.columns]
    return receipts.select(F.col(key).cast("string").alias("key"), F.to_json(F.struct(*fields)).alias("value"))


def publish_receipts(receipts: DataFrame, fmt: str, path: str | None = None,
                     topic: str = RECEIPT_TOPIC, options: dict[str, str] | None = None) -> None:
    """Serialise receipts to JSON messages keyed by ``ticket_id`` and write
    them to Kafka or a file sink in one bulk write; a failed write raises."""
    publish(receipt_messages(receipts), fmt, path, topic, options)


def publish(messages: DataFrame, fmt: str, path: str | None = None,
            topic: str = RECEIPT_TOPIC, options: dict[str, str] | None = None) -> None:
    """Write ``(key, value)`` messages to Kafka or to a file sink.

    For Kafka, ``options`` must name ``kafka.bootstrap.servers``.  For a file
    format the messages are appended under ``path``.  A failed write raises.
    """
    out = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if fmt == "kafka":
        (out.write.format("kafka").options(**(options or {}))
         .option("topic", topic).save())
    else:
        if path is None:
            raise ValueError("a file sink needs a path")
        out.write.mode("append").format(fmt).options(**(options or {})).save(path)
