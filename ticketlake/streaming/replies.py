"""Extraction replies salvaged and split as they arrive."""

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ticketlake.operators import extraction
from ticketlake.schemas import EXTRACTION_REPLY
from ticketlake.session import run_folder
from ticketlake.sources.tables import stream_table
from ticketlake.streaming.sinks import read_batch_folders, start_foreach

SPLIT = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("json", T.StringType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("reject_reason", T.StringType()),
])


def start_reply_salvage(replies: DataFrame, accepted_path: str, rejects_path: str, checkpoint: str,
                        trigger: str | None = None):
    """Append accepted requests and rejects to two tables.

    Request ids seen before are dropped with streaming state, so a repeated
    row arriving later adds nothing.  Each batch writes one folder per side,
    named by batch id, so a replayed batch replaces its own output.
    """
    classified = extraction.classify_replies(replies)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col("accepted")).write.mode("overwrite") \
                .parquet(f"{accepted_path}/batch_id={batch_id}")
            batch.where(~F.col("accepted")).write.mode("overwrite") \
                .parquet(f"{rejects_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return start_foreach(classified, write, checkpoint, trigger)


def stream_reply_salvage(spark: SparkSession, tables: str) -> DataFrame:
    """Salvage and split the stored replies as a stream, once; returns both sides."""
    root = run_folder(spark, "stream_reply_salvage")
    replies = stream_table(spark, tables, "extraction_replies", EXTRACTION_REPLY)
    start_reply_salvage(replies, f"{root}/accepted", f"{root}/rejects",
                        f"{root}/checkpoint").awaitTermination()
    return (read_batch_folders(spark, f"{root}/accepted", SPLIT)
            .unionByName(read_batch_folders(spark, f"{root}/rejects", SPLIT)))
