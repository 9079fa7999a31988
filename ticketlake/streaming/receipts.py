"""The receipt stream: silver, gold, and the runner that keeps both going.

Silver appends one typed row per message.  Gold is the spend summary by
supermarket and category; by default it is cumulative over every message
so far (a streaming aggregation in complete mode, rewritten after each
update).  ``latest_batch`` instead overwrites gold with the summary of the
last micro-batch alone.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from ticketlake.functions.dates import printed_month
from ticketlake.operators import receipts, reports
from ticketlake.schemas import GOLD, MESSAGE, SILVER, SILVER_TEXT
from ticketlake.session import run_folder
from ticketlake.sources.tables import read_or_empty
from ticketlake.sources.topic import stream_messages
from ticketlake.streaming.sinks import append_parquet, rewrite_table, start_foreach

CUMULATIVE = "cumulative"
LATEST_BATCH = "latest_batch"


def write_silver(silver: DataFrame, silver_path: str, checkpoint: str,
                 trigger: str | None = "5 seconds", by_month: bool = False) -> StreamingQuery:
    """Append a silver stream to a Parquet table.

    With ``by_month`` the table is partitioned by the printed month (null
    for undated receipts), so month filters prune files.
    """
    if by_month:
        silver = silver.withColumn("month", printed_month(F.col("date")))
        return append_parquet(silver, silver_path, checkpoint, trigger, name="silver", partition_by=["month"])
    return append_parquet(silver, silver_path, checkpoint, trigger, name="silver")


def start_silver(messages: DataFrame, silver_path: str, checkpoint: str,
                 trigger: str | None = "5 seconds", by_month: bool = False) -> StreamingQuery:
    """Append one typed silver row per message; corrupt messages are flagged
    and kept.  Repeated positions are dropped with streaming state."""
    return write_silver(receipts.to_silver(messages), silver_path, checkpoint, trigger, by_month)


def start_silver_text(messages: DataFrame, silver_path: str, checkpoint: str,
                      trigger: str | None = "5 seconds") -> StreamingQuery:
    """Silver in the text layout: items and taxes as JSON text."""
    return append_parquet(receipts.to_silver_text(messages), silver_path, checkpoint, trigger,
                          name="silver_text")


def start_quarantine(messages: DataFrame, quarantine_path: str, checkpoint: str,
                     trigger: str | None = "5 seconds") -> StreamingQuery:
    """Append unreadable messages with the reason to a quarantine table."""
    return append_parquet(receipts.quarantine(messages), quarantine_path, checkpoint, trigger,
                          name="quarantine")


def start_gold(messages: DataFrame, gold_path: str, checkpoint: str,
               trigger: str | None = "30 seconds", mode: str = CUMULATIVE) -> StreamingQuery:
    """Maintain gold from the message stream.

    ``cumulative``: the summary over all messages so far; the aggregation
    state holds one row per (supermarket, category) and survives restarts.
    ``latest_batch``: each micro-batch's own summary replaces gold.
    """
    if mode == CUMULATIVE:
        summary = reports.spend_by_supermarket_category(messages)
        return start_foreach(summary, rewrite_table(gold_path), checkpoint, trigger,
                             mode="complete", name="gold")
    if mode == LATEST_BATCH:
        once = receipts.distinct_positions(messages)
        return start_foreach(once, rewrite_table(gold_path, reports.spend_by_supermarket_category),
                             checkpoint, trigger, name="gold_latest_batch")
    raise ValueError(f"unknown gold mode {mode!r}")


def await_all(queries: list[StreamingQuery], poll_seconds: int = 1) -> None:
    """Wait until every query ends; the first failure stops the others and raises."""
    running = list(queries)
    while running:
        for q in list(running):
            try:
                done = q.awaitTermination(poll_seconds)
            except StreamingQueryException as err:
                for other in running:
                    if other is not q:
                        other.stop()
                raise RuntimeError(f"streaming query {q.name or q.id} failed") from err
            if done:
                running.remove(q)


def run_receipt_streams(spark: SparkSession, messages: DataFrame, root: str,
                        silver_trigger: str | None = "5 seconds",
                        gold_trigger: str | None = "30 seconds",
                        gold_mode: str = CUMULATIVE) -> DataFrame:
    """Run the silver and gold queries together on one message stream.

    Each query has its own checkpoint under ``root`` and resumes from it.
    With both triggers ``None`` the queries process the available input and
    stop (run-once mode); otherwise they run until stopped.  A failure of
    either ends the run with an error.  Returns gold as read back.
    """
    silver = start_silver(messages, f"{root}/silver", f"{root}/checkpoints/silver", silver_trigger)
    try:
        gold = start_gold(messages, f"{root}/gold", f"{root}/checkpoints/gold", gold_trigger, gold_mode)
    except Exception:
        silver.stop()
        raise
    await_all([silver, gold])
    return read_or_empty(spark, f"{root}/gold", GOLD)


def _once(spark: SparkSession, tables: str, job: str, start, schema, **kwargs) -> DataFrame:
    root = run_folder(spark, job)
    q = start(stream_messages(spark, tables), f"{root}/out", f"{root}/checkpoint", None, **kwargs)
    q.awaitTermination()
    return read_or_empty(spark, f"{root}/out", schema)


def receipt_stream_to_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the exported topic into silver once and return silver."""
    return _once(spark, tables, "stream_silver", start_silver, SILVER)


def stream_silver_text_layout(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the exported topic into silver in the text layout once."""
    return _once(spark, tables, "stream_silver_text", start_silver_text, SILVER_TEXT)


def stream_quarantine_corrupt(spark: SparkSession, tables: str) -> DataFrame:
    """Stream unreadable messages into the quarantine table once."""
    schema = T.StructType([MESSAGE["topic"], MESSAGE["partition"], MESSAGE["offset"],
                           T.StructField("reason", T.StringType()),
                           T.StructField("raw", T.StringType())])
    return _once(spark, tables, "stream_quarantine", start_quarantine, schema)


def receipt_stream_to_gold(spark: SparkSession, tables: str) -> DataFrame:
    """Cumulative gold from the exported topic streamed once."""
    return _once(spark, tables, "stream_gold", start_gold, GOLD, mode=CUMULATIVE)


def receipt_stream_gold_latest_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Latest-batch gold from the exported topic streamed once."""
    return _once(spark, tables, "stream_gold_latest", start_gold, GOLD, mode=LATEST_BATCH)


def run_receipt_streams_once(spark: SparkSession, tables: str) -> DataFrame:
    """Run silver and gold together over the available input and return gold."""
    root = run_folder(spark, "receipt_streams")
    return run_receipt_streams(spark, stream_messages(spark, tables), root, None, None)
