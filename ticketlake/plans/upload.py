"""The full upload flow as one batch job."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from ticketlake.operators import extraction, images
from ticketlake.schemas import CATEGORY_KEYWORD
from ticketlake.session import run_folder
from ticketlake.sources.images import read_image_listing
from ticketlake.sources.tables import overwrite, read_table
from ticketlake.sources.topic import publish


def upload_flow(spark: SparkSession, files: DataFrame, keywords: DataFrame,
                make_extractor: Callable[[], Callable], folder: str, sink_format: str = "parquet",
                sink_options: dict[str, str] | None = None, model: str = "extractor") -> DataFrame:
    """Scan, triage, extract, salvage, categorise and publish.

    Files pass the extension filter, then the content triage; every image
    kept or converted gets one model call.  Replies are written to a table
    first, so retries and the two branches after the split never call the
    model again.  Rejects (by content, and by reply) are written beside the
    messages.  Returns the published ``(request_id, key, value)`` rows.
    """
    scanned = images.scan_images(files)
    routed = images.triage_images(scanned)
    overwrite(routed.where(F.col("action") == images.REJECT), f"{folder}/rejected_files")
    replies = extraction.extract_receipts(images.routable(scanned), make_extractor, model=model)
    with_ids = replies.withColumn("request_id", F.concat_ws(" ", F.col("replied_at").cast("string"), "path"))
    overwrite(with_ids, f"{folder}/replies")
    classified = extraction.classify_replies(spark.read.parquet(f"{folder}/replies"))
    overwrite(classified, f"{folder}/classified")
    classified = spark.read.parquet(f"{folder}/classified")
    overwrite(classified.where(~F.col("accepted")), f"{folder}/rejected_replies")
    messages = extraction.receipt_messages_from_replies(classified.where(F.col("accepted")), keywords)
    overwrite(messages, f"{folder}/messages_with_request")
    published = spark.read.parquet(f"{folder}/messages_with_request")
    if sink_format == "kafka":
        publish(published, "kafka", options=sink_options)
    else:
        publish(published, sink_format, f"{folder}/messages", options=sink_options)
    return published


def image_upload_flow(spark: SparkSession, tables: str, make_extractor: Callable[[], Callable],
                      sink_format: str = "parquet", sink_options: dict[str, str] | None = None) -> DataFrame:
    """The upload flow over a stored listing of uploaded files."""
    folder = run_folder(spark, "image_upload_flow")
    files = read_image_listing(spark, tables)
    keywords = read_table(spark, tables, "category_keywords", CATEGORY_KEYWORD)
    return upload_flow(spark, files, keywords, make_extractor, folder, sink_format, sink_options)
