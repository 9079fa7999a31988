"""Receipt files taken as they arrive in an upload folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ticketlake.operators import extraction, images
from ticketlake.schemas import IMAGE_ARCHIVE
from ticketlake.session import run_folder
from ticketlake.sources.images import stream_image_listing
from ticketlake.sources.tables import read_or_empty
from ticketlake.streaming.sinks import append_parquet, read_batch_folders, start_foreach

ROUTED = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("format", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("target_format", T.StringType()),
])
REPLIES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("replied_at", T.TimestampType()),
])


def start_archive(files: DataFrame, archive_path: str, checkpoint: str, trigger: str | None = None,
                  metadata: dict[str, str] | None = None):
    """Append accepted files to the image archive; the file source reads each
    file once per checkpoint and the file sink commits each batch once."""
    rows = images.archive_rows(images.scan_images(files), metadata)
    return append_parquet(rows, archive_path, checkpoint, trigger, name="image_archive")


def start_intake(files: DataFrame, routed_path: str, rejects_path: str, checkpoint: str,
                 trigger: str | None = None):
    """Filter arriving files by extension, route them by content, and write
    routed files and rejected files to two tables."""
    routed = images.triage_images(images.scan_images(files))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col("action") != images.REJECT).write.mode("overwrite") \
                .parquet(f"{routed_path}/batch_id={batch_id}")
            batch.where(F.col("action") == images.REJECT).write.mode("overwrite") \
                .parquet(f"{rejects_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return start_foreach(routed, write, checkpoint, trigger)


def start_extraction(files: DataFrame, make_extractor: Callable[[], Callable], replies_path: str,
                     checkpoint: str, trigger: str | None = None, model: str = "extractor"):
    """Call the extraction model once per arriving, triaged image and append
    raw replies or errors."""
    # Rejected formats are never sent to the model.
    usable = images.routable(files).select("path", "content")
    replies = extraction.extract_receipts(usable, make_extractor, model=model)
    return append_parquet(replies, replies_path, checkpoint, trigger, name="extraction")


def stream_archive_images(spark: SparkSession, tables: str) -> DataFrame:
    """Archive the listed receipt files as a stream, once; returns the archive."""
    root = run_folder(spark, "stream_archive_images")
    start_archive(stream_image_listing(spark, tables), f"{root}/archive",
                  f"{root}/checkpoint").awaitTermination()
    return read_or_empty(spark, f"{root}/archive", IMAGE_ARCHIVE)


def stream_image_intake(spark: SparkSession, tables: str) -> DataFrame:
    """Route the listed receipt files as a stream, once; returns routed and
    rejected files together."""
    root = run_folder(spark, "stream_image_intake")
    start_intake(stream_image_listing(spark, tables), f"{root}/routed", f"{root}/rejects",
                 f"{root}/checkpoint").awaitTermination()
    return (read_batch_folders(spark, f"{root}/routed", ROUTED)
            .unionByName(read_batch_folders(spark, f"{root}/rejects", ROUTED)))


def stream_extract_receipts(spark: SparkSession, tables: str,
                            make_extractor: Callable[[], Callable]) -> DataFrame:
    """Extract the listed receipt files as a stream, once; returns the replies."""
    root = run_folder(spark, "stream_extract_receipts")
    start_extraction(stream_image_listing(spark, tables), make_extractor, f"{root}/replies",
                     f"{root}/checkpoint").awaitTermination()
    return read_or_empty(spark, f"{root}/replies", REPLIES)
