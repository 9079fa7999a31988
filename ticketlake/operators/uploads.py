"""What became of uploaded files and of the receipts read from them."""

from pyspark.sql import DataFrame, functions as F

from ticketlake.functions.json_text import is_json_object, receipt_form
from ticketlake.operators.extraction import ACCEPTED, classify_replies, distinct_requests, reject_reason
from ticketlake.operators.images import UNKNOWN, accepted_by_extension, content_format
from ticketlake.operators.receipts import distinct_positions
from ticketlake.schemas import POSITION

WRONG_EXTENSION = "wrong_extension"
UNREADABLE = "unreadable"
WAITING = "waiting"


def upload_outcomes(files: DataFrame, replies: DataFrame) -> DataFrame:
    """``path, status, request_id, n_requests`` for every file.

    The request shown is the file's latest accepted one, so a later failure never undoes it; else its latest;
    ``status`` is its outcome.  A file without requests was never to be read, for its extension or its content, or is
    still waiting.  Files are joined by path without their bytes, and requests are
    reduced to one row a file before that.
    """
    outcomes = distinct_requests(replies.select(
        "request_id", "path", "replied_at", reject_reason(F.col("reply")).alias("reason")))
    best = F.max(F.struct(F.col("reason").isNull().alias("accepted"), "replied_at", "request_id", "reason"))
    requests = outcomes.groupBy("path").agg(F.count(F.lit(1)).alias("n_requests"), best.alias("best"))
    unread = (F.when(~accepted_by_extension(F.col("path")), WRONG_EXTENSION)
              .when(content_format(F.col("content")) == UNKNOWN, UNREADABLE).otherwise(WAITING))
    return files.select("path", unread.alias("unread")).join(requests, "path", "left").select(
        "path",
        F.when(F.col("n_requests").isNull(), F.col("unread")).otherwise(F.coalesce("best.reason", F.lit(ACCEPTED))).alias("status"),
        "best.request_id", F.coalesce("n_requests", F.lit(0)).alias("n_requests"))


def trace_published_receipts(replies: DataFrame, messages: DataFrame) -> DataFrame:
    """``request_id, path, n_messages, status`` for every request that was accepted or that messages name.

    ``status`` is ``unexpected`` for messages without an accepted request, ``lost`` for a request without messages,
    ``changed`` if any message holds something else than the accepted receipt (see ``receipt_form``), else ``repeated`` or
    ``sent``.  Receipts are compared by digest, and a request's messages are counted before they are shuffled.
    """
    classified = classify_replies(replies)
    digest = lambda text: F.sha2(receipt_form(text), 256)
    requests = classified.select("request_id", "path", "accepted", digest(F.when(F.col("accepted"), F.col("json"))).alias("receipt"),
                                 F.lit(0).alias("n"), F.lit(None).cast("string").alias("sent"))
    text = F.col("value").cast("string")
    valid = F.when(is_json_object(text) & F.is_valid_utf8(text), text)
    sent = distinct_positions(messages.select(*POSITION, "request_id", digest(valid).alias("sent"))).select(
        "request_id", F.lit(None).cast("string").alias("path"), F.lit(False).alias("accepted"),
        F.lit(None).cast("string").alias("receipt"), F.lit(1).alias("n"), "sent")
    found = requests.unionByName(sent).groupBy("request_id").agg(
        F.max("path").alias("path"), F.bool_or("accepted").alias("accepted"), F.max("receipt").alias("receipt"),
        F.sum("n").alias("n_messages"), F.count("sent").alias("n_read"), F.min("sent").alias("least"), F.max("sent").alias("most"))
    n, receipt = F.col("n_messages"), F.col("receipt")
    same = (F.col("n_read") == n) & (F.col("least") == receipt) & (F.col("most") == receipt)
    status = (F.when(~F.col("accepted"), "unexpected").when(n == 0, "lost").when(~F.coalesce(same, F.lit(False)), "changed")
              .when(n > 1, "repeated").otherwise("sent"))
    return found.where(F.col("accepted") | (n > 0)).select("request_id", "path", "n_messages", status.alias("status"))
