"""Extraction-model replies to receipt messages.

The upload flow asks a model to read each receipt image and reply with
JSON.  Replies are free text: bare, fenced, inside prose, truncated.  Here
they are salvaged, split into accepted receipts and rejects with a reason,
and turned into topic messages with categorised items.  Calling the model is
a batch-inference job that runs one client per partition.
"""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from ticketlake.functions.json_text import is_nonempty_json_object, last_keys, salvage_json
from ticketlake.operators.enrichment import join_labels, keyword_labels

EXTRACTION_FAILED = "extraction_failed"
NO_JSON = "no_json"
EMPTY_RESULT = "empty_result"
ACCEPTED = "accepted"


def distinct_requests(replies: DataFrame) -> DataFrame:
    """One row per request: rows repeating a request id are copies."""
    return replies.dropDuplicates(["request_id"])


def salvage_replies(replies: DataFrame) -> DataFrame:
    """``request_id, path, json``: the JSON text each reply carries, or null."""
    return distinct_requests(replies.select("request_id", "path", "reply")) \
        .select("request_id", "path", salvage_json(F.col("reply")).alias("json"))


def _reject_reason(reply: Column, json: Column) -> Column:
    return (
        F.when(reply.isNull(), F.lit(EXTRACTION_FAILED))
        .when(json.isNull(), F.lit(NO_JSON))
        .when(~is_nonempty_json_object(json), F.lit(EMPTY_RESULT))
    )


def reject_reason(reply: Column) -> Column:
    """Why a reply gives no receipt; null when it is accepted."""
    return _reject_reason(reply, salvage_json(reply))


def classify_replies(replies: DataFrame) -> DataFrame:
    """Every request with its salvaged JSON, ``accepted`` and ``reject_reason``.

    Works on streams too: it is a row-wise projection after de-duplication.
    """
    once = distinct_requests(replies.select("request_id", "path", "reply"))
    with_json = once.withColumn("json", salvage_json(F.col("reply")))
    reason = _reject_reason(F.col("reply"), F.col("json"))
    return with_json.select(
        "request_id", "path", "json",
        reason.isNull().alias("accepted"),
        reason.alias("reject_reason"),
    )


def split_rejects(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two sides of ``classify_replies`` output: accepted and rejected."""
    return classified.where(F.col("accepted")), classified.where(~F.col("accepted"))


def extraction_outcomes_by_model(replies: DataFrame) -> DataFrame:
    """Requests per model and outcome, with the share of the model's requests."""
    salvaged = replies.select("request_id", "model", "reply", salvage_json(F.col("reply")).alias("json"))
    outcome = F.coalesce(_reject_reason(F.col("reply"), F.col("json")), F.lit(ACCEPTED))
    once = distinct_requests(salvaged.select("request_id", "model", outcome.alias("outcome")))
    counts = once.groupBy("model", "outcome").agg(F.count(F.lit(1)).alias("n_requests"))
    # The window runs over the small (model, outcome) result.
    per_model = F.sum("n_requests").over(Window.partitionBy("model"))
    return counts.withColumn("share", F.col("n_requests") / per_model)


_ITEM_MAP = "map<string,variant>"


def _item_name(item: Column) -> Column:
    return F.try_variant_get(item, "$.name", "string")


def receipt_messages_from_replies(accepted: DataFrame, keywords: DataFrame,
                                  key: str = "path") -> DataFrame:
    """Turn accepted replies (``request_id``, ``json``, ``key`` column) into
    ``request_id, key, value`` messages.

    The value is the reply's object with ``items`` set to [] when absent or
    null and each item's ``category`` replaced by the keyword label of its
    name (Otros for a null or absent name).  Of repeated keys of an object the
    last counts.  Everything else is kept as parsed JSON.  The rewrite runs on Spark's VARIANT type, in the JVM.
    """
    # VARIANT takes no repeated object keys; only such replies are rewritten first.
    direct = F.try_parse_json(F.col("json"))
    last = F.try_parse_json(last_keys(F.when(direct.isNull(), F.col("json"))))
    parsed = accepted.select("request_id", F.col(key).alias("key"), "json", F.coalesce(direct, last).alias("v"))
    items = F.try_variant_get(F.col("v"), "$.items", "array<variant>")
    lines = parsed.select("request_id", F.posexplode(items).alias("pos", "item")) \
        .select("request_id", "pos", _item_name(F.col("item")).alias("name"))
    names = lines.select("name").where(F.col("name").isNotNull()).distinct()
    labels = keyword_labels(names, keywords)
    labelled = join_labels(lines, F.col("name"), labels, ["request_id", "pos"]).select(
        "request_id", "pos", F.coalesce(F.col("label"), F.lit("Otros")).alias("label"))
    by_request = labelled.groupBy("request_id").agg(
        F.map_from_entries(F.collect_list(F.struct("pos", "label"))).alias("labels"))

    joined = parsed.join(by_request, "request_id", "left")
    v = F.col("v")
    top = F.try_variant_get(v, "$", _ITEM_MAP)
    raw_items = F.try_variant_get(v, "$.items", "variant")
    items_missing = raw_items.isNull() | F.is_variant_null(raw_items)

    def relabel(item: Column, i: Column) -> Column:
        as_map = F.try_variant_get(item, "$", _ITEM_MAP)
        new = F.map_concat(
            F.map_filter(as_map, lambda k, _: k != "category"),
            F.create_map(F.lit("category"), F.coalesce(F.col("labels")[i], F.lit("Otros")).cast("variant")),
        )
        return F.when(as_map.isNotNull(), F.to_variant_object(new)).otherwise(item)

    new_items = F.transform(
        F.coalesce(items, F.array().cast(T.ArrayType(T.VariantType()))), relabel)
    rebuilt = F.map_concat(
        F.map_filter(top, lambda k, _: k != "items"),
        F.create_map(F.lit("items"), F.to_variant_object(new_items)),
    )
    # Replies beyond VARIANT's limits are published as salvaged.
    value = (F.when(v.isNull(), F.col("json"))
             .when(items.isNotNull() | items_missing, F.to_json(F.to_variant_object(rebuilt)))
             .otherwise(F.to_json(v)))
    return joined.select("request_id", "key", value.alias("value"))


Extractor = Callable[[pd.DataFrame], pd.Series]


def extract_receipts(images: DataFrame, make_extractor: Callable[[], Extractor],
                     model: str = "extractor", partitions: int | None = None,
                     retries: int = 2) -> DataFrame:
    """Batch inference: one model call per image, yielding the raw reply or an
    error per image.

    ``images`` has ``path`` and ``content``.  ``make_extractor`` is called
    once per partition on the executors and returns a function from a pandas
    DataFrame of one row with ``path, content`` to a Series of one reply.  A
    failed call is repeated up to ``retries`` times; other images are not
    called again.  Spreading the rows over ``partitions`` tasks bounds how many
    calls run at once.
    """
    rows = images.select("path", "content")
    if partitions:
        rows = rows.repartition(partitions)

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        extractor = make_extractor()

        def attempt(image: pd.DataFrame) -> tuple[str | None, str | None]:
            error = None
            for _ in range(retries + 1):
                try:
                    (reply,) = extractor(image)
                    return reply, None
                except Exception as err:
                    error = f"{type(err).__name__}: {err}"
            return None, error

        for batch in batches:
            found = [attempt(batch.iloc[i:i + 1].reset_index(drop=True)) for i in range(len(batch))]
            yield pd.DataFrame({"path": batch["path"].to_numpy(),
                                "reply": pd.Series([r for r, _ in found], dtype="object").to_numpy(),
                                "error": pd.Series([e for _, e in found], dtype="object").to_numpy()})

    out = rows.mapInPandas(call, "path string, reply string, error string")
    return out.select("path", F.lit(model).alias("model"), "reply", "error",
                      F.current_timestamp().alias("replied_at"))
