"""Item categories.

Names are categorised once per distinct name, never once per line.  The
keyword lexicon is matched with an equi-join: every keyword contributes its
first word, every name its words, and only the (name, keyword) pairs that
share a word are checked exactly, by a whole-word pattern.  Nothing pairs
every name with every keyword.
"""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from ticketlake.functions.categories import strip_space, valid_category, validate_category
from ticketlake.functions.text import nfc_lower
from ticketlake.operators.joins import materialize
from ticketlake.operators.receipts import distinct_positions, parse_messages, receipt_items
from ticketlake.schemas import FALLBACK_CATEGORY, ITEM, POSITION

# A word: a maximal run of letters and digits.
_WORD = "[\\p{L}\\p{N}]+"
_NOT_WORD = "[^\\p{L}\\p{N}]+"
_ALNUM = "[\\p{L}\\p{N}]"


def item_names(messages: DataFrame) -> DataFrame:
    """Distinct non-null item names of every message that is an object with an
    items array.  Copies of a message carry the same names, so positions need
    not be de-duplicated first."""
    items = receipt_items(messages, [], {"name": lambda i: i["name"]}, dedupe=False)
    return (items.select(F.col("item.name").alias("name"))
            .where(F.col("name").isNotNull()).distinct())


def keyword_lexicon(keywords: DataFrame) -> DataFrame:
    """Normalised lexicon: ``keyword`` (lower-cased NFC), its first ``word``,
    ``category`` and ``priority``.  Rows without a category are ignored."""
    kw = keywords.where(F.col("category").isNotNull())
    norm = kw.select(nfc_lower(F.col("keyword")).alias("keyword"), "category", "priority")
    return norm.select("keyword", F.regexp_extract("keyword", _WORD, 0).alias("word"),
                       "category", "priority")


def _whole_word_pattern(keyword: Column) -> Column:
    quoted = F.concat(F.lit("\\Q"), F.replace(keyword, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    return F.concat(F.lit("(?<!" + _ALNUM + ")"), quoted, F.lit("(?!" + _ALNUM + ")"))


def keyword_labels(names: DataFrame, keywords: DataFrame) -> DataFrame:
    """Label each distinct ``name`` with the category of its best keyword.

    A keyword matches when its lower-cased NFC form occurs in the name's as
    whole words, bounded by the ends or by characters that are neither
    letters nor digits.  The best match has the lowest priority, ties to the
    smaller category.  No match, or a best category that is not one of the
    14 once trimmed, gives ``Otros``.
    """
    # Spark broadcasts the lexicon where its size estimate allows.
    lexicon = keyword_lexicon(keywords)
    normed = names.select("name", nfc_lower(F.col("name")).alias("norm"))
    # Each name once with each of its distinct words; a name without words
    # keeps one row with a null word, so every name reaches the grouping.
    words = normed.select(
        "name", "norm",
        F.explode_outer(F.filter(F.array_distinct(F.split("norm", _NOT_WORD)), lambda w: w != "")).alias("word"),
    )
    pairs = words.join(lexicon, "word", "left")
    hit = F.col("keyword").isNotNull() & F.regexp_like(F.col("norm"), _whole_word_pattern(F.col("keyword")))
    choice = F.when(hit, F.struct("priority", "category"))
    best = pairs.groupBy("name").agg(F.min(choice).alias("best"))
    return best.select("name", validate_category(F.col("best.category")).alias("label"))


def categorize_names(names: DataFrame, lexicon: DataFrame | None = None,
                     classifier: Callable[[], Callable] | None = None) -> DataFrame:
    """Label distinct names by the keyword ``lexicon`` or, when given, by a
    caller's ``classifier`` (a factory called once per partition)."""
    if classifier is not None:
        return categorize_with_model(names, classifier).select("name", "label")
    if lexicon is None:
        raise ValueError("give a keyword lexicon or a classifier")
    return keyword_labels(names, lexicon)


def categorize_products(messages: DataFrame, keywords: DataFrame) -> DataFrame:
    """Keyword label of every distinct item name in the receipts."""
    return keyword_labels(item_names(messages), keywords)


def join_labels(lines: DataFrame, name: Column, labels: DataFrame, keys: list[str]) -> DataFrame:
    """``lines`` with the ``label`` of their ``name``, null where there is none.

    Lines without a name match nothing; a second key deals them out by ``keys``
    instead of sending them all to one task.  Names that many lines share are
    split by Spark's adaptive skew join.
    """
    dealt = F.when(name.isNull(), F.xxhash64(*keys)).otherwise(F.lit(0))
    named = labels.select(F.col("name").alias("_name"), F.lit(0).cast("long").alias("_dealt"), "label")
    return (lines.withColumns({"_key": name, "_part": dealt})
            .join(named, (F.col("_key") == F.col("_name")) & (F.col("_part") == F.col("_dealt")), "left")
            .drop("_key", "_part", "_name", "_dealt"))


def attach_labels(receipts: DataFrame, labels: DataFrame, keys: list[str]) -> DataFrame:
    """Replace the category of every item of ``receipts`` (one row per ``keys``,
    column ``items``) by its name's label; Otros for a null name.

    Items keep their order and null elements stay null.  Lines are exploded,
    joined to the labels by name and gathered back per receipt; when the
    labels are small Spark broadcasts them and the gather needs no shuffle.
    """
    lines = receipts.select(*keys, F.posexplode_outer("items").alias("pos", "item"))
    joined = join_labels(lines, F.col("item.name"), labels, keys)
    label = F.when(F.col("item.name").isNull(), F.lit(FALLBACK_CATEGORY)) \
        .otherwise(F.coalesce(F.col("label"), F.lit(FALLBACK_CATEGORY)))
    fixed = joined.select(
        *keys, "pos",
        F.when(F.col("item").isNotNull(), F.col("item").withField("category", label)).alias("item"),
    )
    gathered = fixed.groupBy(*keys).agg(F.array_sort(F.collect_list(
        F.when(F.col("pos").isNotNull(), F.struct("pos", "item")))).alias("lines"))
    return gathered.select(*keys, F.transform("lines", lambda x: x["item"]).alias("items"))


def receipt_objects_items(messages: DataFrame) -> DataFrame:
    """One row per message holding one JSON object, with its items ([] when
    absent or null)."""
    parsed = parse_messages(messages)
    slim = parsed.select(*POSITION, F.col("receipt").isNotNull().alias("_object"),
                         F.coalesce(F.col("receipt.items"), F.array().cast(T.ArrayType(ITEM))).alias("items"))
    return distinct_positions(slim).where(F.col("_object")).drop("_object")


def attach_categories(messages: DataFrame, keywords: DataFrame) -> DataFrame:
    """Receipts with every item's category replaced by its keyword label."""
    receipts = receipt_objects_items(messages)
    # Names come from the same de-duplicated receipts, so Spark reuses that
    # exchange instead of parsing the messages again.
    names = (receipts.select(F.explode("items.name").alias("name"))
             .where(F.col("name").isNotNull()).distinct())
    return attach_labels(receipts, keyword_labels(names, keywords), POSITION)


def validate_labels(replies: DataFrame) -> DataFrame:
    """Classifier replies with ``label``: the reply when it is one of the 14
    categories once stripped of white space, else Otros."""
    return replies.withColumn("label", validate_category(F.col("reply")))


def category_reply_audit(replies: DataFrame) -> DataFrame:
    """Per classifier model: replies, valid replies, null replies, valid share."""
    valid = valid_category(strip_space(F.col("reply")))
    return replies.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count_if(valid).cast("long").alias("n_valid"),
        F.count_if(F.col("reply").isNull()).cast("long").alias("n_null"),
    ).withColumn("valid_share", F.col("n_valid") / F.col("n_replies"))


def learn_categories(replies: DataFrame, names: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Learn categories from labelled classifier replies and label ``names``.

    Training rows are replies with a product name, labelled by
    ``validate_labels``.  A name seen in training takes its most frequent
    label (ties to the smaller label).  Other names are scored by
    multinomial naive Bayes over their lower-cased NFC words with additive
    smoothing; a name without known words takes the most frequent label.
    Every step is a join or an aggregation over words or labels.
    """
    # Training rows and their words feed several statistics: computed once.
    train = materialize(validate_labels(replies.where(F.col("product_name").isNotNull()))
                        .select(F.col("product_name").alias("name"), "label"))

    per_name = train.groupBy("name", "label").agg(F.count(F.lit(1)).alias("n"))
    memorised = per_name.groupBy("name").agg(F.min(F.struct((-F.col("n")).alias("neg"), "label")).alias("m")) \
        .select("name", F.col("m.label").alias("label"))

    def words_of(df: DataFrame) -> DataFrame:
        return df.select("*", F.explode(F.split(nfc_lower(F.col("name")), _NOT_WORD)).alias("word")) \
            .where(F.col("word") != "")

    train_words = materialize(words_of(train))
    word_label = train_words.groupBy("word", "label").agg(F.count(F.lit(1)).alias("c"))
    vocab = train_words.select(F.count_distinct("word")).scalar()
    all_docs = train.select(F.count(F.lit(1))).scalar()
    label_stats = (
        train.groupBy("label").agg(F.count(F.lit(1)).alias("docs"))
        .join(train_words.groupBy("label").agg(F.count(F.lit(1)).alias("words")), "label", "left")
        .select("label",
                F.log(F.col("docs") / all_docs).alias("prior"),
                F.log(F.coalesce(F.col("words"), F.lit(0)) + F.lit(smoothing) * vocab).alias("norm"))
    )

    unseen = names.select("name").distinct().join(memorised.select("name"), "name", "left_anti")
    name_words = words_of(unseen).groupBy("name", "word").agg(F.count(F.lit(1)).alias("k"))
    n_words = name_words.groupBy("name").agg(F.sum("k").alias("n_words"))
    evidence = (name_words.join(word_label, "word")
                .groupBy("name", "label")
                .agg(F.sum(F.col("k") * (F.log(F.col("c") + F.lit(smoothing)) - F.log(F.lit(smoothing))))
                     .alias("gain")))
    scored = (evidence.join(n_words, "name")
              # label_stats has one row per validated label: at most 14.
              .join(F.broadcast(label_stats), "label")
              .select("name", "label",
                      (F.col("prior") + F.col("gain")
                       + F.col("n_words") * (F.log(F.lit(smoothing)) - F.col("norm"))).alias("score")))
    guessed = scored.groupBy("name").agg(F.max(F.struct("score", "label")).alias("b")) \
        .select("name", F.col("b.label").alias("label"))

    # The most frequent training label, for names without a known word.
    top = (train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
           .select(F.min(F.struct((-F.col("n")).alias("neg"), "label"))["label"]).scalar())
    predicted = unseen.join(guessed, "name", "left") \
        .select("name", F.coalesce(F.col("label"), top, F.lit(FALLBACK_CATEGORY)).alias("label"))
    known = names.select("name").distinct().join(memorised, "name")
    return known.unionByName(predicted)


Classifier = Callable[[pd.Series], pd.Series]


def categorize_with_model(names: DataFrame, make_classifier: Callable[[], Classifier],
                          batch_size: int = 64) -> DataFrame:
    """Label distinct names with a caller-supplied classifier.

    ``make_classifier`` is called once per partition on the executors and
    returns a function from a pandas Series of names to a Series of raw
    replies.  A batch that fails gives null replies.  Replies are validated
    in the JVM: anything but one of the 14 categories becomes Otros.
    """
    def classify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = make_classifier()
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                chunk = batch.iloc[start:start + batch_size]
                try:
                    replies = pd.Series(model(chunk["name"].reset_index(drop=True)), dtype="object")
                    if len(replies) != len(chunk):
                        raise ValueError("classifier returned a different number of replies")
                except Exception:
                    replies = pd.Series([None] * len(chunk), dtype="object")
                yield pd.DataFrame({"name": chunk["name"].to_numpy(), "reply": replies.to_numpy()})

    raw = names.select("name").mapInPandas(classify, "name string, reply string")
    return raw.withColumn("label", validate_category(F.col("reply")))


def lexicon_agreement(replies: DataFrame, keywords: DataFrame) -> DataFrame:
    """How often the keyword lexicon gives a product the category that the classifier gave it.

    One row per pair of labels: replies, distinct product names as written, and the share of
    the classifier label's replies.  Replies without a name or a valid category don't count.  Replies are counted
    by name first, so each name is labelled and joined once per classifier label.
    """
    label = strip_space(F.col("reply"))
    counts = (replies.where(F.col("product_name").isNotNull() & valid_category(label))
              .groupBy(F.col("product_name").alias("name"), label.alias("classifier_label")).agg(F.count(F.lit(1)).alias("n")))
    labels = keyword_labels(counts.select("name").distinct(), keywords)
    cells = counts.join(labels, "name").groupBy("classifier_label", F.col("label").alias("keyword_label")).agg(
        F.sum("n").alias("n_replies"), F.count(F.lit(1)).alias("n_names"))
    # 14 labels on either side at most.
    of_label = F.sum("n_replies").over(Window.partitionBy("classifier_label"))
    return cells.withColumn("share", F.col("n_replies") / of_label)
