"""Products that are bought together."""

from pyspark.sql import DataFrame, functions as F

from ticketlake.functions.text import name_form
from ticketlake.operators.joins import materialize
from ticketlake.operators.numbering import number_rows
from ticketlake.operators.receipts import receipt_items
from ticketlake.schemas import POSITION


def products_bought_together(messages: DataFrame, min_receipts: int = 2) -> DataFrame:
    """Pairs of products on at least ``min_receipts`` common receipts, with both products' receipts and the lift.

    ``lift`` says how many times more often the two meet than they would by chance.

    A pair cannot be more frequent than either of its products, so rare products go before any
    pair is made.  The others become numbers in the order of their names.  Pairs are made inside their receipt, each once, and
    counted before they are shuffled by both numbers, so a very common product is spread over all tasks.
    """
    names = receipt_items(messages, [], {"name": lambda i: i["name"]}).where(F.col("item.name").isNotNull())
    lines = names.select(*POSITION, name_form("item.name").alias("product")).where("product != ''").distinct()
    lines = materialize(lines)
    receipts = lines.select(*POSITION).distinct().agg(F.count(F.lit(1))).first()[0]
    frequent = lines.groupBy("product").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_receipts)
    products = materialize(number_rows(frequent.withColumn("all", F.lit(0)), "all", ["product"])
                           .select("product", "n", F.col("place").alias("id")))
    baskets = (lines.join(products.select("product", "id"), "product").groupBy(*POSITION)
               .agg(F.array_sort(F.collect_list("id")).alias("ids")))
    first = baskets.select("ids", F.posexplode("ids").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("ids", F.col("at") + 2, F.size("ids"))).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_receipts")).where(F.col("n_receipts") >= min_receipts)
    side = lambda s: products.select(F.col("id").alias(s), F.col("product").alias(f"product_{s}"), F.col("n").alias(f"n_{s}"))
    return counts.join(side("a"), "a").join(side("b"), "b").select(
        "product_a", "product_b", "n_receipts", "n_a", "n_b",
        (F.col("n_receipts") * F.lit(float(receipts)) / (F.col("n_a") * F.col("n_b").cast("double"))).alias("lift"))
