"""What products cost: medians by supermarket, an index from month to month, offers, savings and recovered prices."""

from pyspark.sql import Column, DataFrame, Window, functions as F

from ticketlake.functions.amounts import decimal_amount
from ticketlake.functions.dates import printed_date, printed_month
from ticketlake.functions.text import name_form
from ticketlake.operators.basket_costs import cheapest_shops
from ticketlake.operators.enrichment import keyword_labels
from ticketlake.operators.joins import materialize
from ticketlake.operators.receipts import receipt_items
from ticketlake.operators.sliding_medians import medians_before
from ticketlake.schemas import POSITION

#: Sums and shares of prices closer than this are equal.
ROUNDING = 1e-9


def priced_items(messages: DataFrame, header: dict[str, tuple[str, Column]]) -> DataFrame:
    """``product, price, n`` and the columns of ``header``: how many lines have a product at a unit price.

    ``header`` maps a column's name to a receipt field and an expression of it.  Lines count when they have a name
    and a unit price above 0.  Names are brought into one form (see ``name_form``) after lines alike have been counted.
    """
    items = receipt_items(messages, [field for field, _ in header.values()],
                          {"name": lambda i: i["name"], "price": lambda i: decimal_amount(i["unit_price"])})
    counted = (items.where(F.col("item.name").isNotNull() & (F.col("item.price") > 0))
               .groupBy(F.col("item.name").alias("name"), F.col("item.price").alias("price"),
                        *[value.alias(name) for name, (_, value) in header.items()])
               .agg(F.count(F.lit(1)).alias("n")))
    return counted.select(name_form("name").alias("product"), "price", "n", *header).where("product != ''")


def exact_medians(counted: DataFrame, keys: list[str], value: str = "price") -> DataFrame:
    """The median of ``value`` by ``keys``, with ``n_prices``; ``n`` says how often a row's value occurs.

    Of an even number of values it is the mean of the middle two.  Equal values are counted before they
    are shuffled, so a group costs its distinct values, which are read in order and never held at once.
    """
    counts = counted.groupBy(*keys, value).agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys)
    upto = counts.select(*keys, value, F.sum("n").over(group.orderBy(value)).alias("upto"), F.sum("n").over(group).alias("total"))
    reaching = lambda rank: F.min(F.when(F.col("upto") >= rank, F.col(value)))
    lower, upper = reaching(F.ceil(F.col("total") / 2)), reaching(F.floor(F.col("total") / 2) + 1)
    return upto.groupBy(*keys).agg(F.max("total").alias("n_prices"), ((lower + upper) / 2).alias("median_price"))


def compare_product_prices(messages: DataFrame) -> DataFrame:
    """Per product and supermarket: the median unit price, and what it is above the product's lowest.

    ``extra_cost`` is 0 where the product is cheapest.  Receipts without a supermarket's name don't count.
    """
    lines = priced_items(messages, {"shop": ("supermarket", F.col("supermarket"))}).where("shop is not null")
    named = lines.withColumn("supermarket", name_form("shop")).where("supermarket != ''")
    medians = exact_medians(named, ["product", "supermarket"])
    lowest = F.min("median_price").over(Window.partitionBy("product"))
    return medians.withColumn("extra_cost", F.col("median_price") - lowest)


def price_index_by_month(messages: DataFrame) -> DataFrame:
    """A price index chained from month to month over the products priced in both.

    ``change`` is the geometric mean of the products' new to old median price; a month that shares no
    product with the one before has none and carries the index on.  The first month has 100.
    """
    lines = priced_items(messages, {"month": ("date", printed_month(F.col("date")))}).where("month is not null")
    medians = exact_medians(lines, ["product", "month"])
    # At most one row for each month of four-digit years, so one task may chain them.
    in_order = Window.orderBy("month")
    months = medians.select("month").distinct().select("month", F.lag("month").over(in_order).alias("last_month"))
    # A product has at most one row a month.
    of_product = Window.partitionBy("product").orderBy("month")
    ratios = medians.select("month", F.lag("month").over(of_product).alias("last_month"),
                            F.ln(F.col("median_price") / F.lag("median_price").over(of_product)).alias("ratio"))
    shared = (ratios.join(months, ["month", "last_month"]).groupBy("month")
              .agg(F.count(F.lit(1)).alias("n_products"), F.avg("ratio").alias("ratio")))
    return (months.join(shared, "month", "left")
            .select("month", F.coalesce("n_products", F.lit(0)).alias("n_products"), F.exp("ratio").alias("change"),
                    (F.exp(F.coalesce(F.sum("ratio").over(in_order), F.lit(0.0))) * 100).alias("price_index")))


def price_offers(messages: DataFrame, days: int = 90, min_drop: float = 0.2) -> DataFrame:
    """Products sold for at least ``min_drop`` less than the same supermarket charged in the ``days`` before.

    ``price`` is the date's median, ``usual_price`` that of all ``n_before`` single prices in the days before it.
    """
    lines = priced_items(messages, {"shop": ("supermarket", F.col("supermarket")), "date": ("date", printed_date(F.col("date")))})
    named = lines.where("shop is not null and date is not null").withColumn("supermarket", name_form("shop"))
    keys = ["product", "supermarket"]
    counted = named.where("supermarket != ''").groupBy(*keys, "date", "price").agg(F.sum("n").alias("n"))
    drop = 1 - F.col("today") / F.col("before")
    return medians_before(counted, keys, days).select(
        *keys, "date", F.col("today").alias("price"), F.col("before").alias("usual_price"), "n_before",
        drop.alias("drop")).where(F.col("drop") >= min_drop - ROUNDING)


def basket_savings(messages: DataFrame) -> DataFrame:
    """For each receipt, the supermarket where all its products together usually cost least, and what that saves.

    Products and prices are those of ``compare_product_prices``; a quantity that is no number above 0 is 1.  Of equal sums
    the receipt's own supermarket wins, then the smaller name.
    """
    quantity = lambda i: F.when(decimal_amount(i["quantity"]) > 0, decimal_amount(i["quantity"])).otherwise(1.0)
    items = receipt_items(messages, ["supermarket"], {
        "name": lambda i: i["name"], "price": lambda i: decimal_amount(i["unit_price"]), "quantity": quantity})
    lines = materialize(items.where(F.col("item.price") > 0).select(
        *POSITION, name_form("supermarket").alias("own"), name_form("item.name").alias("product"), "item.price", "item.quantity")
        .where("own != '' and product != ''"))
    medians = exact_medians(lines.groupBy("product", F.col("own").alias("shop"), "price").agg(F.count(F.lit(1)).alias("n")),
                            ["product", "shop"])
    baskets = lines.groupBy(*POSITION, "own", "product").agg(F.sum("quantity").alias("quantity"))
    best = cheapest_shops(baskets, medians, POSITION, lines.count(), ROUNDING)
    return best.select(*POSITION, F.col("own").alias("supermarket"), "n_products", "own_cost", F.col("best_shop").alias("best_supermarket"),
                       "best_cost", (F.col("own_cost") - F.col("best_cost")).alias("saving"))


def recover_line_prices(messages: DataFrame) -> DataFrame:
    """Every receipt line with its total price, also where that has a decimal comma or follows from other amounts.

    ``price_source`` is ``read`` (a plain number), ``comma``, ``discounted`` (original price less discount), ``computed``
    (unit price times quantity, without a discount) or ``missing``; the first that gives a price counts.
    """
    def amount(text: Column) -> Column:
        # A number holds one decimal sign at most, so texts with thousands separators stay unreadable.
        return decimal_amount(F.translate(text, ",", "."))

    amounts = {a: (lambda i, a=a: amount(i[a])) for a in ("total_price", "original_price", "discount", "unit_price", "quantity")}
    items = receipt_items(messages, ["supermarket"], {
        "name": lambda i: i["name"], "category": lambda i: i["category"],
        "read": lambda i: decimal_amount(i["total_price"]), **amounts}, with_position=True)
    item = F.col("item")
    undiscounted = F.coalesce(item["discount"], F.lit(0.0)) == 0
    prices = {"read": item["read"], "comma": item["total_price"], "discounted": item["original_price"] - item["discount"],
              "computed": F.when(undiscounted, item["unit_price"] * F.coalesce(item["quantity"], F.lit(1.0)))}
    source = F.coalesce(*[F.when(price.isNotNull(), name) for name, price in prices.items()], F.lit("missing"))
    return items.select(*POSITION, F.col("position").cast("int").alias("position"), "supermarket", item["name"].alias("name"),
                        item["category"].alias("category"), F.coalesce(*prices.values()).alias("total_price"),
                        source.alias("price_source"))


def recommend_cheaper_alternatives(messages: DataFrame, keywords: DataFrame, most: int = 3) -> DataFrame:
    """For each product up to ``most`` similar ones with a lower median price, the cheapest first.

    Products are similar when their names begin with the same word, usually the kind of thing, and the keywords put
    them in the same category.  Only the cheapest of each kind can be recommended, so products meet
    those few and not one another.
    """
    medians = exact_medians(priced_items(messages, {}), ["product"])
    named = medians.select(F.col("product").alias("name"), "median_price")
    products = materialize(named.join(keyword_labels(named.select("name"), keywords), "name").select(
        F.col("name").alias("product"), F.col("label").alias("category"), F.substring_index("name", " ", 1).alias("kind"),
        F.col("median_price").alias("price")))
    by_price = Window.partitionBy("category", "kind").orderBy("price", "product")
    cheapest = products.withColumn("rank", F.row_number().over(by_price)).where(F.col("rank") <= most).select(
        "category", "kind", "rank", F.col("product").alias("alternative"), F.col("price").alias("alternative_price"))
    return products.join(cheapest, ["category", "kind"]).where("alternative_price < price").select(
        "product", "category", "price", "rank", "alternative", "alternative_price",
        (1 - F.col("alternative_price") / F.col("price")).alias("saving"))
