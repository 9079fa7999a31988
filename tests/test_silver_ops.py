import pytest
from pyspark.sql import functions as F

from ticketlake.operators import receipts, reports, silver
from ticketlake.operators.extraction import classify_replies, split_rejects
from ticketlake.plans import reports as plans
from ticketlake.schemas import RECEIPT
from ticketlake.sources.tables import read_gold, read_silver, read_table, write_gold
from ticketlake.sources.topic import publish_receipts, read_messages
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def odd_silver(spark, odd):
    return receipts.to_silver(read_messages(spark, odd)).cache()


def test_silver_reports_equal_message_reports(spark, odd, odd_silver):
    messages = read_messages(spark, odd)
    pairs = [
        (silver.spend_summary, reports.spend_by_supermarket_category, 2),
        (silver.tickets_per_month, reports.tickets_per_month, 1),
        (silver.distinct_months, reports.distinct_months, 1),
        (silver.spend_by_supermarket, reports.spend_by_supermarket, 1),
        (silver.category_distribution, reports.category_distribution, 1),
    ]
    for from_silver, from_messages, keys in pairs:
        assert_same_rows([tuple(r) for r in from_silver(odd_silver).collect()],
                         [tuple(r) for r in from_messages(messages).collect()], keys)


def test_dashboard_jobs_report_from_stored_silver(spark, odd, odd_silver, scratch):
    odd_silver.write.parquet(f"{scratch}/silver")
    jobs = [(plans.spend_by_supermarket_category, 2), (plans.tickets_per_month, 1), (plans.distinct_months, 1),
            (plans.spend_by_supermarket, 1), (plans.category_distribution, 1)]
    for job, keys in jobs:
        # The folder of tables does not exist, so a job that read the topic would fail.
        stored = job(spark, f"{scratch}/absent", silver_path=f"{scratch}/silver")
        assert_same_rows([tuple(r) for r in stored.collect()], [tuple(r) for r in job(spark, odd).collect()], keys)


def test_text_layout_round_trip(odd_silver):
    clean = odd_silver.where(~F.col("is_corrupt"))
    back = silver.decode_nested(silver.encode_nested(clean))
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0


def test_silver_table_readers(spark, odd_silver, scratch):
    assert read_silver(spark, f"{scratch}/absent").count() == 0
    assert read_gold(spark, f"{scratch}/absent").columns == ["supermarket", "category", "total_spent", "num_items"]
    odd_silver.write.parquet(f"{scratch}/silver")
    assert read_silver(spark, f"{scratch}/silver").count() == odd_silver.count()
    silver.encode_nested(odd_silver.drop("ticket_id", "is_corrupt")).write.parquet(f"{scratch}/text")
    assert read_silver(spark, f"{scratch}/text", json_columns=True).where(F.col("items").isNotNull()).count() == \
        odd_silver.where(F.col("items").isNotNull()).count()
    gold = silver.spend_summary(odd_silver)
    write_gold(gold, f"{scratch}/gold")
    write_gold(gold, f"{scratch}/gold")
    assert read_gold(spark, f"{scratch}/gold").count() == gold.count()


def test_item_helpers(spark):
    df = spark.createDataFrame([
        ("a", "2024-3-5", [{"name": "x", "category": "Fruta"}, {"name": None, "category": None}]),
        ("b", "18/03/2024", None),
        ("c", "2024-02-30", []),
    ], "ticket_id string, date string, items array<struct<name:string,category:string>>")
    assert [r.ticket_id for r in silver.default_items(df).where(F.size("items") == 0).collect()] == ["b", "c"]
    assert silver.explode_items(df).count() == 2
    assert [r.category for r in silver.item_categories(df).collect()] == ["Fruta"]
    months = silver.add_month(silver.parse_dates(df))
    assert [r.month for r in silver.filter_months(months).collect()] == ["2024-03"]
    assert silver.filter_months(months, []).count() == 0
    assert silver.filter_months(months, ["2024-04"]).count() == 0
    both = silver.union_receipts(df, df.select("ticket_id"))
    assert both.count() == 6 and both.where(F.col("items").isNull()).count() == 4


def test_publish_receipts_round_trip(spark, odd_silver, scratch):
    publish_receipts(odd_silver, "json", f"{scratch}/topic")
    back = spark.read.schema("key string, value string").json(f"{scratch}/topic")
    parsed = back.select("key", F.from_json("value", RECEIPT).alias("r"))
    assert parsed.count() == odd_silver.count()
    got = parsed.select("key", "r.supermarket", "r.date").exceptAll(
        odd_silver.select(F.col("ticket_id").alias("key"), "supermarket", "date"))
    assert got.count() == 0


def test_spend_summary_reads_no_other_columns(spark):
    # Two shops made up for the test, with the columns of the summary alone.
    lines = "array<struct<name:string,category:string,total_price:string>>"
    df = spark.createDataFrame(
        [("Norte", [("pan", "Panadería", "1.20"), ("sal", "Otros", None)]), ("Norte", [("bollo", "Panadería", "0.80")]), ("Sur", [])],
        f"supermarket string, items {lines}")
    got = {tuple(r) for r in silver.spend_summary(df).collect()}
    assert ("Norte", "Panadería", 2.0, 2) in got and not any(r[0] == "Sur" for r in got)


def test_receipts_with_and_without_lines(spark):
    from tests.helpers import messages_df
    # Three receipts of one shop, made up for the test: no lines, a null list and no list at all.
    df = messages_df(spark, ['{"supermarket":"Sur","items":[],"total":"4.5"}', '{"supermarket":"Sur","items":null,"total":1}',
                             '{"supermarket":"Sur"}'])
    assert receipts.to_silver(df).where("is_corrupt").count() == 0
    assert reports.spend_by_supermarket_category(df).collect() == []
    assert [tuple(r) for r in reports.spend_by_supermarket(df).collect()] == [("Sur", 5.5)]
