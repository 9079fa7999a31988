import pytest

from ticketlake.__main__ import main
from ticketlake.sources.tables import read_gold


def test_job_and_run_once_streams(spark, odd, scratch):
    assert main(["job", "tickets_per_month", "--tables", odd, "--out", f"{scratch}/months"]) == 0
    assert spark.read.parquet(f"{scratch}/months").columns == ["month", "ticket_count"]
    assert main(["streams", "--export", odd, "--root", f"{scratch}/streams", "--once"]) == 0
    gold = read_gold(spark, f"{scratch}/streams/gold")
    assert gold.columns == ["supermarket", "category", "total_spent", "num_items"] and gold.count() > 0
    assert spark.read.parquet(f"{scratch}/streams/silver").count() > 0
    silver = ["--silver", f"{scratch}/streams/silver", "--tables", f"{scratch}/absent"]
    assert main(["job", "tickets_per_month", *silver, "--out", f"{scratch}/stored"]) == 0
    months = spark.read.parquet(f"{scratch}/months")
    assert sorted(spark.read.parquet(f"{scratch}/stored").collect()) == sorted(months.collect())
    with pytest.raises(SystemExit):
        main(["job", "receipt_lines", *silver, "--out", f"{scratch}/lines"])
