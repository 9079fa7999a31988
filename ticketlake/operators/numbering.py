"""Row numbers in a given order, without one task that sorts a whole group."""

from pyspark.sql import Column, DataFrame, Window, functions as F

from ticketlake.operators.joins import materialize


def number_rows(rows: DataFrame, group: str, order: list[str | Column]) -> DataFrame:
    """Add ``place``, a row's number from 0 in its ``group`` by ``order``, and ``group_size``.

    Rows are sorted over all tasks at once.  Each task numbers its own rows, and the
    rows that earlier tasks hold of the group are added, so a group may be as large as the table.
    Nulls form a group.  Rows alike in ``order`` are numbered in any order.
    """
    # Sampling for the sort reads the rows once more, and task numbers must not change afterwards.
    placed = materialize(materialize(rows).repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                         .withColumn("_at", F.monotonically_increasing_id()))
    task = F.shiftright("_at", 33)
    runs = placed.groupBy(F.col(group).alias("_group"), task.alias("_task")).agg(
        F.min("_at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("_group")
    earlier = F.sum("n").over(whole.orderBy("_task")) - F.col("n")
    runs = runs.select("_group", "_task", (earlier - F.col("first")).alias("_shift"), F.sum("n").over(whole).alias("group_size"))
    return (placed.join(runs, placed[group].eqNullSafe(runs["_group"]) & (task == runs["_task"]))
            .withColumn("place", F.col("_at") + F.col("_shift")).drop("_group", "_task", "_at", "_shift"))
