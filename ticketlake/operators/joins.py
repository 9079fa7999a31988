"""Staging helpers."""

from pyspark.sql import DataFrame

from ticketlake.session import shared_folder


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the cluster's checkpoint folder when it feeds
    several computations, so it is computed once and its lineage is cut.

    Spark removes the files once ``df`` is gone if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
