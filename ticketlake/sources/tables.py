"""Parquet tables.

A table folder holds one Parquet dataset per table, named ``NAME.parquet``
(a file or a directory of part files).  Readers always give a schema when
one is known, so an empty table reads as empty rather than failing schema
inference.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ticketlake.sources.versions import current_version, replace_table


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


#: Session setting: spread the rows of a table over so many partitions on reading.
READ_PARTITIONS = "spark.ticketlake.read.partitions"


def spread(df: DataFrame) -> DataFrame:
    """``df`` over as many partitions as the session's ``READ_PARTITIONS`` says.

    Parsing receipts is CPU-bound, so a table stored as one unsplittable file
    gains from it; it costs a shuffle of the raw rows.  Unset, which is right for
    tables of many splits, a scan keeps its own partitions.
    """
    partitions = df.sparkSession.conf.get(READ_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` in batch, with the partitions of its files."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as a file stream.

    The table is named by a one-name glob, ``folder/{NAME.parquet}``, which a
    file source accepts whether the table is one file or a directory of part
    files, without listing the files on the driver first.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a fixed schema; an absent table gives no rows.

    Of a table that is kept in versions, the current one is read.
    Reading the directory (not a glob of its files) means only committed
    files are read: a job's uncommitted output stays under ``_temporary`` and
    a streaming sink's is filtered by its metadata log.
    """
    try:
        return spark.read.schema(schema).parquet(current_version(spark, path))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def overwrite(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def append(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path``."""
    df.write.mode("append").parquet(path)


def read_silver(spark: SparkSession, path: str, json_columns: bool = False) -> DataFrame:
    """Every receipt of a silver table; an absent table gives no rows.

    With ``json_columns`` the table is in the text layout and items and taxes
    are parsed back from JSON text to arrays.
    """
    from ticketlake.operators.silver import decode_nested
    from ticketlake.schemas import SILVER, SILVER_TEXT
    if json_columns:
        return decode_nested(read_or_empty(spark, path, SILVER_TEXT))
    return read_or_empty(spark, path, SILVER)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """The spend summary rows as stored, not re-aggregated."""
    from ticketlake.schemas import GOLD
    return read_or_empty(spark, path, GOLD)


def write_gold(summary: DataFrame, path: str) -> None:
    """Replace the whole spend summary table; readers see the old one until the new one is complete."""
    replace_table(summary, path)
