"""Tables that are replaced as a whole while others read them.

Such a table is a folder of versions, each a Parquet dataset, and a subfolder of
empty files that number the finished ones; the last one is the current version.  A
rewrite first stores its version in full and then creates that file, in one step.
Readers therefore see the old table or the new one, and a rewrite that
fails leaves the old one current.  A reader that has begun keeps its version.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

_FINISHED = "_versions"


def _file(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path for it."""
    context = spark.sparkContext
    file = context._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(context._jsc.hadoopConfiguration()), file


def _last_name(spark: SparkSession, path: str) -> str | None:
    """``NUMBER.VERSION`` of the table's last finished version."""
    files, finished = _file(spark, f"{path}/{_FINISHED}")
    if not files.exists(finished):
        return None
    return max((status.getPath().getName() for status in files.listStatus(finished)), default=None)


def current_version(spark: SparkSession, path: str) -> str:
    """The folder that holds the current rows of the table at ``path``: that of
    its current version, or ``path`` itself for a plain Parquet folder."""
    name = _last_name(spark, path)
    return f"{path}/{name.split('.')[1]}" if name else path


def replace_table(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> str:
    """Replace the table at ``path`` with ``df`` in one step; returns the new version's name.

    ``df`` may read the table itself.  Earlier versions stay for their readers; see ``VersionedWriter``.
    """
    spark, version = df.sparkSession, f"version-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(f"{path}/{version}")
    last = _last_name(spark, path)
    name = f"{int(last.split('.')[0]) + 1 if last else 0:012}.{version}"
    files, finished = _file(spark, f"{path}/{_FINISHED}/{name}")
    files.createNewFile(finished)
    return name


class VersionedWriter:
    """Replaces one table again and again, keeping the last few versions for their readers.

    Only versions that this writer has made are ever removed.
    """

    def __init__(self, path: str, keep: int = 5):
        self.path, self.keep, self._made = path, keep, []

    def replace(self, df: DataFrame) -> None:
        self._made.append(replace_table(df, self.path))
        while len(self._made) > self.keep:
            name = self._made.pop(0)
            for old in (f"{_FINISHED}/{name}", name.split(".")[1]):
                files, path = _file(df.sparkSession, f"{self.path}/{old}")
                files.delete(path, True)
