"""File sinks: Parquet tables, text lines and JSON lines.

Writers never delete anything they did not create: outputs go to new
folders (``errorifexists``) unless the caller asks to append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_tuple_text(df: DataFrame, path: str, line_col: str, partition_by: str | None = None,
                     mode: str = "errorifexists") -> None:
    """Text lines, optionally one folder per value of ``partition_by``.

    Rows are first clustered by the partition value so each folder gets few
    files; a partition value with a third of all rows is still spread over
    several tasks because the clustering is a range partitioning.
    """
    if partition_by:
        df = df.repartitionByRange(partition_by, line_col)
        df.select(partition_by, line_col).write.mode(mode).partitionBy(partition_by).text(path)
    else:
        df.select(line_col).write.mode(mode).text(path)


def write_text_files(df: DataFrame, path: str, n_files: int, mode: str = "append") -> None:
    """Lines of ``value`` into exactly ``n_files`` text files (fewer if there are fewer rows)."""
    df.select(F.col("value")).repartition(n_files).write.mode(mode).text(path)
