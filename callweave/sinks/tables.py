"""Table sinks: database tables over JDBC, or Parquet table folders.

Appends are batched by Spark's JDBC writer (``batchsize`` rows per
statement batch, one connection per task), and a failed write fails the job.
A rerun appends again, as a plain ``INSERT`` would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_rows(spark: SparkSession, df: DataFrame, table: str, jdbc_url: str | None = None,
                batch_size: int = 10_000, properties: dict[str, str] | None = None) -> DataFrame:
    """Append ``df`` to ``table`` and return the table's content afterwards.

    With ``jdbc_url`` the table is a database table; the string columns are
    created as ``VARCHAR`` when the table does not exist yet. Without it,
    ``table`` is the folder of a Parquet table.
    """
    if jdbc_url:
        props = {"batchsize": str(batch_size), **(properties or {})}
        types = ", ".join(f"{c} VARCHAR(64)" for c, t in df.dtypes if t == "string")
        writer = df.write.mode("append").option("batchsize", str(batch_size))
        if types:
            writer = writer.option("createTableColumnTypes", types)
        writer.jdbc(jdbc_url, table, properties=props)
        return spark.read.jdbc(jdbc_url, table, properties=props)
    df.write.mode("append").parquet(table)
    return spark.read.parquet(table)
