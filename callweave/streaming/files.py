"""Streaming jobs over growing file trees: publishing lines and consuming files.

A tree comes as a real folder or as a ``file_tree`` table, a row per file. Both are
read as a file stream throttled by ``max_files_per_trigger``, and a checkpoint
holds which files were processed, so a restart continues with the rest.
Publishing goes to Kafka when servers are given; otherwise to a file-backed
topic (a Parquet folder of ``key``/``value``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.session import run_folder
from callweave.sources.files import is_data_file, tree_lines
from callweave.sources.tables import stream_table
from callweave.streaming.batches import run_available
from callweave.streaming.sources import text_file_stream


def tree_stream(spark: SparkSession, data_dir: str, whole_file: bool = False,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines (or whole files) of the ``file_tree`` table as a stream of ``(path, value)``; empty files give none."""
    files = stream_table(spark, data_dir, "file_tree", max_files_per_trigger).where("content <> ''")
    return files.select("path", F.col("content").alias("value")) if whole_file else tree_lines(files).select("path", "value")


def publish_lines(lines: DataFrame, out: str, topic: str = "call_lines",
                  kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Send each ``value`` of a stream as a message without a key.

    Returns the published messages when the topic is file-backed, or an empty
    frame of the same shape for Kafka.
    """
    spark = lines.sparkSession
    messages = lines.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    checkpoint = os.path.join(out, "_checkpoint")
    if kafka_options:
        w = messages.writeStream.format("kafka").option("topic", topic).option("checkpointLocation", checkpoint)
        for k, v in kafka_options.items():
            w = w.option(k, v)
        run_available(w.trigger(availableNow=True).start())
        return spark.createDataFrame([], "value string")
    topic_path = os.path.join(out, "topic", topic)
    q = messages.writeStream.format("parquet").option("path", topic_path) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_available(q)
    return spark.read.schema("key BINARY, value BINARY").parquet(topic_path).select(F.col("value").cast("string").alias("value"))


def collect_lines(lines: DataFrame, out: str) -> DataFrame:
    """Store each line of a stream once, as ``(path, value)``."""
    sink = os.path.join(out, "lines")
    q = lines.writeStream.format("parquet").option("path", sink) \
        .option("checkpointLocation", os.path.join(out, "_checkpoint")).trigger(availableNow=True).start()
    run_available(q)
    return lines.sparkSession.read.schema("path STRING, value STRING").parquet(sink)


def publish_folder(spark: SparkSession, root: str, out: str, whole_file: bool = False, max_files_per_trigger: int = 1,
                   topic: str = "call_lines", kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Publish every line (or whole file) of the ``.txt`` files under the folder ``root``.

    Spark's file sources pass over names that begin with ``_`` or ``.``.
    """
    return publish_lines(text_file_stream(spark, root, "*.txt", whole_file, max_files_per_trigger), out, topic, kafka_options)


def consume_folder(spark: SparkSession, root: str, out: str, cleanup: bool = False,
                   archive_dir: str | None = None, max_files_per_trigger: int = 1) -> DataFrame:
    """Emit the lines of each new file under the folder ``root`` once, as ``(path, value)``.

    With ``cleanup`` a consumed file is deleted, or moved under
    ``archive_dir`` when one is given; without it nothing is removed.
    """
    clean = ("archive" if archive_dir else "delete") if cleanup else None
    return collect_lines(text_file_stream(spark, root, None, False, max_files_per_trigger, clean, archive_dir), out)


# -- jobs over a file-tree table -------------------------------------------------------

def publish_text_files(spark: SparkSession, data_dir: str, out: str | None = None, whole_file: bool = False,
                       max_files_per_trigger: int = 1) -> DataFrame:
    """Publish every line (or whole file) of the tree's ``.txt`` files under ``/texts/``."""
    lines = tree_stream(spark, data_dir, whole_file, max_files_per_trigger)
    wanted = F.col("path").contains("/texts/") & F.col("path").endswith(".txt")
    return publish_lines(lines.where(wanted), out or run_folder(spark, "publish_text_files"))


def consume_and_delete_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Emit the lines of each data file under ``/texts/`` once.

    Rows of a table can't be removed; :func:`consume_folder` removes real files.
    """
    lines = tree_stream(spark, data_dir).where(F.col("path").contains("/texts/") & is_data_file())
    return collect_lines(lines, out or run_folder(spark, "consume_files"))


# -- reference SQL -------------------------------------------------------------------

# Every line of the /texts/ .txt files.
PUBLISH_TEXT_FILES_SQL = """
SELECT unnest(string_split(regexp_replace(content, '\\n$', ''), chr(10))) AS value
FROM file_tree WHERE content <> '' AND contains(path, '/texts/') AND path LIKE '%.txt'
"""

# Every line of every data file under /texts/, with its path.
CONSUME_AND_DELETE_FILES_SQL = """
SELECT path, unnest(string_split(regexp_replace(content, '\\n$', ''), chr(10))) AS value
FROM file_tree WHERE content <> '' AND contains(path, '/texts/')
  AND NOT (regexp_extract(path, '[^/]*$') LIKE '\\_%' ESCAPE '\\' OR regexp_extract(path, '[^/]*$') LIKE '.%')
"""
