"""Streaming sources: message topics and growing file trees.

A topic stream has Kafka's record shape: ``topic``, ``partition``,
``offset``, ``key`` and ``value`` (bytes) and a time column. With Kafka
options it is a real ``kafka`` source; otherwise it replays a topic export
(Parquet files of the same shape) as a file stream, which is how topic dumps
are reprocessed and how the jobs are tested without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.sources.tables import stream_table


def topic_stream(spark: SparkSession, topics: list[str], data_dir: str | None = None,
                 kafka_options: dict[str, str] | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of ``topics`` as a stream of ``(topic, partition, offset, key, value, event_ts)``."""
    if kafka_options:
        reader = spark.readStream.format("kafka").option("subscribe", ",".join(topics)) \
            .option("startingOffsets", "earliest")
        for k, v in kafka_options.items():
            reader = reader.option(k, v)
        return reader.load().select("topic", "partition", "offset", "key", "value",
                                    F.col("timestamp").cast("timestamp_ntz").alias("event_ts"))
    if data_dir is None:
        raise ValueError("give kafka_options or the folder of a topic export")
    s = stream_table(spark, data_dir, "topic_records", max_files_per_trigger)
    return s.where(F.col("topic").isin(*topics))


def text_file_stream(spark: SparkSession, root: str, glob: str | None = "*.txt", whole_file: bool = False,
                     max_files_per_trigger: int | None = 1, clean_source: str | None = None,
                     archive_dir: str | None = None) -> DataFrame:
    """Lines (or whole files) of new files under ``root`` as ``(path, value)``.

    Lines split on ``\\n`` only, with no empty piece after a final newline;
    empty files give no rows. ``max_files_per_trigger`` throttles the
    stream. ``clean_source`` (``delete`` or ``archive``) removes or moves
    files once a batch that read them is committed; it is off by default.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if not whole_file:
        reader = reader.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if clean_source:
        reader = reader.option("cleanSource", clean_source)
        if archive_dir:
            reader = reader.option("sourceArchiveDir", archive_dir)
    # ``text`` sets ``wholetext`` from its own argument, overriding any option.
    # Spark gives the path as a URI, in which a plus sign is itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = reader.text(root, wholetext=whole_file).select(path.alias("path"), "value")
    if whole_file:
        lines = lines.where(F.col("value") != "")
    return lines
