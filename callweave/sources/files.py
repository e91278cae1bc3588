"""File trees as DataFrames of ``(path, content)``, and the lines in them.

A file tree is a DataFrame with one row per file: ``path`` (absolute) and
``content`` (the whole text). It comes either from a real folder
(:func:`read_file_tree`, one Spark ``binaryFile`` scan) or from a table that
already holds files that way. Everything below works on either, so the same
job runs against HDFS, object stores or an exported table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.functions.text import split_lines, utf8_text

# Field separators of edge-list lines: runs of spaces or tabs.
EDGE_FIELD_SEPARATOR = "[ \\t]+"
# An optionally signed run of ASCII digits, what a BIGINT field may hold.
INTEGER_TEXT = "^[+-]?[0-9]+\\z"


def read_file_tree(spark: SparkSession, root: str, recursive: bool = True, glob: str | None = None) -> DataFrame:
    """``(path, content)`` for the files under ``root``, content decoded as UTF-8.

    Spark's file listing already skips names starting with ``_`` or ``.``;
    the ``binaryFile`` source also skips empty files, which hold no lines.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select(F.regexp_replace("path", "^file:", "").alias("path"),
                                    utf8_text("content").alias("content"))


def list_file_sizes(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """``(path, length)`` under a real folder, without reading file contents.

    Like every Spark file source, this skips empty files.
    """
    return spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()) \
        .load(root).select(F.regexp_replace("path", "^file:", "").alias("path"), "length")


def file_name(path: Column | str = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, "[^/]*\\z", 0)


def is_data_file(path: Column | str = "path") -> Column:
    """False for names starting with ``_`` (markers) or ``.`` (side files)."""
    name = file_name(path)
    return ~(name.startswith("_") | name.startswith("."))


def under(root: str | None, path: Column | str = "path") -> Column:
    """True for paths inside folder ``root``; everything when ``root`` is None."""
    p = F.col(path) if isinstance(path, str) else path
    if not root or root == "/":
        return F.lit(True)
    return p.startswith(root.rstrip("/") + "/")


def tree_lines(files: DataFrame) -> DataFrame:
    """``(path, line_no, value)``: one row per line, no empty piece after a final newline."""
    return files.select("path", F.posexplode(split_lines("content")).alias("line_no", "value"))


def list_files(files: DataFrame, root: str | None = None, recursive: bool = True) -> DataFrame:
    """``(path, length)`` of data files under ``root``; length is UTF-8 bytes."""
    selected = files.where(is_data_file() & under(root))
    if not recursive:
        prefix = (root or "/").rstrip("/") + "/"
        selected = selected.where(~F.substring(F.col("path"), len(prefix) + 1, 1 << 30).contains("/"))
    return selected.select("path", F.octet_length("content").cast("bigint").alias("length"))


def scan_text_tree(files: DataFrame, root: str | None = None, suffix: str = ".txt",
                   path_contains: str = "part") -> DataFrame:
    """``(path, value)`` lines of data files ending in ``suffix`` or whose path contains ``path_contains``."""
    wanted = F.col("path").endswith(suffix) | F.col("path").contains(path_contains)
    return tree_lines(files.where(under(root) & is_data_file() & wanted)).select("path", "value")


def edge_list(files: DataFrame, canonical: bool = False) -> tuple[DataFrame, DataFrame]:
    """Edge lines to ``(src, dst, attr=1)`` edges, plus the rejected lines.

    Blank and ``#`` lines are skipped; fields split on runs of spaces or
    tabs; the first two must be integers, extra fields are ignored. Lines
    without two integer fields are returned as rejects rather than failing
    the job.
    """
    lines = tree_lines(files).where((F.col("value") != "") & ~F.col("value").startswith("#"))
    fields = F.split(F.regexp_replace("value", "^[ \\t]+|[ \\t]+\\z", ""), EDGE_FIELD_SEPARATOR)
    parsed = lines.select("path", "value", fields.alias("f"))
    a, b = F.try_element_at("f", F.lit(1)), F.try_element_at("f", F.lit(2))
    ok = a.rlike(INTEGER_TEXT) & b.rlike(INTEGER_TEXT)
    typed = parsed.select("path", "value", F.when(ok, a.try_cast("bigint")).alias("src"),
                          F.when(ok, b.try_cast("bigint")).alias("dst"))
    good = typed.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    rejects = typed.where(F.col("src").isNull() | F.col("dst").isNull()).select("path", "value")
    if canonical:
        good = good.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    return good.select("src", "dst", F.lit(1).cast("bigint").alias("attr")), rejects


def user_csv(files: DataFrame) -> DataFrame:
    """``(id, username, full_name)`` from comma-separated lines with no quoting.

    Later fields are ignored, so a name with a comma is cut there; lines
    whose first field is not ASCII digits (headers) are dropped.
    """
    f = F.split("value", ",", -1)
    rows = tree_lines(files).select(
        F.try_element_at(f, F.lit(1)).alias("id_text"),
        F.try_element_at(f, F.lit(2)).alias("username"),
        F.try_element_at(f, F.lit(3)).alias("full_name"))
    return rows.where(F.col("id_text").rlike("^[0-9]+\\z")).select(
        F.col("id_text").try_cast("bigint").alias("id"), "username", "full_name").where(F.col("id").isNotNull())
