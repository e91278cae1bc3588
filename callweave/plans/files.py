"""Jobs over file trees: scans, listings, result files and text compaction.

The ``file_tree`` table holds one row per file (``path``, ``content``), so
these jobs read it exactly as they would read a real folder through
:func:`callweave.sources.files.read_file_tree`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.functions.text import digit_runs, last_element, nth_element
from callweave.session import run_folder
from callweave.sinks.files import write_text_files
from callweave.sinks.tables import append_rows
from callweave.sources import files as fsrc
from callweave.sources.tables import read_table

log = logging.getLogger(__name__)


def _tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_tree")


def _text_files(files: DataFrame) -> DataFrame:
    """Files under a ``/texts/`` folder whose name ends in ``.txt`` (case-sensitive)."""
    return files.where(F.col("path").contains("/texts/") & F.col("path").endswith(".txt"))


def scan_text_tree(spark: SparkSession, data_dir: str, root: str | None = None, suffix: str = ".txt",
                   path_contains: str = "part") -> DataFrame:
    return fsrc.scan_text_tree(_tree(spark, data_dir), root, suffix, path_contains)


def list_files(spark: SparkSession, data_dir: str, root: str | None = None, recursive: bool = True) -> DataFrame:
    return fsrc.list_files(_tree(spark, data_dir), root, recursive)


def scan_user_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    files = _tree(spark, data_dir).where(F.col("path").contains("/graphs/") & F.col("path").endswith(".csv"))
    return fsrc.user_csv(files)


def scan_edge_list(spark: SparkSession, data_dir: str, canonical: bool = False) -> DataFrame:
    files = _tree(spark, data_dir).where(F.col("path").contains("/graphs/") & F.col("path").endswith(".txt"))
    edges, rejected = fsrc.edge_list(files, canonical)
    log.info("%d edge lines without two ids were dropped", rejected.count())
    return edges


def result_lines_excluding(spark: SparkSession, data_dir: str, needles: tuple[str, ...] = (",0", ",1")) -> DataFrame:
    """Result lines containing none of ``needles`` (the literal low-count filter)."""
    files = _tree(spark, data_dir).where(F.col("path").contains("/results/") & fsrc.is_data_file())
    lines = fsrc.tree_lines(files)
    keep = F.lit(True)
    for n in needles:
        keep = keep & ~F.col("value").contains(n)
    return lines.where(keep).select("path", "value")


def parse_result_lines(lines: DataFrame) -> DataFrame:
    """``(num, count)`` text: the first and last digit runs of each line.

    A lone number fills both fields; lines without digits are dropped.
    """
    runs = digit_runs("value")
    return lines.select(nth_element(runs, 1).alias("num"), last_element(runs).alias("count")) \
        .where(F.col("num").isNotNull())


def load_result_files(spark: SparkSession, data_dir: str, table: str | None = None,
                      jdbc_url: str | None = None, batch_size: int = 10_000) -> DataFrame:
    """Parse every result file under the tree and append the pairs to a table.

    With ``jdbc_url`` the rows go to database table ``table`` in batches;
    otherwise ``table`` is a Parquet table folder (a fresh one by default).
    Returns the table's content after the append.
    """
    files = _tree(spark, data_dir).where(fsrc.is_data_file() & F.col("path").contains("part"))
    pairs = parse_result_lines(fsrc.tree_lines(files))
    table = table or f"{run_folder(spark, 'result_table')}/results"
    return append_rows(spark, pairs, table, jdbc_url=jdbc_url, batch_size=batch_size)


def compact_text_files(spark: SparkSession, data_dir: str, n_files: int = 1, out: str | None = None) -> DataFrame:
    """Every line of the tree's ``.txt`` files, appended into ``n_files`` files."""
    lines = fsrc.tree_lines(_text_files(_tree(spark, data_dir))).select("value")
    out = out or run_folder(spark, "compact_text")
    write_text_files(lines, out, n_files, mode="append")
    return spark.read.text(out, lineSep="\n")


# -- reference SQL -------------------------------------------------------------------

_LINES = """
WITH files AS (SELECT path, content FROM file_tree),
lines AS (
  SELECT path, unnest(string_split(regexp_replace(content, '\\n$', ''), chr(10))) AS value
  FROM files WHERE content <> ''
)
"""

SCAN_TEXT_TREE_SQL = _LINES + """
SELECT path, value FROM lines
WHERE NOT (regexp_extract(path, '[^/]*$') LIKE '\\_%' ESCAPE '\\' OR regexp_extract(path, '[^/]*$') LIKE '.%')
  AND (path LIKE '%.txt' OR contains(path, 'part'))
"""

LIST_FILES_SQL = """
SELECT path, CAST(octet_length(encode(content)) AS BIGINT) AS length FROM file_tree
WHERE NOT (regexp_extract(path, '[^/]*$') LIKE '\\_%' ESCAPE '\\' OR regexp_extract(path, '[^/]*$') LIKE '.%')
"""

SCAN_USER_CSV_SQL = _LINES + """,
f AS (SELECT string_split(value, ',') AS f FROM lines WHERE contains(path, '/graphs/') AND path LIKE '%.csv')
SELECT CAST(f[1] AS BIGINT) AS id, f[2] AS username, f[3] AS full_name FROM f
WHERE regexp_full_match(f[1], '[0-9]+')
"""

SCAN_EDGE_LIST_SQL = _LINES + """,
f AS (
  SELECT regexp_split_to_array(regexp_replace(value, '^[ \\t]+|[ \\t]+$', '', 'g'), '[ \\t]+') AS f FROM lines
  WHERE contains(path, '/graphs/') AND path LIKE '%.txt' AND value <> '' AND NOT starts_with(value, '#')
)
SELECT TRY_CAST(f[1] AS BIGINT) AS src, TRY_CAST(f[2] AS BIGINT) AS dst, CAST(1 AS BIGINT) AS attr FROM f
WHERE regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""

RESULT_LINES_EXCLUDING_SQL = _LINES + """
SELECT path, value FROM lines
WHERE contains(path, '/results/')
  AND NOT (regexp_extract(path, '[^/]*$') LIKE '\\_%' ESCAPE '\\' OR regexp_extract(path, '[^/]*$') LIKE '.%')
  AND NOT contains(value, ',0') AND NOT contains(value, ',1')
"""

LOAD_RESULT_FILES_SQL = _LINES + """,
runs AS (
  SELECT regexp_extract_all(value, '[0-9]+') AS r FROM lines
  WHERE contains(path, 'part')
    AND NOT (regexp_extract(path, '[^/]*$') LIKE '\\_%' ESCAPE '\\' OR regexp_extract(path, '[^/]*$') LIKE '.%')
)
SELECT r[1] AS num, r[-1] AS count FROM runs WHERE len(r) > 0
"""

COMPACT_TEXT_FILES_SQL = _LINES + """
SELECT value FROM lines WHERE contains(path, '/texts/') AND path LIKE '%.txt'
"""
