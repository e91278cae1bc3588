"""Document-collection jobs: typed scans and JSON-lines exports.

``profile_docs`` is an export of a schemaless collection: one JSON body per
document, repeated rows being copies. Bodies are parsed into Spark's
``VARIANT`` so fields of any type can be inspected without a fixed schema,
and written back out with nesting and NULL fields intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.functions.text import java_trim, json_object
from callweave.session import run_folder
from callweave.sources import files as fsrc
from callweave.sources.tables import read_table

# Documents per exported JSON-lines file.
EXPORT_BATCH = 1000


def unique_documents(docs: DataFrame) -> DataFrame:
    """One row per ``(collection, doc_id)``; repeated rows are copies."""
    return docs.dropDuplicates(["collection", "doc_id"])


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_documents(read_table(spark, data_dir, "profile_docs"))


def typed_profiles(docs: DataFrame) -> DataFrame:
    """User profiles under a fixed schema; other fields are ignored.

    ``age`` is taken from a JSON integer or from text of ASCII digits.
    """
    d = json_object("body", "phone STRING, name STRING, age BIGINT, address STRUCT<province: STRING, city: STRING>, tags ARRAY<STRING>")
    age_text = json_object("body", "age STRING")["age"]
    return docs.withColumn("d", d).select(
        "doc_id", "d.phone", "d.name",
        F.coalesce("d.age", F.when(age_text.rlike("^[0-9]+\\z"), age_text.try_cast("bigint"))).alias("age"),
        "d.address.province", "d.address.city", "d.tags")


def typed_documents(spark: SparkSession, data_dir: str, collection: str = "user_profile") -> DataFrame:
    docs = _docs(spark, data_dir).where(F.col("collection") == F.lit(collection))
    return typed_profiles(docs)


def documents_to_json(docs: DataFrame) -> DataFrame:
    """``(collection, doc_id, document)`` with each body as one compact JSON line.

    Nesting and NULL fields are kept, and repeated names as well.
    """
    line = F.coalesce(F.to_json(F.try_parse_json("body")), F.get_json_object("body", "$"))
    return docs.select("collection", "doc_id", line.alias("document"))


def _export(spark: SparkSession, docs: DataFrame, out: str, max_per_file: int | None) -> DataFrame:
    """Write ``document`` lines partitioned by collection and read them back."""
    writer = docs.select("collection", F.col("document").alias("value")).write.mode("errorifexists") \
        .partitionBy("collection")
    if max_per_file:
        writer = writer.option("maxRecordsPerFile", max_per_file)
    writer.text(out)
    back = spark.read.text(out)
    return back.select("collection", F.get_json_object("value", "$.__ID__").alias("doc_id"),
                       F.col("value").alias("document"))


def dump_collection_json(spark: SparkSession, data_dir: str, collection: str | None = None,
                         out: str | None = None) -> DataFrame:
    """Every document of a collection (default: all) as a JSON line, written to a folder."""
    docs = _docs(spark, data_dir)
    if collection:
        docs = docs.where(F.col("collection") == F.lit(collection))
    out = out or run_folder(spark, "collection_dump")
    return _export(spark, documents_to_json(docs), out, None)


def requested_ids(files: DataFrame, collection: str) -> DataFrame:
    """Distinct ids named in id-list lines for ``collection``.

    Every ``<collection>,`` marker is removed, then characters at or below
    U+0020 are stripped from both ends.
    """
    lines = fsrc.tree_lines(files)
    ids = lines.select(java_trim(F.replace("value", F.lit(collection + ","), F.lit(""))).alias("doc_id"))
    return ids.where(F.col("doc_id") != "").distinct()


def export_documents_by_ids(spark: SparkSession, data_dir: str, collection: str = "user_profile",
                            out: str | None = None) -> DataFrame:
    """Documents named in the ``/ids/`` files, each once, at most 1,000 per file."""
    tree = read_table(spark, data_dir, "file_tree").where(F.col("path").contains("/ids/"))
    out = out or run_folder(spark, "document_export")
    return export_documents(spark, tree, read_table(spark, data_dir, "profile_docs"), collection, out)


def export_documents(spark: SparkSession, id_files: DataFrame, docs: DataFrame, collection: str, out: str,
                     max_per_file: int = EXPORT_BATCH) -> DataFrame:
    """Write the documents of ``collection`` named in ``id_files`` as JSON lines.

    The id list is semi-joined to the collection, so each document is written
    once however often it is listed, and files hold at most ``max_per_file``.
    """
    ids = requested_ids(id_files, collection)
    wanted = unique_documents(docs).where(F.col("collection") == F.lit(collection)).join(ids, "doc_id", "left_semi")
    return _export(spark, documents_to_json(wanted), out, max_per_file).select("doc_id", "document")


# -- reference SQL -------------------------------------------------------------------

TYPED_DOCUMENTS_SQL = """
WITH d AS (SELECT DISTINCT ON (collection, doc_id) doc_id, body FROM profile_docs WHERE collection = 'user_profile')
SELECT doc_id, body->>'$.phone' AS phone, body->>'$.name' AS name,
  CASE WHEN json_type(body, '$.age') IN ('BIGINT', 'UBIGINT') THEN CAST(body->>'$.age' AS BIGINT)
       WHEN json_type(body, '$.age') = 'VARCHAR' AND regexp_full_match(body->>'$.age', '[0-9]+')
         THEN TRY_CAST(body->>'$.age' AS BIGINT) END AS age,
  body->>'$.address.province' AS province, body->>'$.address.city' AS city,
  CASE WHEN json_type(body, '$.tags') = 'ARRAY' THEN CAST(json_extract(body, '$.tags') AS VARCHAR[]) END AS tags
FROM d
"""
