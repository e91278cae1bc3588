"""Call records to caller-to-callee edges, under rule A or rule B.

See :mod:`callweave.functions.phones` for the two rule sets. Edges carry the
phone numbers as BIGINT ids. Building the graph deduplicates early, before
any join, so re-delivered records and repeated calls cost one map-side
combine and nothing more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callweave.functions import phones
from callweave.operators.graph import Graph, distinct_edges


def mobile_calls_text(calls: DataFrame) -> DataFrame:
    """Records whose other party's raw text is a mobile number under pattern A."""
    return calls.where(phones.is_mobile_text("other_cell_phone"))


def mobile_calls_numeric(calls: DataFrame) -> DataFrame:
    """Records whose other party, parsed as a number, matches pattern B."""
    return calls.where(phones.is_mobile_number("other_cell_phone"))


def rule_a_edges(calls: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Zero, one or two ``(src, dst)`` edges per record by substring test.

    Kept records have an all-digit subscriber and an other party matching
    pattern A. A label containing "was called" gives other -> subscriber, one
    containing "called" gives subscriber -> other; a NULL label gives none.
    ``keep`` lists record columns to carry onto each edge.
    """
    keep = keep or []
    me, other = F.col("cell_phone").try_cast("bigint"), F.col("other_cell_phone").try_cast("bigint")
    kept = calls.where(phones.digits_only("cell_phone") & phones.is_mobile_text("other_cell_phone"))
    pair = F.array_compact(F.array(
        F.when(phones.has_incoming_word("init_type"), F.struct(other.alias("src"), me.alias("dst"))),
        F.when(phones.has_outgoing_word("init_type"), F.struct(me.alias("src"), other.alias("dst"))),
    ))
    return kept.select(*keep, F.inline(pair)).where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def rule_b_edges(calls: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Exactly one ``(src, dst)`` edge per kept record by equality test.

    Kept records have both numbers parseable (optional ``+``, digits) and the
    other party matching pattern B. Exactly "was called" is incoming;
    anything else, NULL included, is outgoing.
    """
    keep = keep or []
    me = phones.parse_phone("cell_phone")
    other = phones.parse_phone("other_cell_phone")
    kept = calls.where(me.isNotNull() & other.cast("string").rlike(phones.MOBILE_PATTERN_B))
    incoming = phones.is_incoming_exact("init_type")
    return kept.select(*keep,
                       F.when(incoming, other).otherwise(me).alias("src"),
                       F.when(incoming, me).otherwise(other).alias("dst"))


def rule_a_graph(calls: DataFrame) -> Graph:
    """The rule-A call graph: distinct directed edges, endpoints as vertices, attribute 1."""
    e = distinct_edges(rule_a_edges(calls)).withColumn("attr", F.lit(1).cast("bigint"))
    return Graph.from_edges(e, default=1).map_vertices({"attr": F.lit(1).cast("bigint")})


def rule_b_graph(calls: DataFrame) -> Graph:
    """The rule-B call graph: distinct directed edges with attribute 1."""
    e = distinct_edges(rule_b_edges(calls)).withColumn("attr", F.lit(1).cast("bigint"))
    return Graph.from_edges(e, default=1).map_vertices({"attr": F.lit(1).cast("bigint")})
