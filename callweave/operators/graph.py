"""The property graph value and its non-iterative operators.

A graph is an immutable pair of DataFrames: ``vertices`` with a unique ``id``
BIGINT column plus attribute columns, and ``edges`` with ``src`` and ``dst``
BIGINT columns plus attribute columns. Edges form a directed multigraph:
repeats and self-loops are kept unless an operator says otherwise.

Every operator is a DataFrame plan. Joins are equi-joins on vertex ids, left
to Catalyst and adaptive execution; nothing is collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame

    # -- construction -------------------------------------------------------

    @staticmethod
    def from_edges(edges: DataFrame, default: object = 1, attr_name: str = "attr") -> "Graph":
        """Vertices are the distinct endpoints, each with attribute ``default``.

        Duplicate edges stay.
        """
        ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        return Graph(ids.withColumn(attr_name, F.lit(default)), edges)

    @staticmethod
    def from_tables(vertices: DataFrame, edges: DataFrame, defaults: dict[str, object]) -> "Graph":
        """Vertex table plus edges; endpoints absent from the table get ``defaults``.

        Vertex ids must be unique. Defaults apply to absent vertices only,
        never to NULL attributes of present ones.
        """
        endpoints = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        missing = endpoints.join(vertices.select("id"), "id", "left_anti")
        filler = [F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name)
                  for f in vertices.schema.fields if f.name != "id"]
        return Graph(vertices.unionByName(missing.select("id", *filler)), edges)

    # -- projections and filters -------------------------------------------

    def filter_vertices(self, pred: Column) -> DataFrame:
        return self.vertices.where(pred)

    def filter_edges(self, pred: Column) -> DataFrame:
        return self.edges.where(pred)

    def map_vertices(self, exprs: dict[str, Column]) -> "Graph":
        """New or replaced vertex attributes; ids and edges unchanged."""
        return Graph(self.vertices.withColumns(exprs), self.edges)

    def map_triplets(self, exprs: dict[str, Column]) -> "Graph":
        """Edge attributes computed from the edge and both endpoints.

        Expressions see ``src_*`` / ``dst_*`` endpoint attribute columns and
        the edge columns, as in :meth:`triplets`.
        """
        t = self.triplets()
        edge_cols = [c for c in self.edges.columns]
        return Graph(self.vertices, t.select(*edge_cols, *[e.alias(n) for n, e in exprs.items()]))

    def reverse(self) -> "Graph":
        """Every edge flipped; attributes kept."""
        cols = [F.col("dst").alias("src"), F.col("src").alias("dst")] + \
            [F.col(c) for c in self.edges.columns if c not in ("src", "dst")]
        return Graph(self.vertices, self.edges.select(*cols))

    def canonical(self) -> "Graph":
        """Each edge oriented smaller id first; repeats and self-loops stay."""
        cols = [F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")] + \
            [F.col(c) for c in self.edges.columns if c not in ("src", "dst")]
        return Graph(self.vertices, self.edges.select(*cols))

    # -- joins ----------------------------------------------------------------

    def triplets(self) -> DataFrame:
        """One row per edge with both endpoints' attributes.

        Endpoint attributes come out as ``src_<name>`` and ``dst_<name>``.
        Both joins are equi-joins on an id; the vertex side is hash
        partitioned (or broadcast when adaptive execution finds it small). The
        targets come first: rows are dealt again for the sources, so adaptive
        execution can split the edges of a hub that is a target.
        """
        attrs = [c for c in self.vertices.columns if c != "id"]
        src_v = self.vertices.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
        dst_v = self.vertices.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
        return self.edges.join(dst_v, "dst").join(src_v, "src")

    def outer_join_vertices(self, table: DataFrame, exprs: dict[str, Column]) -> "Graph":
        """Left join a per-vertex table; ``exprs`` may ``coalesce`` its NULLs."""
        joined = self.vertices.join(table, "id", "left")
        keep = [c for c in self.vertices.columns]
        return Graph(joined.select(*keep, *[e.alias(n) for n, e in exprs.items()]), self.edges)

    def subgraph(self, vpred: Column | None = None, epred: Column | None = None) -> "Graph":
        """Passing vertices, and passing edges whose two ends both pass.

        A passing vertex stays even if it loses all its edges.
        """
        v = self.vertices if vpred is None else self.vertices.where(vpred)
        e = self.edges if epred is None else self.edges.where(epred)
        ids = v.select("id")
        e = e.join(ids.withColumnRenamed("id", "src"), "src", "left_semi") \
             .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
        return Graph(v, e.select(*self.edges.columns))

    def subgraph_by_ids(self, ids: DataFrame) -> "Graph":
        """Subgraph induced by an id list (column ``id``), original attributes kept.

        Repeated ids change nothing. Ids read straight from a table leave
        adaptive execution free to split a hub's edges.
        """
        ids = ids.select("id")
        v = self.vertices.join(ids, "id", "left_semi")
        e = self.edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi") \
                      .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
        return Graph(v, e.select(*self.edges.columns))

    def mask(self, other: "Graph") -> "Graph":
        """Vertices and edges also in ``other``, with this graph's attributes.

        Edges match on the directed pair ``(src, dst)``.
        """
        v = self.vertices.join(other.vertices.select("id"), "id", "left_semi")
        e = self.edges.join(other.edges.select("src", "dst").distinct(), ["src", "dst"], "left_semi")
        return Graph(v, e)

    # -- aggregations -----------------------------------------------------------

    def in_degrees(self) -> DataFrame:
        """``(id, in_degree)`` for vertices with at least one incoming edge."""
        return self.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))

    def out_degrees(self) -> DataFrame:
        """``(id, out_degree)`` for vertices with at least one outgoing edge."""
        return self.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))

    def degrees(self) -> DataFrame:
        """``(id, degree)``: incoming plus outgoing; a self-loop adds 2."""
        return self.edges.select(F.explode(F.array("src", "dst")).alias("id")) \
                   .groupBy("id").agg(F.count(F.lit(1)).alias("degree"))

    def counts(self, vpred: Column, epred: Column) -> DataFrame:
        """One row: vertices matching ``vpred`` and edges matching ``epred``."""
        v = self.vertices.select(F.coalesce(vpred, F.lit(False)).alias("hit_v"), F.lit(False).alias("hit_e"))
        e = self.edges.select(F.lit(False).alias("hit_v"), F.coalesce(epred, F.lit(False)).alias("hit_e"))
        return v.unionByName(e).agg(F.count_if("hit_v").alias("n_vertices"),
                                    F.count_if("hit_e").alias("n_edges"))

    def aggregate_messages(self, to_dst: Column | None, to_src: Column | None,
                           aggs: list[Column]) -> DataFrame:
        """Send messages along edges and reduce them per receiving vertex.

        ``to_dst`` / ``to_src`` are message expressions over triplet columns;
        a NULL message is not sent. ``aggs`` reduce the ``msg`` column per
        receiver. Vertices that receive nothing are absent. The reduction is
        a hash aggregate with map-side partial aggregation, so a hub vertex
        receiving a third of all messages is combined before the shuffle.
        """
        t = self.triplets()
        parts = []
        if to_dst is not None:
            parts.append(t.select(F.col("dst").alias("id"), to_dst.alias("msg")))
        if to_src is not None:
            parts.append(t.select(F.col("src").alias("id"), to_src.alias("msg")))
        msgs = parts[0]
        for p in parts[1:]:
            msgs = msgs.unionByName(p)
        return msgs.where(F.col("msg").isNotNull()).groupBy("id").agg(*aggs)

    def max_degrees(self) -> DataFrame:
        """``(kind, id, degree)`` for the highest in-, out- and total degree.

        Ties go to the lowest id. A global ``max`` over ``(degree, -id)``
        structs is a partial aggregate: no sort and no single hot task.
        """
        parts = [self.in_degrees().select(F.lit("in").alias("kind"), "id", F.col("in_degree").alias("degree")),
                 self.out_degrees().select(F.lit("out").alias("kind"), "id", F.col("out_degree").alias("degree")),
                 self.degrees().select(F.lit("total").alias("kind"), "id", "degree")]
        allk = parts[0].unionByName(parts[1]).unionByName(parts[2])
        best = allk.groupBy("kind").agg(F.max(F.struct("degree", (-F.col("id")).alias("neg_id"))).alias("b"))
        return best.select("kind", (-F.col("b.neg_id")).alias("id"), F.col("b.degree").alias("degree"))


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Collapse repeated ``(src, dst)`` pairs; a->b and b->a stay separate."""
    return edges.select("src", "dst").distinct()


def undirected_simple_edges(edges: DataFrame) -> DataFrame:
    """``(a, b)`` with ``a < b``: direction, repeats and self-loops removed."""
    return edges.where(F.col("src") != F.col("dst")) \
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def distinct_labels(df: DataFrame, col: str) -> DataFrame:
    """The set of distinct values of ``col`` as rows ``(label)``."""
    return df.select(F.col(col).alias("label")).distinct()


def vertex_lookup(df: DataFrame, vid: int) -> DataFrame:
    """The row of one vertex, or no rows."""
    return df.where(F.col("id") == F.lit(vid).cast("bigint")).limit(1)


def describe_edges(triplets: DataFrame, parts: list[Column], sep: str = "-") -> Column:
    """Dash-joined rendering of triplet fields, NULL parts written as ``null``."""
    return F.concat_ws(sep, *[F.coalesce(p.cast("string"), F.lit("null")) for p in parts])


def sort_vertices(df: DataFrame, key: str, descending: bool = False) -> DataFrame:
    """Rows ordered by ``key``, ties broken by ``id`` ascending."""
    k = F.col(key).desc() if descending else F.col(key).asc()
    return df.orderBy(k, F.col("id").asc())
