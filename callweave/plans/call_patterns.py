"""Patterns in who calls whom and when: mass callers, spreading news, circles and second numbers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callweave.functions import phones
from callweave.operators.calls import rule_a_edges
from callweave.operators.circles import circle_labels
from callweave.operators.distances import earliest_times
from callweave.operators.graph import undirected_simple_edges
from callweave.operators.similarity import similar_sets
from callweave.plans.activity import LOST_CLOCK
from callweave.plans.call_graph import DEFAULT_SEED, rule_a_graph
from callweave.plans.call_graph import RULE_A_EDGES_SQL as _RULE_A_SQL
from callweave.sources.tables import read_table


def _timed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call records whose start time is known."""
    return read_table(spark, data_dir, "call_records").where(F.col("call_ts") != F.lit(LOST_CLOCK).cast("timestamp_ntz"))


def busiest_windows(calls: DataFrame, minutes: int = 60) -> DataFrame:
    """``(caller, peak, peak_start)``: the most different numbers that ``src`` calls within a window, and when.

    ``calls`` holds ``(src, dst, ts)``; a window starts with a call and excludes its end.

    Time is cut into slots of one window's length. A window lies within its own slot
    and the next, so every call goes to two slots, and no task needs more of a hub
    than two slots. There a call adds a number to all windows that start after the
    previous call to that number, so the counts are running sums.
    """
    width = minutes * 60_000_000
    at = F.timestamp_diff("MICROSECOND", F.lit(LOST_CLOCK).cast("timestamp_ntz"), F.col("ts"))
    slot = F.floor(at / width)
    placed = calls.select("src", "dst", "ts", at.alias("at"), F.explode(F.array(slot, slot - 1)).alias("slot"), slot.alias("own")) \
        .repartition("src", "slot")
    before = F.lag("at").over(Window.partitionBy("src", "slot", "dst").orderBy("at"))
    # A call counts for window starts above ``low`` and up to its own time.
    spans = placed.withColumn("low", F.greatest(F.coalesce(before, F.col("at") - width), F.col("at") - width))
    events = spans.select("src", "slot", F.inline(F.array(
        F.struct(F.col("at"), F.lit(1).alias("change"), F.when(F.col("slot") == F.col("own"), F.col("ts")).alias("ts")),
        F.struct(F.col("low").alias("at"), F.lit(-1).alias("change"), F.lit(None).cast("timestamp_ntz").alias("ts")))))
    later = Window.partitionBy("src", "slot").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = events.withColumn("n", F.sum("change").over(later)).where(F.col("ts").isNotNull())
    return counted.groupBy(F.col("src").alias("caller")).agg(
        F.max("n").alias("peak"), F.max_by("ts", F.struct("n", -F.col("at"))).alias("peak_start"))


def call_bursts(spark: SparkSession, data_dir: str, minutes: int = 60) -> DataFrame:
    """The most different numbers that every caller of the rule-A calls has called within ``minutes``."""
    return busiest_windows(rule_a_edges(_timed_calls(spark, data_dir).withColumn("ts", F.col("call_ts")), keep=["ts"]), minutes)


def call_spread(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                start: dt.datetime = dt.datetime(2017, 1, 1)) -> DataFrame:
    """When news that ``seed`` has from ``start`` on can have reached every number through rule-A calls.

    No rows if the seed has no calls at all.
    """
    both = phones.has_incoming_word("init_type") | phones.has_outgoing_word("init_type")
    label = F.when(both, F.lit(phones.CALLED))  # both parties talk, so one direction stands for the call
    contacts = rule_a_edges(_timed_calls(spark, data_dir).withColumns({"init_type": label, "ts": F.col("call_ts")}), keep=["ts"]) \
        .select(F.col("src").alias("a"), F.col("dst").alias("b"), "ts")
    known = contacts.where((F.col("a") == seed) | (F.col("b") == seed)).limit(1)
    seeds = known.select(F.lit(seed).cast("bigint").alias("id"), F.lit(start).cast("timestamp_ntz").alias("at"))
    return earliest_times(contacts, seeds).withColumnRenamed("at", "heard_ts")


def calling_circles(spark: SparkSession, data_dir: str, max_rounds: int = 20) -> DataFrame:
    """Circles of numbers of the rule-A call graph that mostly call each other."""
    graph = rule_a_graph(spark, data_dir, materialise=True)
    return circle_labels(graph.edges, graph.vertices, max_rounds)


def same_person_numbers(spark: SparkSession, data_dir: str, min_common: int = 3, min_similarity: float = 0.5) -> DataFrame:
    """Pairs of numbers of the rule-A call graph that largely talk to the same others."""
    simple = undirected_simple_edges(rule_a_graph(spark, data_dir).edges)
    contacts = simple.select(F.col("a").alias("id"), F.col("b").alias("member")) \
        .unionByName(simple.select(F.col("b").alias("id"), F.col("a").alias("member")))
    return similar_sets(contacts, min_common, min_similarity)


# -- reference SQL -------------------------------------------------------------------

_TIMED_SQL = """
WITH kept AS (SELECT TRY_CAST(cell_phone AS BIGINT) AS me, TRY_CAST(other_cell_phone AS BIGINT) AS other, init_type, call_ts AS ts
  FROM call_records WHERE regexp_full_match(cell_phone, '[0-9]+') AND call_ts <> TIMESTAMP '1970-01-01 00:00:00'
    AND TRY_CAST(cell_phone AS BIGINT) IS NOT NULL
    AND regexp_full_match(other_cell_phone, '(1[358][0-9]|14[57]|17[0678]|197)[0-9]{8}'))
"""

CALL_BURSTS_SQL = _TIMED_SQL + """,
calls AS (SELECT other AS src, me AS dst, ts FROM kept WHERE contains(init_type, '被叫')
  UNION SELECT me, other, ts FROM kept WHERE contains(init_type, '主叫')),
counts AS (SELECT s.src, s.ts, count(DISTINCT c.dst) AS n FROM (SELECT DISTINCT src, ts FROM calls) s
  JOIN calls c ON c.src = s.src AND c.ts >= s.ts AND c.ts < s.ts + INTERVAL 60 MINUTE GROUP BY ALL)
SELECT src, max(n), arg_max(ts, (n, -epoch_us(ts))) FROM counts GROUP BY src
"""

CALL_SPREAD_SQL = _TIMED_SQL.replace("WITH", "WITH RECURSIVE", 1) + """,
calls AS (SELECT me AS a, other AS b, ts FROM kept WHERE contains(init_type, '被叫') OR contains(init_type, '主叫')),
meets AS (SELECT a, b, ts FROM calls UNION SELECT b, a, ts FROM calls),
told AS (SELECT DISTINCT a AS id, TIMESTAMP '2017-01-01 00:00:00' AS heard FROM meets WHERE a = 13800000000
  UNION SELECT b, ts FROM told JOIN meets ON a = id AND ts > heard)
SELECT id, min(heard) FROM told GROUP BY id
"""

# Rounds after one without a change repeat it, so all twenty may run.
CALLING_CIRCLES_SQL = _RULE_A_SQL.replace("WITH", "WITH RECURSIVE", 1) + """,
voters AS (SELECT a AS id, b AS voter FROM und UNION ALL SELECT b, a FROM und UNION ALL SELECT id, id FROM verts),
rounds AS (SELECT 0 AS r, id, id AS circle FROM verts
  UNION ALL
  SELECT r, id, arg_max(circle, (n, -circle)) FROM (
    SELECT r + 1 AS r, voters.id AS id, circle, count(*) AS n FROM rounds JOIN voters ON voter = rounds.id
    WHERE r < 20 GROUP BY r + 1, voters.id, circle) GROUP BY r, id)
SELECT id, circle FROM rounds WHERE r = 20
"""

SAME_PERSON_NUMBERS_SQL = _RULE_A_SQL + """,
contacts AS (SELECT a AS id, b AS other FROM und UNION ALL SELECT b, a FROM und),
sizes AS (SELECT id, count(*) AS n FROM contacts GROUP BY id),
pairs AS (SELECT x.id AS a, y.id AS b, count(*) AS common FROM contacts x JOIN contacts y ON x.other = y.other AND x.id < y.id GROUP BY ALL)
SELECT a, b, common, common / (s.n + t.n - common) AS similarity
FROM pairs JOIN sizes s ON s.id = a JOIN sizes t ON t.id = b
WHERE common >= 3 AND common / (s.n + t.n - common) >= 0.5
"""
