"""Per-subscriber call activity, as carrier reports summarise it.

Calls are the call records with one row per ``call_id`` (re-deliveries are
copies), an all-digit subscriber, a non-NULL other party and a known start
time. A call is incoming when its label has the "was called" word and not
the "called" word, outgoing in the opposite case; other labels are dropped.
Minutes are ``duration_s / 60`` with unknown or negative durations as 0.

Deduplication shuffles on ``call_id`` (never hot); every summary is then a
hash aggregate with map-side partial aggregation, so the call-centre number
with a tenth of all calls is combined per task before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callweave.functions import phones
from callweave.sources.tables import read_table

# The switch writes this start time when it lost the clock.
LOST_CLOCK = dt.datetime(1970, 1, 1, 0, 0, 0)
# Default reference time for recency buckets.
DEFAULT_AS_OF = dt.datetime(2017, 7, 1, 0, 0, 0)
# Hour boundaries of the time-of-day buckets: early morning [1, 6), morning
# [6, 11), noon [11, 14), afternoon [14, 18), night otherwise.
TIME_OF_DAY_HOURS = (1, 6, 11, 14, 18)
# Recency bucket upper bounds in days: 1 week, 1 month, 3 months.
RECENCY_DAYS = (7, 30, 90)


def directed_calls(calls: DataFrame) -> DataFrame:
    """``(subscriber, contact, region, call_ts, incoming, minutes)`` per unique call."""
    kept = calls.where(phones.digits_only("cell_phone") & F.col("other_cell_phone").isNotNull()
                        & (F.col("call_ts") != F.lit(LOST_CLOCK).cast("timestamp_ntz")))
    inc = phones.has_incoming_word("init_type")
    out = phones.has_outgoing_word("init_type")
    direction = F.when(inc & ~out, F.lit(True)).when(out & ~inc, F.lit(False))
    minutes = F.when(F.col("duration_s") > 0, F.col("duration_s") / F.lit(60.0)).otherwise(F.lit(0.0))
    # Copies are equal, so they pass the same tests and only what is left is shuffled to drop them.
    return kept.select("call_id", F.col("cell_phone").alias("subscriber"), F.col("other_cell_phone").alias("contact"),
                       F.coalesce("other_loc", F.lit("未知")).alias("region"), "call_ts",
                       direction.alias("incoming"), minutes.alias("minutes")).where(F.col("incoming").isNotNull()) \
        .dropDuplicates(["call_id"]).drop("call_id")


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return directed_calls(read_table(spark, data_dir, "call_records"))


def _cnt(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def _mins(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("minutes"))), F.lit(0.0))


def contact_summary_of(calls: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                       hours: tuple[int, ...] = TIME_OF_DAY_HOURS,
                       recency_days: tuple[int, ...] = RECENCY_DAYS) -> DataFrame:
    """Per ``(subscriber, contact)`` counts and minutes as in a report's contact list."""
    inc, out = F.col("incoming"), ~F.col("incoming")
    h = F.hour("call_ts")
    early, morning, noon, afternoon = [(h >= a) & (h < b) for a, b in zip(hours, hours[1:])]
    night = ~(h >= hours[0]) | (h >= hours[-1])
    dow = F.dayofweek("call_ts")
    weekend = (dow == 1) | (dow == 7)
    age_s = F.timestamp_diff("SECOND", F.col("call_ts"), F.lit(as_of).cast("timestamp_ntz"))
    d1, d2, d3 = [age_s <= F.lit(d * 86400) for d in recency_days]
    g = calls.groupBy("subscriber", "contact").agg(
        F.count(F.lit(1)).alias("call_cnt"), _cnt(inc).alias("call_in_cnt"), _cnt(out).alias("call_out_cnt"),
        F.sum("minutes").alias("call_len"), _mins(inc).alias("call_in_len"), _mins(out).alias("call_out_len"),
        _cnt(early).alias("early_morning"), _cnt(morning).alias("morning"), _cnt(noon).alias("noon"),
        _cnt(afternoon).alias("afternoon"), _cnt(night).alias("night"),
        _cnt(~weekend).alias("weekday"), _cnt(weekend).alias("weekend"),
        _cnt(d1).alias("c_1w"), _cnt(~d1 & d2).alias("c_1m"), _cnt(~d2 & d3).alias("c_3m"),
        _cnt(~d3).alias("c_3m_plus"))
    nonzero = sum(((F.col(c) > 0).cast("int") for c in ("morning", "noon", "afternoon", "night")),
                  (F.col("early_morning") > 0).cast("int"))
    return g.select("subscriber", "contact", "call_cnt", "call_in_cnt", "call_out_cnt", "call_len", "call_in_len",
                    "call_out_len", "early_morning", "morning", "noon", "afternoon", "night",
                    (nonzero >= 4).alias("all_day"), "weekday", "weekend", F.lit(0).cast("bigint").alias("holiday"),
                    "c_1w", "c_1m", "c_3m", "c_3m_plus")


def contact_summary(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return contact_summary_of(_calls(spark, data_dir), as_of)


def region_summary_of(calls: DataFrame) -> DataFrame:
    """Per ``(subscriber, region)`` contacts, calls, minutes, means and shares."""
    inc, out = F.col("incoming"), ~F.col("incoming")
    g = calls.groupBy("subscriber", "region").agg(
        F.count_distinct("contact").alias("uniq_num_cnt"), _cnt(inc).alias("call_in_cnt"),
        _cnt(out).alias("call_out_cnt"), _mins(inc).alias("call_in_time"), _mins(out).alias("call_out_time"))
    # Shares need the subscriber's totals: the window sees one row per region
    # of one subscriber, a bounded handful even for the hottest number.
    w = Window.partitionBy("subscriber")

    def share(c: str) -> Column:
        total = F.sum(c).over(w)
        return F.when(total == 0, F.lit(0.0)).otherwise(F.col(c) / total)

    def mean(t: str, n: str) -> Column:
        return F.when(F.col(n) == 0, F.lit(0.0)).otherwise(F.col(t) / F.col(n))

    return g.select("subscriber", "region", "uniq_num_cnt", "call_in_cnt", "call_out_cnt", "call_in_time",
                    "call_out_time", mean("call_in_time", "call_in_cnt").alias("avg_call_in_time"),
                    mean("call_out_time", "call_out_cnt").alias("avg_call_out_time"),
                    share("call_in_cnt").alias("in_cnt_pct"), share("call_out_cnt").alias("out_cnt_pct"),
                    share("call_in_time").alias("in_time_pct"), share("call_out_time").alias("out_time_pct"))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_summary_of(_calls(spark, data_dir))


def monthly_usage_of(calls: DataFrame) -> DataFrame:
    """Per ``(subscriber, month)`` calls and minutes by direction."""
    inc, out = F.col("incoming"), ~F.col("incoming")
    return calls.groupBy("subscriber", F.date_format("call_ts", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("call_cnt"), _cnt(inc).alias("call_in_cnt"), _cnt(out).alias("call_out_cnt"),
        _mins(inc).alias("call_in_time"), _mins(out).alias("call_out_time"))


def monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_usage_of(_calls(spark, data_dir))


def mutual_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber: distinct contacts and those with calls both ways."""
    per = _calls(spark, data_dir).groupBy("subscriber", "contact").agg(
        _cnt(F.col("incoming")).alias("n_in"), _cnt(~F.col("incoming")).alias("n_out"))
    return per.groupBy("subscriber").agg(
        F.count(F.lit(1)).alias("n_contacts"),
        F.count_if((F.col("n_in") > 0) & (F.col("n_out") > 0)).cast("bigint").alias("n_mutual"))


# -- reference SQL -------------------------------------------------------------------

_CALLS = """
WITH u AS (SELECT DISTINCT ON (call_id) * FROM call_records),
c AS (
  SELECT cell_phone AS subscriber, other_cell_phone AS contact, coalesce(other_loc, '未知') AS region, call_ts,
         contains(init_type, '被叫') AS incoming,
         CASE WHEN duration_s > 0 THEN duration_s / 60.0 ELSE 0.0 END AS minutes
  FROM u
  WHERE regexp_full_match(cell_phone, '[0-9]+') AND other_cell_phone IS NOT NULL
    AND call_ts <> TIMESTAMP '1970-01-01 00:00:00'
    AND contains(init_type, '被叫') <> contains(init_type, '主叫')
)
"""

MONTHLY_USAGE_SQL = _CALLS + """
SELECT subscriber, strftime(call_ts, '%Y-%m') AS month, count(*) AS call_cnt,
       count(*) FILTER (WHERE incoming) AS call_in_cnt, count(*) FILTER (WHERE NOT incoming) AS call_out_cnt,
       coalesce(sum(minutes) FILTER (WHERE incoming), 0.0) AS call_in_time,
       coalesce(sum(minutes) FILTER (WHERE NOT incoming), 0.0) AS call_out_time
FROM c GROUP BY ALL
"""

MUTUAL_CONTACTS_SQL = _CALLS + """,
p AS (SELECT subscriber, contact, count(*) FILTER (WHERE incoming) AS i, count(*) FILTER (WHERE NOT incoming) AS o
      FROM c GROUP BY ALL)
SELECT subscriber, count(*) AS n_contacts, count(*) FILTER (WHERE i > 0 AND o > 0) AS n_mutual FROM p GROUP BY ALL
"""

CONTACT_SUMMARY_SQL = _CALLS + """,
t AS (SELECT *, hour(call_ts) AS h, dayofweek(call_ts) AS dow,
             epoch(TIMESTAMP '2017-07-01 00:00:00') - epoch(call_ts) AS age_s FROM c),
g AS (
  SELECT subscriber, contact, count(*) AS call_cnt,
    count(*) FILTER (WHERE incoming) AS call_in_cnt, count(*) FILTER (WHERE NOT incoming) AS call_out_cnt,
    sum(minutes) AS call_len,
    coalesce(sum(minutes) FILTER (WHERE incoming), 0.0) AS call_in_len,
    coalesce(sum(minutes) FILTER (WHERE NOT incoming), 0.0) AS call_out_len,
    count(*) FILTER (WHERE h >= 1 AND h < 6) AS early_morning, count(*) FILTER (WHERE h >= 6 AND h < 11) AS morning,
    count(*) FILTER (WHERE h >= 11 AND h < 14) AS noon, count(*) FILTER (WHERE h >= 14 AND h < 18) AS afternoon,
    count(*) FILTER (WHERE h < 1 OR h >= 18) AS night,
    count(*) FILTER (WHERE dow NOT IN (0, 6)) AS weekday, count(*) FILTER (WHERE dow IN (0, 6)) AS weekend,
    count(*) FILTER (WHERE age_s <= 7 * 86400) AS c_1w,
    count(*) FILTER (WHERE age_s > 7 * 86400 AND age_s <= 30 * 86400) AS c_1m,
    count(*) FILTER (WHERE age_s > 30 * 86400 AND age_s <= 90 * 86400) AS c_3m,
    count(*) FILTER (WHERE age_s > 90 * 86400) AS c_3m_plus
  FROM t GROUP BY ALL
)
SELECT subscriber, contact, call_cnt, call_in_cnt, call_out_cnt, call_len, call_in_len, call_out_len,
       early_morning, morning, noon, afternoon, night,
       (early_morning > 0)::INT + (morning > 0)::INT + (noon > 0)::INT + (afternoon > 0)::INT + (night > 0)::INT >= 4
         AS all_day,
       weekday, weekend, CAST(0 AS BIGINT) AS holiday, c_1w, c_1m, c_3m, c_3m_plus
FROM g
"""

REGION_SUMMARY_SQL = _CALLS + """,
g AS (
  SELECT subscriber, region, count(DISTINCT contact) AS uniq_num_cnt,
    count(*) FILTER (WHERE incoming) AS call_in_cnt, count(*) FILTER (WHERE NOT incoming) AS call_out_cnt,
    coalesce(sum(minutes) FILTER (WHERE incoming), 0.0) AS call_in_time,
    coalesce(sum(minutes) FILTER (WHERE NOT incoming), 0.0) AS call_out_time
  FROM c GROUP BY ALL
)
SELECT subscriber, region, uniq_num_cnt, call_in_cnt, call_out_cnt, call_in_time, call_out_time,
  CASE WHEN call_in_cnt = 0 THEN 0.0 ELSE call_in_time / call_in_cnt END AS avg_call_in_time,
  CASE WHEN call_out_cnt = 0 THEN 0.0 ELSE call_out_time / call_out_cnt END AS avg_call_out_time,
  coalesce(call_in_cnt / nullif(sum(call_in_cnt) OVER (PARTITION BY subscriber), 0), 0.0) AS in_cnt_pct,
  coalesce(call_out_cnt / nullif(sum(call_out_cnt) OVER (PARTITION BY subscriber), 0), 0.0) AS out_cnt_pct,
  coalesce(call_in_time / nullif(sum(call_in_time) OVER (PARTITION BY subscriber), 0), 0.0) AS in_time_pct,
  coalesce(call_out_time / nullif(sum(call_out_time) OVER (PARTITION BY subscriber), 0), 0.0) AS out_time_pct
FROM g
"""
