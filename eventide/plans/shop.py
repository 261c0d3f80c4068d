"""Shop analytics: page views, visitors, marketing channels and ad clicks.

Every count is an ordinary aggregate with map-side partial aggregation, so
hot values (a crawler account, a dominant province) cost no more than others.
Running totals over event time use the bucketed global scan instead of a
window with no partitioning, which would pull all rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators import sequence as sq
from eventide.sources.tables import read_table

PAGE_VIEW = "pv"
HOUR_S = 3600
DAY_S = 86400
HOUR_MS = 3_600_000

# Number of page-view rows (behaviour exactly 'pv').
PAGE_VIEWS_SQL = """
SELECT count(*) AS views FROM user_behavior WHERE behavior = 'pv'
"""

# Per distinct page-view second, the page views at or before it.
PAGE_VIEWS_RUNNING_SQL = """
SELECT ts, CAST(sum(count(*)) OVER (ORDER BY ts) AS BIGINT) AS views
FROM user_behavior WHERE behavior = 'pv' GROUP BY ts
"""

# Distinct users among page views.
UNIQUE_VISITORS_SQL = """
SELECT count(DISTINCT user_id) AS visitors FROM user_behavior WHERE behavior = 'pv'
"""

# Per distinct page-view second, the distinct users who viewed at or before it.
UNIQUE_VISITORS_RUNNING_SQL = """
WITH pv AS (SELECT user_id, ts FROM user_behavior WHERE behavior = 'pv'),
firsts AS (SELECT min(ts) AS ts FROM pv GROUP BY user_id),
fresh AS (SELECT ts, count(*) AS n FROM firsts GROUP BY ts),
seconds AS (SELECT DISTINCT ts FROM pv)
SELECT s.ts, CAST(sum(coalesce(f.n, 0)) OVER (ORDER BY s.ts) AS BIGINT) AS visitors
FROM seconds s LEFT JOIN fresh f USING (ts)
"""

# Marketing actions per (channel, behaviour); a null channel is its own group.
MARKETING_BY_CHANNEL_SQL = """
SELECT channel, behavior, count(*) AS events FROM marketing_events GROUP BY channel, behavior
"""

# Marketing actions per behaviour over all channels.
MARKETING_BY_BEHAVIOR_SQL = """
SELECT behavior, count(*) AS events FROM marketing_events GROUP BY behavior
"""

# Ad clicks per (province as stored, ad).
AD_CLICKS_BY_PROVINCE_SQL = """
SELECT province, ad_id, count(*) AS clicks FROM ad_clicks GROUP BY province, ad_id
"""

# Page views and distinct viewers per UTC hour.
HOURLY_PAGE_VIEWS_UV_SQL = """
SELECT CAST(floor(ts / 3600) * 3600 AS BIGINT) AS window_start, count(*) AS views,
       count(DISTINCT user_id) AS visitors
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""

# Top three items by page views in 1-hour windows sliding every 5 minutes.
HOT_ITEMS_SLIDING_SQL = """
WITH pv AS (SELECT item_id, ts FROM user_behavior WHERE behavior = 'pv'),
spread AS (
  SELECT CAST(floor(ts / 300) * 300 - 300 * k AS BIGINT) AS window_start, item_id
  FROM pv, range(12) AS t(k)
),
counted AS (SELECT window_start, item_id, count(*) AS views FROM spread GROUP BY 1, 2),
ranked AS (
  SELECT window_start, item_id, views,
         row_number() OVER (PARTITION BY window_start ORDER BY views DESC, item_id) AS rank
  FROM counted
)
SELECT window_start, CAST(rank AS INTEGER) AS rank, item_id, views FROM ranked WHERE rank <= 3
"""

# Clicks and distinct clicking users per (province, hour).
AD_CLICKS_PROVINCE_HOURLY_SQL = """
SELECT province, CAST(floor(ts / 3600) * 3600 AS BIGINT) AS window_start,
       count(*) AS clicks, count(DISTINCT user_id) AS users
FROM ad_clicks GROUP BY 1, 2
"""

# Marketing actions per (channel, behaviour, hour in epoch ms).
MARKETING_CHANNEL_HOURLY_SQL = """
SELECT channel, behavior, CAST(floor(ts / 3600000) * 3600000 AS BIGINT) AS window_start,
       count(*) AS events
FROM marketing_events GROUP BY 1, 2, 3
"""

# The four user logs mapped onto one activity schema.
ACTIVITY_UNION_SQL = """
SELECT user_id, 'behavior' AS source, behavior AS action, ts * 1000 AS ts_ms FROM user_behavior
UNION ALL SELECT user_id, 'marketing', behavior, ts FROM marketing_events
UNION ALL SELECT user_id, 'ad_click', 'click', ts * 1000 FROM ad_clicks
UNION ALL SELECT user_id, 'login', event_type, ts * 1000 FROM login_events
"""


def _floor_to(col: str, size: int):
    return sq.bucket_of(F.col(col), size)


def page_view_rows(behavior: DataFrame) -> DataFrame:
    return behavior.where(F.col("behavior") == PAGE_VIEW)


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Total page views; exactly one row, 0 when there are none."""
    pv = page_view_rows(read_table(spark, folder, "user_behavior"))
    return pv.agg(F.count(F.lit(1)).alias("views"))


def running_total_by_time(per_time: DataFrame, time_col: str, value_col: str, out: str,
                          width: int | None = None) -> DataFrame:
    """Running sum of ``value_col`` over ``time_col`` with no key, split by time buckets."""
    b = sq.bucketed(per_time, F.col(time_col), width=width)
    res = sq.scan(b, [], [time_col], {out: ("sum", F.col(value_col))})
    return res.select(time_col, F.col(out).cast("long").alias(out))


def page_views_running(spark: SparkSession, folder: str) -> DataFrame:
    """Per second with page views, the page views at or before it."""
    pv = page_view_rows(read_table(spark, folder, "user_behavior"))
    per_second = pv.groupBy("ts").agg(F.count(F.lit(1)).alias("n"))
    return running_total_by_time(per_second, "ts", "n", "views")


def unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct page-viewing users."""
    pv = page_view_rows(read_table(spark, folder, "user_behavior"))
    return pv.select("user_id").distinct().agg(F.count(F.lit(1)).alias("visitors"))


def unique_visitors_running(spark: SparkSession, folder: str) -> DataFrame:
    """Per second with page views, distinct viewers at or before it.

    A user counts from their first page view on, so the running distinct count
    is a running sum of first-view counts per second.
    """
    pv = page_view_rows(read_table(spark, folder, "user_behavior")).select("user_id", "ts")
    seconds = pv.select("ts").distinct()
    fresh = pv.groupBy("user_id").agg(F.min("ts").alias("ts")).groupBy("ts").agg(
        F.count(F.lit(1)).alias("n"))
    per_second = seconds.join(fresh, "ts", "left").fillna(0, ["n"])
    return running_total_by_time(per_second, "ts", "n", "visitors")


def marketing_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    ev = read_table(spark, folder, "marketing_events")
    return ev.groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("events"))


def marketing_by_behavior(spark: SparkSession, folder: str) -> DataFrame:
    ev = read_table(spark, folder, "marketing_events")
    return ev.groupBy("behavior").agg(F.count(F.lit(1)).alias("events"))


def ad_clicks_by_province(spark: SparkSession, folder: str) -> DataFrame:
    clicks = read_table(spark, folder, "ad_clicks")
    return clicks.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def hourly_page_views_uv(spark: SparkSession, folder: str) -> DataFrame:
    pv = page_view_rows(read_table(spark, folder, "user_behavior"))
    return (pv.groupBy(_floor_to("ts", HOUR_S).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("user_id").alias("visitors")))


def top_items_sliding(pv: DataFrame, size: int = HOUR_S, slide: int = 300, k: int = 3) -> DataFrame:
    """Top ``k`` items by views in windows of ``size`` seconds sliding by ``slide``.

    Views are first counted per (item, slide slot) with partial aggregation.  An
    item's views in a window only change where a slot enters or leaves it, so
    they are summed up for runs of windows.  Of the items with the same run only
    the top ``k`` can lead in any window, and only their runs are spread out.
    An item has one count for each slot at most, so busy items don't fill a task.
    """
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    per_slot = pv.groupBy(_floor_to("ts", slide).alias("slot"), "item_id").agg(
        F.count(F.lit(1)).alias("n"))

    # Views without a time never leave: they count for each window that a slot lies in, under a null start.
    untimed = F.col("slot").isNull()
    moves = F.when(untimed, F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(size)))
    change = F.when(untimed, F.col("n") * (size // slide)).when(F.col("after") == 0, F.col("n")).otherwise(-F.col("n"))
    changes = (per_slot.repartition("item_id").withColumn("after", F.explode(moves))
               .select("item_id", (F.col("slot") + slide - size + F.col("after")).alias("start"), change.alias("change")))
    by_start = Window.partitionBy("item_id").orderBy(F.col("start").asc_nulls_last())
    runs = (changes.select("item_id", "start", F.lead("start").over(by_start).alias("end"),
                           F.sum("change").over(by_start).alias("views"))
            .where("start IS NULL OR (start < end AND views > 0)"))

    windows = F.explode_outer(F.sequence("start", F.col("end") - slide, F.lit(slide)))
    spread = _top_items(runs, ["start", "end"], k).select(windows.alias("window_start"), "item_id", "views")
    return _top_items(spread, ["window_start"], k).select("window_start", F.col("rank").cast("int").alias("rank"), "item_id", "views")


def _top_items(df: DataFrame, groups: list[str], k: int) -> DataFrame:
    w = Window.partitionBy(*groups).orderBy(F.col("views").desc(), F.col("item_id"))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def hot_items_sliding(spark: SparkSession, folder: str) -> DataFrame:
    return top_items_sliding(page_view_rows(read_table(spark, folder, "user_behavior")))


def ad_clicks_province_hourly(spark: SparkSession, folder: str) -> DataFrame:
    clicks = read_table(spark, folder, "ad_clicks")
    return (clicks.groupBy("province", _floor_to("ts", HOUR_S).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("clicks"), F.countDistinct("user_id").alias("users")))


def marketing_channel_hourly(spark: SparkSession, folder: str) -> DataFrame:
    ev = read_table(spark, folder, "marketing_events")
    return (ev.groupBy("channel", "behavior", _floor_to("ts", HOUR_MS).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("events")))


def unique_visitors_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct page-viewing users per UTC day.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps the
    error well inside 5% while each day's sketch stays a few kilobytes.
    """
    pv = page_view_rows(read_table(spark, folder, "user_behavior"))
    return (pv.groupBy(_floor_to("ts", DAY_S).alias("day_start"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("visitors")))


def channel_users_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per marketing channel (null channel kept)."""
    ev = read_table(spark, folder, "marketing_events")
    return ev.groupBy("channel").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users"))


def activity_union(spark: SparkSession, folder: str) -> DataFrame:
    """Four differently shaped user logs on one schema: user_id, source, action, ts_ms."""
    behavior = read_table(spark, folder, "user_behavior").select(
        "user_id", F.lit("behavior").alias("source"), F.col("behavior").alias("action"),
        (F.col("ts") * 1000).alias("ts_ms"))
    marketing = read_table(spark, folder, "marketing_events").select(
        "user_id", F.lit("marketing").alias("source"), F.col("behavior").alias("action"),
        F.col("ts").alias("ts_ms"))
    clicks = read_table(spark, folder, "ad_clicks").select(
        "user_id", F.lit("ad_click").alias("source"), F.lit("click").alias("action"),
        (F.col("ts") * 1000).alias("ts_ms"))
    logins = read_table(spark, folder, "login_events").select(
        "user_id", F.lit("login").alias("source"), F.col("event_type").alias("action"),
        (F.col("ts") * 1000).alias("ts_ms"))
    return behavior.unionByName(marketing).unionByName(clicks).unionByName(logins)
