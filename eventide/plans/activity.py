"""Daily tables over the shop, marketing, ad and login logs: users' activity, and the ad clicks that are billed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import work_dir
from eventide.sinks.outputs import write_outputs
from eventide.sources.tables import read_table

DAY = 86_400
BILLABLE = 3

# Per ad and UTC day: clicks, those within the first three of a user, and the users with more.
BILLABLE_AD_CLICKS_SQL = """
WITH u AS (SELECT ad_id, user_id, CAST(floor(ts / 86400) * 86400 AS BIGINT) AS day_start, count(*) AS n FROM ad_clicks GROUP BY ALL)
SELECT ad_id, day_start, CAST(sum(n) AS BIGINT) AS clicks, CAST(sum(least(n, 3)) AS BIGINT) AS billable_clicks, count(*) FILTER (n > 3) AS flagged_users
FROM u GROUP BY ad_id, day_start
"""


def click_counts(clicks: DataFrame, path: str) -> DataFrame:
    """Clicks of each user per ad and day; users beyond the limit are in the output ``flagged``, others in ``within``."""
    day = (F.floor(F.col("ts") / DAY) * DAY).alias("day_start")
    counts = clicks.groupBy("user_id", "ad_id", day).agg(F.count("*").alias("clicks"))
    return write_outputs(counts, path, {"flagged": F.col("clicks") > BILLABLE, "within": F.col("clicks") <= BILLABLE})


def billable_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Billable clicks per ad and day; the flagged users are written as a list of their own."""
    counts = click_counts(read_table(spark, folder, "ad_clicks"), f"{work_dir(spark, 'ad-clicks')}/outputs")
    return counts.groupBy("ad_id", "day_start").agg(
        F.sum("clicks").alias("clicks"), F.sum(F.least("clicks", F.lit(BILLABLE))).alias("billable_clicks"),
        F.count_if(F.col("clicks") > BILLABLE).alias("flagged_users"))


COUNTS = ("actions", "page_views", "carts", "favorites", "purchases", "marketing_actions", "clicks", "logins", "failed_logins")
ACTIVITY = ", ".join(["user_id long", "day_start long", *(f"{c} long" for c in COUNTS)])

# Every user's actions per UTC day over the four logs.
DAILY_USER_ACTIVITY_SQL = """
WITH a AS (
  SELECT user_id, ts, 'shop' AS log, behavior AS kind FROM user_behavior
  UNION ALL SELECT user_id, ts // 1000, 'marketing', NULL FROM marketing_events
  UNION ALL SELECT user_id, ts, 'ad', NULL FROM ad_clicks
  UNION ALL SELECT user_id, ts, 'login', event_type FROM login_events
)
SELECT user_id, CAST(floor(ts / 86400) * 86400 AS BIGINT) AS day_start, count(*) AS actions,
       count(*) FILTER (log = 'shop' AND kind = 'pv') AS page_views, count(*) FILTER (log = 'shop' AND kind = 'cart') AS carts,
       count(*) FILTER (log = 'shop' AND kind = 'fav') AS favorites, count(*) FILTER (log = 'shop' AND kind = 'buy') AS purchases,
       count(*) FILTER (log = 'marketing') AS marketing_actions, count(*) FILTER (log = 'ad') AS clicks,
       count(*) FILTER (log = 'login') AS logins, count(*) FILTER (log = 'login' AND kind = 'fail') AS failed_logins
FROM a GROUP BY ALL
"""


def activity(rows: DataFrame, log: str, kind: str | None = None) -> DataFrame:
    """Counts per user and day over the rows of one log (``shop``, ``marketing``, ``ads`` or ``logins``), whose ``ts`` is in seconds."""
    is_kind = lambda value: F.col(kind) == value if kind else F.lit(False)
    conditions = {"actions": F.lit(True), "marketing_actions": F.lit(log == "marketing"), "clicks": F.lit(log == "ads"), "logins": F.lit(log == "logins"),
                  "failed_logins": F.lit(log == "logins") & is_kind("fail")}
    conditions |= {name: F.lit(log == "shop") & is_kind(value) for name, value in
                   (("page_views", "pv"), ("carts", "cart"), ("favorites", "fav"), ("purchases", "buy"))}
    return rows.groupBy("user_id", (F.floor(F.col("ts") / DAY) * DAY).alias("day_start")).agg(*[F.count_if(conditions[c]).alias(c) for c in COUNTS])


def add_portion(counts: DataFrame, table: str, portion: str) -> None:
    """Bring ``table`` up to date with the counts of one portion of the logs.

    Each portion's counts are kept, so a portion that is run again after a
    failure counts once.  The days it touches are summed anew over all portions
    and replaced; other days are neither read nor written.
    """
    spark, parts = counts.sparkSession, f"{table}/portions"
    replace = lambda df, *by: df.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy(*by)
    replace(counts.withColumn("portion", F.lit(portion)), "portion", "day_start").parquet(parts)
    known = spark.read.schema(f"{ACTIVITY}, portion string").parquet(parts)
    days = [r["day_start"] for r in known.where(F.col("portion") == portion).select("day_start").distinct().collect()]
    totals = known.where(F.col("day_start").isin(days)).groupBy("user_id", "day_start").agg(*[F.sum(c).alias(c) for c in COUNTS])
    replace(totals, "day_start").parquet(f"{table}/days")


def read_activity(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(ACTIVITY).parquet(f"{table}/days").select("user_id", "day_start", *COUNTS)


def daily_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table after the four logs have come in, one after the other."""
    table = f"{work_dir(spark, 'user-activity')}/table"
    marketing = read_table(spark, folder, "marketing_events").select("user_id", F.floor(F.col("ts") / 1000).alias("ts"))
    add_portion(activity(read_table(spark, folder, "user_behavior"), "shop", "behavior"), table, "shop")
    add_portion(activity(marketing, "marketing"), table, "marketing")
    add_portion(activity(read_table(spark, folder, "ad_clicks"), "ads"), table, "ads")
    add_portion(activity(read_table(spark, folder, "login_events"), "logins", "event_type"), table, "logins")
    return read_activity(spark, table)
