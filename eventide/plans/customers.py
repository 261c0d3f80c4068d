"""What becomes of shop visitors: funnels, retention, and what brought them to buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators import sequence as sq
from eventide.sources.tables import read_table

DAY, WEEK = 86_400, 7 * 86_400

# Per first day of a user and later day: how many of those users were active.
USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(floor(ts / 86400) AS BIGINT) AS day FROM user_behavior),
c AS (SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS first FROM d),
g AS (SELECT first, day, count(*) AS users FROM c GROUP BY first, day)
SELECT first * 86400 AS cohort_start, CAST(day - first AS INTEGER) AS day_offset, users,
       users / max(CASE WHEN day = first THEN users END) OVER (PARTITION BY first) AS retention
FROM g
"""


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users first seen on a day, the share active again on each later day."""
    active = read_table(spark, folder, "user_behavior").select("user_id", F.floor(F.col("ts") / DAY).alias("day")).distinct()
    cohorts = active.withColumn("first", F.min("day").over(Window.partitionBy("user_id")))  # one row a day for each user
    counts = cohorts.groupBy("first", "day").agg(F.count("*").alias("users"))
    size = F.max(F.when(F.col("day") == F.col("first"), F.col("users"))).over(Window.partitionBy("first"))
    return counts.select((F.col("first") * DAY).alias("cohort_start"), (F.col("day") - F.col("first")).cast("int").alias("day_offset"),
                         "users", (F.col("users") / size).alias("retention"))


# Per category: users who viewed, then had an item in the cart, then bought.
CATEGORY_FUNNEL_SQL = """
WITH v AS (SELECT user_id, category_id, min(ts) AS viewed FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT v.user_id, v.category_id, min(b.ts) AS carted FROM v JOIN user_behavior b ON b.user_id = v.user_id
      AND b.category_id IS NOT DISTINCT FROM v.category_id AND b.behavior = 'cart' AND b.ts >= viewed GROUP BY ALL),
p AS (SELECT DISTINCT c.user_id, c.category_id FROM c JOIN user_behavior b ON b.user_id = c.user_id
      AND b.category_id IS NOT DISTINCT FROM c.category_id AND b.behavior = 'buy' AND b.ts >= carted)
SELECT category_id, count(*) AS viewers,
       (SELECT count(*) FROM c WHERE c.category_id IS NOT DISTINCT FROM v.category_id) AS carters,
       (SELECT count(*) FROM p WHERE p.category_id IS NOT DISTINCT FROM v.category_id) AS buyers
FROM v GROUP BY category_id
"""


def category_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, the users who viewed, went on to the cart, and went on to buy."""
    log = read_table(spark, folder, "user_behavior")
    when = lambda behavior: F.when(F.col("behavior") == behavior, F.col("ts"))
    # Only the first view and the last purchase matter, and both are counted before the rows are shuffled.
    ends = log.groupBy("user_id", "category_id").agg(F.min(when("pv")).alias("viewed"), F.max(when("buy")).alias("bought")).where("viewed is not null")
    carts = log.where("behavior = 'cart'").select(F.col("user_id").alias("u"), F.col("category_id").alias("c"), "ts").distinct()
    on = (F.col("user_id") == F.col("u")) & F.col("category_id").eqNullSafe(F.col("c")) & (F.col("ts") >= F.col("viewed"))
    steps = ends.join(carts, on, "left").groupBy("user_id", "category_id", "bought").agg(F.min("ts").alias("carted"))
    return steps.groupBy("category_id").agg(F.count("*").alias("viewers"), F.count("carted").alias("carters"),
                                            F.count_if(F.col("bought") >= F.col("carted")).alias("buyers"))


# Each purchase goes to the buyer's last ad click of the seven days before; ads without purchases and purchases without ads stay.
PURCHASE_ATTRIBUTION_SQL = """
WITH c AS (SELECT user_id, ts, max(ad_id) AS ad_id FROM ad_clicks GROUP BY ALL),
b AS (SELECT b.user_id, CASE WHEN b.ts - c.ts < 604800 THEN c.ad_id END AS ad_id
      FROM (SELECT * FROM user_behavior WHERE behavior = 'buy') b ASOF LEFT JOIN c ON b.user_id = c.user_id AND b.ts >= c.ts),
a AS (SELECT ad_id, user_id, 1 AS n FROM b UNION ALL SELECT DISTINCT ad_id, NULL, 0 FROM ad_clicks)
SELECT ad_id, CAST(sum(n) AS BIGINT) AS purchases, count(DISTINCT user_id) AS buyers FROM a GROUP BY ad_id
"""


def purchase_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and buyers per ad, each purchase credited to the buyer's last click of the week before."""
    clicks = read_table(spark, folder, "ad_clicks").groupBy("user_id", "ts").agg(F.max("ad_id").alias("ad_id"))
    buys = read_table(spark, folder, "user_behavior").where("behavior = 'buy'")
    steps = clicks.select("user_id", "ts", "ad_id", F.lit(0).alias("buy")).unionByName(
        buys.select("user_id", "ts", F.lit(None).cast("long").alias("ad_id"), F.lit(1).alias("buy")))
    clicked = F.when(F.col("buy") == 0, F.col("ts"))
    last = sq.scan(sq.bucketed(steps, F.col("ts")), ["user_id"], ["ts", "buy"], {"click_ts": ("last", clicked), "click_ad": ("last", F.col("ad_id"))})
    credited = last.where("buy = 1").select(F.when(F.col("ts") - F.col("click_ts") < WEEK, F.col("click_ad")).alias("ad_id"), "user_id", F.lit(1).alias("n"))
    every = clicks.select("ad_id").union(read_table(spark, folder, "ad_clicks").select("ad_id")).distinct()
    rows = credited.unionByName(every.select("ad_id", F.lit(None).cast("long").alias("user_id"), F.lit(0).alias("n")))
    return rows.groupBy("ad_id").agg(F.sum("n").alias("purchases"), F.countDistinct("user_id").alias("buyers"))


# Per channel that won users by their first install: how many bought, and how many removed the app, within a week.
CHANNEL_ACQUISITION_SQL = """
WITH i AS (SELECT user_id, channel, ts FROM marketing_events WHERE behavior = 'install'
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, channel NULLS LAST) = 1)
SELECT channel, count(*) AS users,
       count(*) FILTER (EXISTS (SELECT 1 FROM user_behavior b WHERE b.user_id = i.user_id AND b.behavior = 'buy'
                                AND b.ts * 1000 >= i.ts AND b.ts * 1000 < i.ts + 604800000)) AS buyers,
       count(*) FILTER (EXISTS (SELECT 1 FROM marketing_events m WHERE m.user_id = i.user_id AND m.behavior = 'uninstall'
                                AND m.ts >= i.ts AND m.ts < i.ts + 604800000)) AS removers
FROM i GROUP BY channel
"""


def channel_acquisition(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel, the users it won, and those who bought or removed the app in their first week."""
    events = read_table(spark, folder, "marketing_events")
    first = F.min(F.struct("ts", F.col("channel").isNull().alias("none"), "channel"))
    won = events.where("behavior = 'install'").groupBy("user_id").agg(first.alias("i")).select("user_id", "i.ts", "i.channel")
    buys = read_table(spark, folder, "user_behavior").where("behavior = 'buy'").select("user_id", (F.col("ts") * 1000).alias("at"), F.lit("buy").alias("did"))
    later = buys.unionByName(events.where("behavior = 'uninstall'").select("user_id", F.col("ts").alias("at"), F.lit("remove").alias("did"))).distinct()
    week = won.join(later, (won["user_id"] == later["user_id"]) & F.col("at").between(F.col("ts"), F.col("ts") + WEEK * 1000 - 1), "left")
    did = lambda what: F.max(F.coalesce(F.col("did") == what, F.lit(False))).cast("int")
    users = week.groupBy(won["user_id"], "channel").agg(did("buy").alias("bought"), did("remove").alias("removed"))
    return users.groupBy("channel").agg(F.count("*").alias("users"), F.sum("bought").alias("buyers"), F.sum("removed").alias("removers"))


# For each item the ten others that most of its buyers bought, too.
BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE behavior = 'buy'),
p AS (SELECT x.item_id, y.item_id AS other_item_id, count(*) AS shared_buyers
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY shared_buyers DESC, other_item_id) AS INTEGER) AS rank, other_item_id, shared_buyers
FROM p QUALIFY rank <= 10
"""


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each item, the ten others that most of its buyers bought, too.

    The counts need every pair of items of a buyer once; each pair is counted in
    one direction, before the shuffle where buyers share it, and then mirrored.
    """
    bought = read_table(spark, folder, "user_behavior").where("behavior = 'buy'").select("user_id", "item_id").distinct()
    other = bought.select("user_id", F.col("item_id").alias("other_item_id"))
    pairs = bought.join(other, "user_id").where("item_id < other_item_id").groupBy("item_id", "other_item_id").agg(F.count("*").alias("shared_buyers"))
    both = pairs.select(F.explode(F.array(F.struct("item_id", "other_item_id", "shared_buyers"),
                                          F.struct(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id"), "shared_buyers"))).alias("p")).select("p.*")
    order = Window.partitionBy("item_id").orderBy(F.desc("shared_buyers"), "other_item_id")
    return both.withColumn("rank", F.row_number().over(order)).where("rank <= 10").select("item_id", "rank", "other_item_id", "shared_buyers")
