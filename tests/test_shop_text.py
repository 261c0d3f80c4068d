import collections
import random

import pytest

from eventide.plans import shop, text
from tests.oracle import assert_same, duck_rows

EXACT = [
    (text.word_count, text.WORD_COUNT_SQL),
    (text.word_count_running, text.WORD_COUNT_RUNNING_SQL),
    (shop.page_views, shop.PAGE_VIEWS_SQL),
    (shop.page_views_running, shop.PAGE_VIEWS_RUNNING_SQL),
    (shop.unique_visitors, shop.UNIQUE_VISITORS_SQL),
    (shop.unique_visitors_running, shop.UNIQUE_VISITORS_RUNNING_SQL),
    (shop.marketing_by_channel, shop.MARKETING_BY_CHANNEL_SQL),
    (shop.marketing_by_behavior, shop.MARKETING_BY_BEHAVIOR_SQL),
    (shop.ad_clicks_by_province, shop.AD_CLICKS_BY_PROVINCE_SQL),
    (shop.hourly_page_views_uv, shop.HOURLY_PAGE_VIEWS_UV_SQL),
    (shop.hot_items_sliding, shop.HOT_ITEMS_SLIDING_SQL),
    (shop.ad_clicks_province_hourly, shop.AD_CLICKS_PROVINCE_HOURLY_SQL),
    (shop.marketing_channel_hourly, shop.MARKETING_CHANNEL_HOURLY_SQL),
    (shop.activity_union, shop.ACTIVITY_UNION_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_sql(spark, small, medium, job, sql):
    for folder in (small, medium):
        assert_same(job(spark, folder), folder, sql)


def test_tokens_follow_line_rules(spark):
    rows = [(1, "f", "a  b "), (2, "f", ""), (3, "f", "   "), (4, "f", None), (5, "f", " x\ty")]
    df = spark.createDataFrame(rows, "line_id long, source_file string, line string")
    got = sorted(tuple(r) for r in text.tokens(df).collect())
    assert got == [(1, 1, "a"), (1, 2, ""), (1, 3, "b"), (2, 1, ""), (5, 1, ""), (5, 2, "x\ty")]


def test_running_word_counts_across_buckets(spark):
    rows = [(i, "f", "w w v") for i in range(1, 30)]
    df = spark.createDataFrame(rows, "line_id long, source_file string, line string")
    got = {(r.line_id, r.position): r["count"] for r in text.running_word_counts(df, width=4).collect()}
    assert got[(29, 2)] == 58 and got[(29, 3)] == 29 and got[(1, 1)] == 1


def test_approximate_distincts_within_bound(spark, medium):
    est = {r.day_start: r.visitors for r in shop.unique_visitors_approx(spark, medium).collect()}
    exact = dict(duck_rows(medium, "SELECT CAST(floor(ts/86400)*86400 AS BIGINT), count(DISTINCT user_id) "
                                   "FROM user_behavior WHERE behavior='pv' GROUP BY 1"))
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    est = {r.channel: r.users for r in shop.channel_users_approx(spark, medium).collect()}
    exact = dict(duck_rows(medium, "SELECT channel, count(DISTINCT user_id) FROM marketing_events GROUP BY 1"))
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_views_are_counted_before_they_are_spread_over_windows(spark):
    """Sums over spread-out windows would fill a task's memory with a row for each item and window."""
    views = spark.createDataFrame([(1, 1)], "item_id long, ts long")
    plan = shop.top_items_sliding(views)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1
    assert plan.index("Aggregate") > plan.rindex("Generate")
    assert plan.index("Window") < plan.index("Generate explode(sequence") < plan.rindex("Window")


@pytest.mark.parametrize("size,slide,k", [(60, 10, 3), (20, 20, 1), (30, 10, 2)])
def test_top_items_on_odd_views(spark, size, slide, k):
    """Views that come twice, before 1970, in long gaps, or without an item or time."""
    rng = random.Random(size)
    times = [None, *range(-90, 90), 10_000, 10_001]
    rows = [(rng.choice([None, *range(9)]), rng.choice(times)) for _ in range(400)]
    rows += rows[:50] + [(7, None), (100, 20_000)]
    counts = collections.Counter()
    for item, ts in rows:
        for i in range(size // slide):
            counts[None if ts is None else ts // slide * slide - i * slide, item] += 1
    wanted = set()
    for window in {w for w, _ in counts}:
        items = [(-n, item is not None, item or 0, item) for (w, item), n in counts.items() if w == window]
        wanted |= {(window, rank, item, -n) for rank, (n, _, _, item) in enumerate(sorted(items)[:k], 1)}
    df = spark.createDataFrame(rows, "item_id long, ts long").repartition(5)
    found = shop.top_items_sliding(df, size, slide, k).collect()
    assert len(found) == len(wanted)
    assert set(map(tuple, found)) == wanted
    assert shop.top_items_sliding(df.limit(0), size, slide, k).collect() == []
