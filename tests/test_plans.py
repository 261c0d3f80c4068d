"""Jobs meant to run in the JVM plan no Python evaluation, Cartesian product
or nested-loop join."""

import pytest

from eventide.plans import lateness, logins, orders, sensor_patterns, sensors, shop, text

FORBIDDEN = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin")

NATIVE = [text.word_count_running, shop.page_views_running, shop.unique_visitors_running, shop.hot_items_sliding,
          sensors.running_sum, sensors.running_max_by, sensors.distinct_snapshots, sensors.jump_alert,
          sensors.session_event_time, sensors.session_dynamic_gap, sensors.slide_count, sensors.control_asof_join,
          sensors.rising_alert, lateness.sensor_window_lateness, lateness.watermark_audit, logins.login_failure_bursts,
          orders.order_timeouts, orders.payment_reconciliation, sensor_patterns.pattern_followed_by,
          sensor_patterns.pattern_followed_by_any, sensor_patterns.pattern_times_or_more, sensor_patterns.pattern_group,
          sensor_patterns.pattern_greedy]


@pytest.mark.parametrize("job", NATIVE, ids=[j.__name__ for j in NATIVE])
def test_native_plan(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]
