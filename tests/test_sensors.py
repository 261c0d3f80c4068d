import pytest

from eventide.plans import sensors as s
from tests.oracle import assert_same

EXACT = [
    (s.running_sum, s.RUNNING_SUM_SQL),
    (s.running_max, s.RUNNING_MAX_SQL),
    (s.running_max_by, s.RUNNING_MAX_BY_SQL),
    (s.running_reduce, s.RUNNING_REDUCE_SQL),
    (s.running_avg, s.RUNNING_AVG_SQL),
    (s.running_top3, s.RUNNING_TOP3_SQL),
    (s.distinct_first, s.DISTINCT_FIRST_SQL),
    (s.distinct_snapshots, s.DISTINCT_SNAPSHOTS_SQL),
    (s.jump_alert, s.JUMP_ALERT_SQL),
    (s.tumble_event_time, s.TUMBLE_EVENT_TIME_SQL),
    (s.slide_event_time, s.SLIDE_EVENT_TIME_SQL),
    (s.session_event_time, s.SESSION_EVENT_TIME_SQL),
    (s.tumble_processing_time, s.TUMBLE_PROCESSING_TIME_SQL),
    (s.slide_processing_time, s.SLIDE_PROCESSING_TIME_SQL),
    (s.session_processing_time, s.SESSION_PROCESSING_TIME_SQL),
    (s.session_dynamic_gap, s.SESSION_DYNAMIC_GAP_SQL),
    (s.window_reduce, s.WINDOW_REDUCE_SQL),
    (s.window_aggregate, s.WINDOW_AGGREGATE_SQL),
    (s.window_apply, s.WINDOW_APPLY_SQL),
    (s.tumble_count, s.TUMBLE_COUNT_SQL),
    (s.slide_count, s.SLIDE_COUNT_SQL),
    (s.event_timer, s.EVENT_TIMER_SQL),
    (s.sensor_table_sum, s.SENSOR_TABLE_SUM_SQL),
    (s.sensor_filter_export, s.SENSOR_FILTER_EXPORT_SQL),
    (s.sensor_side_outputs, s.SENSOR_SIDE_OUTPUTS_SQL),
    (s.sensor_dedup, s.SENSOR_DEDUP_SQL),
    (s.control_asof_join, s.CONTROL_ASOF_JOIN_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_sql(spark, small, medium, job, sql):
    for folder in (small, medium):
        assert_same(job(spark, folder), folder, sql)
