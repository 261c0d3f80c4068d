import pytest

from eventide.plans import feed
from eventide.sources.feed import decode_readings
from tests.oracle import assert_same

EXACT = [(getattr(feed, n), getattr(feed, n.upper() + "_SQL")) for n in [
    "sensor_feed_parse", "sensor_topic_filter", "sensor_json_changelog", "sensor_feed_union"]]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_sql(spark, small, medium, job, sql):
    for folder in (small, medium):
        assert_same(job(spark, folder), folder, sql)


def test_publish_round_trip(spark, small):
    got = feed.sensor_json_publish(spark, small)
    assert_same(got.drop("msg_value"), small, feed.PUBLISHED_READINGS_SQL)
    assert got.where("vc IS NULL AND msg_value NOT LIKE '%\"vc\":null%'").count() == 0


def test_decode_edge_values(spark):
    # Made-up payloads covering each validity rule.
    rows = [("sensor-csv", "a,1,2", True), ("sensor-csv", "a,1", False), ("sensor-csv", ",1,2", False),
            ("sensor-csv", "a, 1,2", False), ("sensor-csv", "a,-1,-2", True), ("sensor-csv", "a,1,2147483648", False),
            ("sensor-csv", "a;1;2", False), ("sensor-csv", "", False), ("sensor-csv", None, False),
            ("sensor-json", '{"id":"a","ts":1,"vc":2,"x":0}', True), ("sensor-json", '{"ID":"a","ts":1,"vc":2}', False),
            ("sensor-json", '[{"id":"a","ts":1,"vc":2}]', False), ("sensor-json", '{"id":null,"ts":1,"vc":2}', False),
            ("sensor-json", '{"id":"a","ts":1.5,"vc":2}', False), ("sensor-json", '{"id":"a","ts":"1","vc":2}', False),
            ("sensor-json", "   ", False), ("other", "a,1,2", False),
            ("sensor-json", '{"id":"a","ts":1,"vc":2},junk', False), ("sensor-json", ' {"id":"a","ts":1,"vc":2} ', True),
            ("sensor-json", '{"id":"a","ts":1,"vc":2},{"id":"b","ts":1,"vc":2}', False),
            ("sensor-json", '{"id":"a","id":"b","ts":1,"vc":2}', False)]
    df = spark.createDataFrame(rows, "topic string, msg_value string, want boolean")
    got = [(r.msg_value, r.is_valid, r.want) for r in decode_readings(df).collect()]
    assert all(ok == want for _, ok, want in got), [g for g in got if g[1] != g[2]]
