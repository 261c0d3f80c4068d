import pytest

from eventide.plans import logins
from eventide.plans import sensor_patterns as p
from tests.oracle import assert_same

EXACT = [(getattr(p, n), getattr(p, n.upper() + "_SQL")) for n in [
    "pattern_single", "pattern_conditions", "pattern_next", "pattern_not_next", "pattern_followed_by",
    "pattern_followed_by_any", "pattern_times", "pattern_times_range", "pattern_times_or_more",
    "pattern_consecutive", "pattern_combinations", "pattern_until", "pattern_greedy", "pattern_optional",
    "pattern_group", "pattern_within", "pattern_timeouts"]] + [
    (logins.login_failure_bursts, logins.LOGIN_FAILURE_BURSTS_SQL)]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_sql(spark, small, medium, job, sql):
    for folder in (small, medium):
        assert_same(job(spark, folder), folder, sql)


def test_login_bursts_overlap_and_break(spark):
    rows = [(1, "ip", "fail", 10), (1, "ip", "fail", 11), (1, "ip", "fail", 12), (1, "ip", "success", 12),
            (1, "ip", "fail", 13), (2, None, "fail", 5), (2, None, "fail", 5), (2, "x", "fail", 7)]
    df = spark.createDataFrame(rows, "user_id long, ip string, event_type string, ts long")
    got = sorted(tuple(r) for r in logins.failure_bursts(df).collect())
    # (10,11) and (11,12) overlap; all three span exactly 2 s and do not match;
    # 'fail' sorts before 'success' at 12, so 12 fail then success breaks the run.
    assert got == [(1, 10, 11, 2), (1, 11, 12, 2), (2, 5, 5, 2)]
