import pytest

from eventide.plans import logins, orders, sensors
from tests.oracle import assert_same

EXACT = [(orders.order_payment_kpis, orders.ORDER_PAYMENT_KPIS_SQL),
         (logins.login_burst_users_daily, logins.LOGIN_BURST_USERS_DAILY_SQL),
         (sensors.sensor_daily_levels, sensors.SENSOR_DAILY_LEVELS_SQL)]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_sql(spark, small, medium, job, sql):
    for folder in (small, medium):
        assert_same(job(spark, folder), folder, sql)
