"""Metric-series jobs against their SQL statements."""

import pytest

from flowmetry.plans import health
from flowmetry.plans import metrics as m
from tests.oracle import assert_same

CASES = [
    (m.select_series, m.SELECT_SERIES_SQL),
    (m.align_series, m.ALIGN_SERIES_SQL),
    (m.reduce_series, m.REDUCE_SERIES_SQL),
    (m.counter_increase, m.COUNTER_INCREASE_SQL),
    (m.trailing_rate, m.TRAILING_RATE_SQL),
    (m.top_series, m.TOP_SERIES_SQL),
    (m.worker_utilization, m.WORKER_UTILIZATION_SQL),
    (m.sustained_breaches, m.SUSTAINED_BREACHES_SQL),
    (m.task_duration_alerts, m.TASK_DURATION_ALERTS_SQL),
    (m.queue_time_alerts, m.QUEUE_TIME_ALERTS_SQL),
    (m.schedule_delay_alerts, m.SCHEDULE_DELAY_ALERTS_SQL),
    (m.route_alerts, m.ROUTE_ALERTS_SQL),
    (m.throttle_alerts, m.THROTTLE_ALERTS_SQL),
    (m.incident_sessions, m.INCIDENT_SESSIONS_SQL),
    (m.policy_state, m.POLICY_STATE_SQL),
    (m.series_ratio, m.SERIES_RATIO_SQL),
    (m.duration_trend_alerts, m.DURATION_TREND_ALERTS_SQL),
    (health.component_down_alerts, health.COMPONENT_DOWN_ALERTS_SQL),
    (health.component_uptime, health.COMPONENT_UPTIME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), tables, sql)


def test_routed_alerts_unique_per_channel(spark, data_root):
    tables = f"{data_root}/sf0.1"
    routed = m.route_alerts(spark, tables)
    assert routed.groupBy("series_key", "since", "channel").count().where("count > 1").count() == 0
    assert_same(routed, tables, m.ROUTE_ALERTS_SQL)
