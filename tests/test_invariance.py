"""Results depend neither on partitioning nor on the session time zone."""

import pytest

from hidromet.plans import dashboard, reports, streams

from helpers import as_multiset

JOBS = [
    reports.consumption_weather_by_period,
    reports.kpis_by_bimester,
    reports.weather_summary_by_period,
    dashboard.borough_ranking,
    dashboard.borough_ranking_by_bimester,
    reports.period_leaderboard_borough,
]


@pytest.fixture
def settings(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone", "spark.sql.adaptive.enabled")}
    yield spark.conf
    for k, v in saved.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_under_other_partitioning_and_zone(spark, data_dir, settings, job):
    folder = f"{data_dir}/odd"
    base = [tuple(r) for r in job(spark, folder).collect()]
    settings.set("spark.sql.shuffle.partitions", "37")
    settings.set("spark.sql.adaptive.enabled", "false")
    settings.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    other = [tuple(r) for r in job(spark, folder).collect()]
    assert other == base


def test_daily_weather_ignores_the_session_zone(spark, data_dir, settings):
    folder = f"{data_dir}/sf0.001"
    base = streams.stream_weather_daily(spark, folder).collect()
    settings.set("spark.sql.session.timeZone", "America/Mexico_City")
    assert as_multiset(streams.stream_weather_daily(spark, folder).collect()) == as_multiset(base)
