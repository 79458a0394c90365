"""Every job with a DuckDB statement of its result returns the same multiset of rows."""

import pytest

from hidromet.plans import analytics, arrivals, dashboard, loads, maps, quality, reports, streams

from helpers import as_multiset, duck_for, norm

MODULES = [reports, dashboard, maps, loads, quality, analytics, arrivals, streams]


def paired_jobs():
    pairs = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower(), None)
                if callable(fn):
                    pairs.append(pytest.param(fn, getattr(mod, name), id=f"{mod.__name__.split('.')[-1]}.{fn.__name__}"))
    return pairs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", paired_jobs())
def test_job_matches_its_sql(spark, data_dir, scale, job, sql):
    folder = f"{data_dir}/{scale}"
    got = job(spark, folder)
    want = duck_for(folder).sql(sql).fetchall()
    assert as_multiset(got.collect()) == as_multiset(want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fact_tables_by_natural_key(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    con = duck_for(folder)
    facts = loads.build_fact_consumption(spark, folder).drop("id_fact")
    assert as_multiset(facts.collect()) == as_multiset(con.sql(loads.FACT_CONSUMPTION_NATURAL_SQL).fetchall())
    days = loads.build_fact_weather(spark, folder).drop("id_fact_clima")
    assert as_multiset(days.collect()) == as_multiset(con.sql(loads.FACT_WEATHER_NATURAL_SQL).fetchall())


def test_ordered_reports_keep_their_order(spark, data_dir):
    folder = f"{data_dir}/odd"
    con = duck_for(folder)
    for job, sql in [
        (reports.consumption_by_borough_dev_index, reports.CONSUMPTION_BY_BOROUGH_DEV_INDEX_SQL),
        (reports.dev_index_totals, reports.DEV_INDEX_TOTALS_SQL),
        (reports.top_boroughs, reports.TOP_BOROUGHS_SQL),
        (reports.top_borough_periods, reports.TOP_BOROUGH_PERIODS_SQL),
        (reports.period_leaderboard_borough, reports.PERIOD_LEADERBOARD_BOROUGH_SQL),
        (dashboard.borough_ranking, dashboard.BOROUGH_RANKING_SQL),
        (dashboard.top_boroughs_rollup, dashboard.TOP_BOROUGHS_ROLLUP_SQL),
    ]:
        got = [tuple(norm(x) for x in r) for r in job(spark, folder).collect()]
        want = [tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()]
        assert got == want, job.__name__
