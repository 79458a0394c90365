"""Sketches within their bounds, and fits against numpy's least squares."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hidromet.operators import analytics
from hidromet.plans import analytics as jobs
from hidromet.plans import inputs


def test_approx_distinct_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    approx = {r.alcaldia: r.colonias for r in jobs.approx_distinct_locations(spark, folder).collect()}
    exact = {
        r.alcaldia: r.n
        for r in inputs.fact_rows(spark, folder).groupBy("alcaldia").agg(F.count_distinct("colonia").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, k


def test_approx_quantiles_rank_within_one_percent(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = {r.alcaldia: r for r in jobs.approx_consumption_quantiles(spark, folder).collect()}
    values = {}
    for r in inputs.fact_rows(spark, folder).where("consumo_total is not null").select("alcaldia", "consumo_total").collect():
        values.setdefault(r.alcaldia, []).append(float(r.consumo_total))
    assert got.keys() == values.keys()
    for k, vs in values.items():
        vs = np.sort(np.array(vs))
        n = len(vs)
        assert got[k].registros == n
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90)):
            lo = np.searchsorted(vs, v, side="left")
            hi = np.searchsorted(vs, v, side="right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (k, q)


def lstsq(y, x1, x2):
    a = np.column_stack([np.ones_like(x1), x1, x2])
    coef, *_ = np.linalg.lstsq(a, y, rcond=None)
    pred = a @ coef
    r2 = 1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    return coef, r2


def test_regression_matches_numpy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = jobs.consumption_weather_regression(spark, folder).first()
    rep = [r for r in inputs.period_report(spark, folder).collect() if None not in (r.total_agua, r.temp_promedio, r.total_lluvia)]
    y = np.array([float(r.total_agua) for r in rep])
    coef, r2 = lstsq(y, np.array([float(r.temp_promedio) for r in rep]), np.array([float(r.total_lluvia) for r in rep]))
    assert got.periodos == len(rep)
    assert [got.intercepto, got.coef_temperatura, got.coef_lluvia] == pytest.approx(list(coef), rel=1e-6)
    assert got.r2 == pytest.approx(r2, rel=1e-6)


def test_regression_is_null_when_not_unique(spark):
    df = spark.createDataFrame([(1.0, 2.0, 0.0), (2.0, 4.0, 0.0), (3.0, 5.0, 0.0)], "total_agua double, temp_promedio double, total_lluvia double")
    got = analytics.consumption_weather_regression(df).first()
    assert (got.intercepto, got.coef_temperatura, got.coef_lluvia, got.r2, got.periodos) == (None, None, None, None, 3)


def forecast_inputs(spark, folder):
    from hidromet.operators import reports as rep

    borough = inputs.period_borough(spark, folder)
    weather = rep.weather_by_period(inputs.weather_days(spark, folder))
    return borough, weather


def test_forecast_matches_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    borough, weather = forecast_inputs(spark, folder)
    got = {r.alcaldia: r for r in analytics.forecast_next_period(borough, weather).collect()}
    temps = {(r.anio, r.bimestre): float(r.temp_promedio) for r in weather.collect() if r.temp_promedio is not None}
    series = {}
    for r in borough.collect():
        if r.total_agua is not None:
            series.setdefault(r.alcaldia, []).append((r.anio * 6 + r.bimestre - 1, temps.get((r.anio, r.bimestre)), float(r.total_agua)))
    levels = {}
    for k, s in series.items():
        ys = sorted(y for _, _, y in s)
        levels[k] = ys[math.ceil(0.5 * len(ys)) - 1]
        assert got[k].total_pronosticado == pytest.approx(levels[k])
        assert got[k].periodos == len(s)
    mean_t = {k: np.mean([x for _, x, _ in s if x is not None]) for k, s in series.items()}
    num = den = 0.0
    for k, s in series.items():
        for _, x, y in s:
            if x is not None and levels[k] != 0:
                num += (y / levels[k] - 1) * (x - mean_t[k])
                den += (x - mean_t[k]) ** 2
    slope = num / den
    t_next = max(t for s in series.values() for t, _, _ in s) + 1
    bim = t_next % 6 + 1
    clim = np.mean([v for (a, b), v in temps.items() if b == bim])
    for k in series:
        assert got[k].sensibilidad_temperatura == pytest.approx(slope, rel=1e-6)
        assert (got[k].anio, got[k].bimestre) == (t_next // 6, bim)
        assert got[k].total_ajustado_clima == pytest.approx(levels[k] * (1 + slope * (clim - mean_t[k])), rel=1e-6)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_value_on_held_out_periods(spark, data_dir, scale):
    """Fit on all periods before a held-out one, for the last six periods in turn."""
    folder = f"{data_dir}/{scale}"
    borough, weather = forecast_inputs(spark, folder)
    borough = borough.cache()
    idx = F.col("anio") * 6 + F.col("bimestre") - 1
    last = borough.agg(F.max(idx)).first()[0]
    ours, naive = [], []
    for hold in range(last - 5, last + 1):
        past = borough.where(idx < hold)
        fc = {r.alcaldia: r.total_pronosticado for r in analytics.forecast_next_period(past, weather).collect()}
        latest = {}
        for r in past.where("total_agua is not null").collect():
            t = r.anio * 6 + r.bimestre - 1
            if r.alcaldia not in latest or t > latest[r.alcaldia][0]:
                latest[r.alcaldia] = (t, float(r.total_agua))
        actual = {r.alcaldia: float(r.total_agua) for r in borough.where(idx == hold).collect() if r.total_agua is not None}
        common = [k for k in actual if k in fc and k in latest]
        ours.append(np.mean([abs(fc[k] - actual[k]) for k in common]))
        naive.append(np.mean([abs(latest[k][1] - actual[k]) for k in common]))
    borough.unpersist()
    assert np.mean(ours) < np.mean(naive)


def test_forecast_follows_the_latest_consumption_where_weather_ends_earlier(spark, data_dir):
    borough, weather = forecast_inputs(spark, f"{data_dir}/sf0.001")
    idx = F.col("anio") * 6 + F.col("bimestre") - 1
    last = borough.agg(F.max(idx)).first()[0]
    got = analytics.forecast_next_period(borough, weather.where(idx <= last - 2))
    assert {(r.anio, r.bimestre) for r in got.collect()} == {((last + 1) // 6, (last + 1) % 6 + 1)}


def test_correlation_is_null_for_constant_side_on_any_partitioning(spark):
    from decimal import Decimal

    from hidromet.operators.reports import weather_correlation

    for rain in ("0", "0.1"):
        rows = [(2019, b, Decimal(f"{100 + 7 * b}.25"), Decimal(f"{10 + b}.50"), Decimal(rain)) for b in range(1, 7)] * 5
        df = spark.createDataFrame(rows, "anio int, bimestre int, total_agua decimal(20,2), temp_promedio decimal(20,2), total_lluvia decimal(20,2)")
        for parts in (1, 4, 9):
            got = weather_correlation(df.repartition(parts)).first()
            assert got.correlacion_consumo_lluvia is None
            assert got.correlacion_consumo_temperatura == pytest.approx(1.0)


def test_correlation_of_doubles_uses_floating_point(spark):
    from hidromet.operators.reports import weather_correlation

    df = spark.createDataFrame([(1.5, 2.25, 0.0), (2.5, 4.125, 0.0), (3.5, 5.0625, 0.0)], "total_agua double, temp_promedio double, total_lluvia double")
    got = weather_correlation(df).first()
    import numpy as np

    assert got.correlacion_consumo_temperatura == pytest.approx(np.corrcoef([1.5, 2.5, 3.5], [2.25, 4.125, 5.0625])[0, 1])
    assert got.correlacion_consumo_lluvia is None
