"""Reports on random small inputs against plain-Python computations with exact decimals."""

import datetime as dt
import os
import tempfile
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hidromet.plans import dashboard, reports
from hidromet.schemas import CONSUMPTION_STAGING, MEASURES

BOROUGHS = ["Coyoacán", "COYOACAN", "Tláhuac ", None]
CLASSES = ["ALTO", "BAJO", None]
DATES = [dt.date(2019, 2, 28), dt.date(2019, 4, 30), dt.date(2020, 2, 29), dt.date(2019, 12, 31), None]

amount = st.one_of(st.none(), st.integers(min_value=-(10**7), max_value=10**8).map(lambda v: Decimal(v).scaleb(-3)))
record = st.tuples(st.sampled_from(DATES), st.sampled_from(BOROUGHS), st.sampled_from(["Centro", None]), st.sampled_from(CLASSES), amount, amount)


def to_row(r):
    fecha, alcaldia, colonia, clase, total, prom = r
    measures = {m: None for m in MEASURES}
    measures["consumo_total"], measures["consumo_prom"] = total, prom
    return (fecha, 2019, 1, *[measures[m] for m in MEASURES], clase, colonia, alcaldia, None, None)


def cents(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def expected_period_borough(records):
    groups = {}
    for fecha, alcaldia, colonia, clase, total, prom in records:
        if None in (fecha, alcaldia, colonia, clase):
            continue
        key = (fecha.year, (fecha.month + 1) // 2, alcaldia)
        g = groups.setdefault(key, {"t": [], "p": [], "n": 0})
        g["n"] += 1
        if total is not None:
            g["t"].append(total)
        if prom is not None:
            g["p"].append(prom)
    out = {}
    for key, g in groups.items():
        t = cents(sum(g["t"])) if g["t"] else None
        p = cents(sum(g["p"]) / len(g["p"])) if g["p"] else None
        out[key] = (t, p, g["n"])
    return out


def expected_ranking(period_rows):
    per = {}
    for (_, _, alcaldia), (t, p, n) in period_rows.items():
        g = per.setdefault(alcaldia, {"t": [], "p": [], "n": 0})
        g["n"] += n
        if t is not None:
            g["t"].append(t)
        if p is not None:
            g["p"].append(p)
    rows = []
    for a, g in per.items():
        total = cents(sum(g["t"])) if g["t"] else None
        mean = cents(sum(g["p"]) / len(g["p"])) if g["p"] else None
        rows.append((a, total, mean, g["n"]))
    rows.sort(key=lambda r: (r[1] is not None, -(r[1] or 0), r[0].encode("utf-8")))
    return [(a, t, m, n, i + 1) for i, (a, t, m, n) in enumerate(rows)]


def as_float(v):
    return None if v is None else float(v)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=1, max_size=60))
def test_period_borough_report_and_ranking(spark, records):
    folder = tempfile.mkdtemp(prefix="prop-")
    rows = [to_row(r) for r in records]
    rows += rows[:3]  # exact repeats count twice
    records = list(records) + list(records[:3])
    spark.createDataFrame(rows, CONSUMPTION_STAGING).write.parquet(os.path.join(folder, "consumo_crudo.parquet"))

    want = expected_period_borough(records)
    got = {(r.anio, r.bimestre, r.alcaldia): (r.total_agua, r.consumo_promedio, r.registros) for r in reports.consumption_by_borough_period(spark, folder).collect()}
    assert got == {k: (as_float(t), as_float(p), n) for k, (t, p, n) in want.items()}

    ranking = [tuple(r) for r in dashboard.borough_ranking(spark, folder).collect()]
    assert ranking == [(a, as_float(t), as_float(m), n, k) for a, t, m, n, k in expected_ranking(want)]


stamp = st.one_of(
    st.none(),
    st.builds(
        lambda d, m: dt.datetime(2019, 1, 1) + dt.timedelta(days=d, minutes=m),
        st.integers(min_value=0, max_value=130),
        st.integers(min_value=0, max_value=1439),
    ),
)
temperature = st.one_of(st.none(), st.sampled_from([Decimal("999.9"), Decimal("-99.9")]), st.integers(min_value=-50, max_value=400).map(lambda v: Decimal(v).scaleb(-1)))
rain = st.one_of(st.none(), st.integers(min_value=-20, max_value=300).map(lambda v: Decimal(v).scaleb(-2)))
reading = st.tuples(stamp, temperature, st.one_of(st.none(), st.integers(min_value=-5, max_value=120)), rain)


def expected_weather(readings):
    days = {}
    for ts, t, h, r in readings:
        if ts is None:
            continue
        d = days.setdefault(ts.date(), {"t": [], "r": []})
        if t is not None:
            d["t"].append(t)
        if r is not None:
            d["r"].append(r)
    periods = {}
    for day, d in days.items():
        p = periods.setdefault((day.year, (day.month + 1) // 2), {"means": [], "hot": 0, "cold": 0, "rain": []})
        if d["t"]:
            p["means"].append((sum(d["t"]) / len(d["t"])).quantize(Decimal("1e-14"), rounding=ROUND_HALF_UP))
            p["hot"] += max(d["t"]) >= 28
            p["cold"] += min(d["t"]) <= 10
        if d["r"]:
            p["rain"].append(sum(d["r"]))
    return {
        k: (
            as_float(cents(sum(p["means"]) / len(p["means"]))) if p["means"] else None,
            p["hot"],
            p["cold"],
            as_float(cents(sum(p["rain"]))) if p["rain"] else None,
        )
        for k, p in periods.items()
    }


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(reading, min_size=1, max_size=80))
def test_weather_by_period(spark, readings):
    from hidromet.schemas import WEATHER_STAGING

    folder = tempfile.mkdtemp(prefix="prop-w-")
    readings = list(readings) + list(readings[:2])  # exact repeats count twice
    spark.createDataFrame(readings, WEATHER_STAGING).write.parquet(os.path.join(folder, "clima_crudo.parquet"))
    got = {(r.anio, r.bimestre): (r.temp_promedio, r.dias_ola_calor, r.dias_frio, r.total_lluvia) for r in reports.weather_by_period(spark, folder).collect()}
    assert got == expected_weather(readings)
