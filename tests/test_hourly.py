"""Hourly weather against a calculation reading by reading."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from hidromet.operators.hourly import hourly_weather
from hidromet.plans import reports
from hidromet.sources.tables import read_table

HOUR = timedelta(hours=1)


def expected(rows):
    times = defaultdict(list)
    for r in {tuple(r) for r in rows if r[0] is not None}:
        times[r[0]].append(r[1:])
    order = sorted(times)
    series = [[], []]
    for t in order:
        temperatures = [float(v[0]) for v in times[t] if v[0] is not None and float(v[0]) not in (999.9, -99.9)]
        humidities = [v[1] for v in times[t] if v[1] is not None and 0 <= v[1] <= 100]
        for known, values in zip(series, (temperatures, humidities)):
            if values:
                known.append((t, sum(values) / len(values)))
    rain = defaultdict(float)
    for before, t in zip(order, order[1:]):
        amount = sum(float(v[2]) for v in times[t] if v[2] is not None and v[2] > 0)
        h = before.replace(minute=0, second=0, microsecond=0)
        while h < t:
            rain[h] += amount * ((min(t, h + HOUR) - max(before, h)) / (t - before))
            h += HOUR
    out, h = [], order[0].replace(minute=0, second=0, microsecond=0)
    while h <= order[-1]:
        row = [h]
        for known in series:
            a, b = bisect_right(known, h, key=lambda x: x[0]) - 1, bisect_left(known, h, key=lambda x: x[0])
            if a < 0 or b == len(known):
                row.append(None)
            else:
                (ta, va), (tb, vb) = known[a], known[b]
                row.append(va if ta == tb else va + (vb - va) * ((h - ta) / (tb - ta)))
        out.append((*row, rain[h]))
        h += HOUR
    return out


def same(got, want):
    assert [r[0] for r in got] == [r[0] for r in want]
    for i in (1, 2, 3):
        assert [r[i] is None for r in got] == [r[i] is None for r in want]
        assert [r[i] or 0 for r in got] == pytest.approx([r[i] or 0 for r in want], rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_series_equals_the_calculation(spark, data_dir, scale):
    rows = read_table(spark, f"{data_dir}/{scale}", "clima_crudo").select("fecha_hora", "temperatura", "humedad_relativa", "lluvia").collect()
    same(reports.hourly_weather(spark, f"{data_dir}/{scale}").collect(), expected(rows))


def test_gaps_full_hours_and_a_change_of_clocks(spark):
    at = datetime
    rows = [
        (at(1969, 12, 31, 22, 30), None, 50, 9.0),
        (at(1970, 1, 1, 2, 0), 10.0, 101, 4.0),
        (at(1970, 1, 1, 2, 0), 12.0, None, None),
        (at(1970, 1, 1, 2, 0), 12.0, None, None),
        (at(1970, 1, 1, 2, 59, 59, 999999), 999.9, 60, -1.0),
        (at(1970, 1, 1, 7, 15), 20.0, None, 2.0),
        (at(1970, 1, 1, 8, 0), None, None, 1.0),
        (None, 1.0, 1, 1.0),
    ]
    df = spark.createDataFrame(rows, "fecha_hora timestamp_ntz, temperatura double, humedad_relativa int, lluvia double")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for z in ("UTC", "America/Mexico_City"):
            spark.conf.set("spark.sql.session.timeZone", z)
            got = hourly_weather(df.repartition(3)).collect()
            same(got, expected(rows))
            assert sum(r.lluvia for r in got) == pytest.approx(7.0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hourly_weather(df.where("false")).collect() == []
