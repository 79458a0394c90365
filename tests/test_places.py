"""Missing periods, map clusters and seasonal groups, against plain calculations over every record."""

import math
from collections import defaultdict

import pytest

from hidromet.functions.names import normalize_key_py
from hidromet.operators import places
from hidromet.plans import analytics, quality
from hidromet.sources.tables import read_table

FOLDERS = ["odd", "sf0.001"]


def records(spark, folder):
    rows = read_table(spark, folder, "consumo_crudo").where("fecha_referencia IS NOT NULL AND alcaldia IS NOT NULL AND colonia IS NOT NULL")
    by_place = defaultdict(list)
    for r in rows.collect():
        by_place[normalize_key_py(r.alcaldia), r.colonia].append(r)
    return by_place


def period(date):
    return date.year * 6 + (date.month + 1) // 2 - 1


@pytest.mark.parametrize("scale", FOLDERS)
def test_gaps_are_the_missing_periods_of_each_place(spark, data_dir, scale):
    by_place = records(spark, f"{data_dir}/{scale}")
    latest = max(period(r.fecha_referencia) for rows in by_place.values() for r in rows)
    want = set()
    for place, rows in by_place.items():
        seen = {period(r.fecha_referencia) for r in rows}
        start = None
        for p in range(min(seen), latest + 2):
            missing = p <= latest and p not in seen
            if missing and start is None:
                start = p
            if not missing and start is not None:
                want.add((*place, start // 6, start % 6 + 1, p - start, p == latest + 1))
                start = None
    got = [tuple(r) for r in quality.reporting_gaps(spark, f"{data_dir}/{scale}").collect()]
    assert len(got) == len(want) > 0 and set(got) == want


def arc(a, b):
    (lat1, lon1), (lat2, lon2) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def mean(values):
    return sum(values) / len(values) if values else None


@pytest.mark.parametrize("scale", FOLDERS)
def test_hot_spots_equal_a_comparison_of_all_places(spark, data_dir, scale):
    spots = {}
    for place, rows in records(spark, f"{data_dir}/{scale}").items():
        rows = [r for r in rows if r.indice_des is not None]
        use = [float(r.consumo_prom) for r in rows if r.consumo_prom is not None]
        at = [(float(r.latitud), float(r.longitud)) for r in rows if None not in (r.latitud, r.longitud) and -90 <= r.latitud <= 90]
        if use and at:
            spots[place] = (mean([a for a, _ in at]), mean([o for _, o in at])), mean(use)
    n, m = len(spots), mean([u for _, u in spots.values()])
    d = math.sqrt(mean([(u - m) ** 2 for _, u in spots.values()]))
    got = analytics.consumption_hot_spots(spark, f"{data_dir}/{scale}").collect()
    assert len(got) == n > 1
    for r in got:
        at, use = spots[r.clave, r.colonia]
        near = [u for p, u in spots.values() if arc(at, p) <= 2]
        k = len(near)
        assert (r.latitud, r.longitud, r.consumo_promedio) == pytest.approx((*at, use)) and r.vecinos == k
        if k < n:
            assert r.puntuacion == pytest.approx((sum(near) - k * m) / (d * math.sqrt((n * k - k * k) / (n - 1))), rel=1e-6, abs=1e-9)
        else:
            assert r.puntuacion is None


def spot_rows(spark, rows):
    return spark.createDataFrame(rows, "alcaldia string, colonia string, latitud double, longitud double, consumo_prom double")


def test_hot_spots_of_few_or_equal_places(spark):
    assert places.hot_spots(spot_rows(spark, [])).collect() == []
    assert places.hot_spots(spot_rows(spark, [("a", "x", 1.0, 1.0, 5.0)])).first().puntuacion is None
    same = spot_rows(spark, [("a", str(k), float(k), 179.999 if k else -179.999, 0.1) for k in range(5)] + [("a", "z", 0.0, 179.999, 0.1)])
    got = {r.colonia: r for r in places.hot_spots(same).collect()}
    assert {r.puntuacion for r in got.values()} == {None}
    assert got["0"].vecinos == got["z"].vecinos == 2  # neighbours across the date line


def check_groups(rows, k):
    shares = [tuple(r[f"b{b}"] for b in range(1, 7)) for r in rows]
    members = defaultdict(list)
    for r, s in zip(rows, shares):
        members[r.grupo].append(s)
    assert set(members) == set(range(1, min(k, len({tuple(round(x, 9) for x in s) for s in shares})) + 1))
    means = {g: [mean(c) for c in zip(*ss)] for g, ss in members.items()}
    for r, s in zip(rows, shares):
        assert math.dist(s, means[r.grupo]) <= min(math.dist(s, c) for c in means.values()) + 1e-6


@pytest.mark.parametrize("scale", FOLDERS)
def test_every_place_is_in_the_nearest_group(spark, data_dir, scale):
    got = analytics.demand_profiles(spark, f"{data_dir}/{scale}").collect()
    want = {}
    for place, rows in records(spark, f"{data_dir}/{scale}").items():
        use = defaultdict(float)
        for r in rows:
            if r.indice_des is not None and r.consumo_total is not None:
                use[(r.fecha_referencia.month + 1) // 2] += float(r.consumo_total)
        if sum(use.values()) > 0:
            want[place] = [use[b] / sum(use.values()) for b in range(1, 7)]
    assert len(got) == len(want) > 4
    for r in got:
        assert [r[f"b{b}"] for b in range(1, 7)] == pytest.approx(want[r.clave, r.colonia])
    check_groups(got, 4)


def test_groups_of_few_profiles(spark):
    def facts(rows):
        return spark.createDataFrame(rows, "alcaldia string, colonia string, bimestre int, consumo_total double")

    assert places.demand_profiles(facts([])).collect() == []
    # Two shapes in different amounts, one place without consumption and one unknown.
    rows = [("a", str(k), b, float(k * b)) for k in range(1, 4) for b in (1, 2)] + [("b", "x", 6, 2.0), ("b", "y", 6, 0.0), ("b", "z", 1, None)]
    got = places.demand_profiles(facts(rows)).collect()
    assert len(got) == 4
    check_groups(got, 4)
    spread = [("c", str(k), b, 1.0 + (k * b * 7) % 11) for k in range(60) for b in range(1, 7)]
    for k in (1, 2, 7):
        check_groups(places.demand_profiles(facts(spread), groups=k).collect(), k)
