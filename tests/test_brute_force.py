"""Jobs without a DuckDB statement of their result, checked against plain-Python versions on the odd tables."""

import json

import pytest

from hidromet.plans import dashboard, loads, maps, reports
from hidromet.sources.tables import read_table

from helpers import duck_for
from test_functions import brute_key


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def ranking(spark, folder):
    return [r.asDict() for r in dashboard.borough_ranking(spark, folder).collect()]


@pytest.mark.parametrize("name", ["CERRO INDIGO", "cerro índigo!", "Álamo-verde", "nowhere", "", None])
def test_lookup_borough(spark, folder, ranking, name):
    key = brute_key(name)
    hits = sorted((r for r in ranking if key and brute_key(r["alcaldia"]) == key), key=lambda r: r["ranking"])
    got = [r.asDict() for r in dashboard.lookup_borough(spark, folder, name).collect()]
    assert got == hits[:1]


def test_join_boundaries(spark, folder, ranking):
    best = {}
    for r in ranking:
        k = brute_key(r["alcaldia"])
        if k not in best or r["ranking"] > best[k]["ranking"]:
            best[k] = r
    feats = read_table(spark, folder, "alcaldias_limites").collect()
    want = []
    for row in feats:
        for i, f in enumerate(row.features):
            name = f.properties.NOMGEO
            m = best.get(brute_key(name))
            want.append((i, name, brute_key(name)) + ((m["alcaldia"], m["total_agua"], m["consumo_promedio"], m["ranking"]) if m else (None,) * 4))
    got = [tuple(r) for r in maps.join_boundaries(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_normalize_names(spark, folder):
    con = duck_for(folder)
    names = {r[0] for r in con.sql("SELECT DISTINCT alcaldia FROM consumo_crudo").fetchall()}
    names |= {r[0] for r in con.sql("SELECT unnest(features).properties.NOMGEO FROM alcaldias_limites").fetchall()}
    got = {r.nombre: r.clave for r in maps.normalize_names(spark, folder).collect()}
    assert got == {n: brute_key(n) for n in names}


def test_time_and_class_dimensions(spark, folder):
    con = duck_for(folder)
    dim = loads.build_dim_time(spark, folder).collect()
    dates = {r[0] for r in con.sql(loads.DATE_SPINE_SQL).fetchall()}
    assert {r.fecha for r in dim} == dates
    assert len({r.id_tiempo for r in dim}) == len(dim) == len(dates)
    for r in dim:
        assert (r.anio, r.mes, r.dia, r.bimestre) == (r.fecha.year, r.fecha.month, r.fecha.day, (r.fecha.month + 1) // 2)
    classes = loads.build_dim_dev_index(spark, folder).collect()
    want = {r[0] for r in con.sql("SELECT DISTINCT indice_des FROM consumo_crudo WHERE indice_des IS NOT NULL").fetchall()}
    assert {r.indice_des for r in classes} == want and len({r.id_indice_des for r in classes}) == len(want)


def test_snapshot_holds_each_report(spark, folder):
    snap = dashboard.dashboard_snapshot(spark, folder, b=2)
    by_report = {}
    for r in snap.collect():
        by_report.setdefault(r.reporte, []).append((r.orden, json.loads(r.datos)))
    kpis = reports.dashboard_kpis(spark, folder, b=2).first().asDict()
    assert [d for _, d in by_report["kpis"]] == [kpis]
    series = [r.asDict() for r in reports.period_series(spark, folder, b=2).collect()]
    assert [d for _, d in sorted(by_report["serie"], key=lambda x: x[0])] == series
    ranked = [r.asDict() for r in dashboard.borough_ranking(spark, folder, b=2).collect()]
    assert [d for _, d in sorted(by_report["ranking"], key=lambda x: x[0])] == ranked
    top = [r.asDict() for r in dashboard.top_boroughs_rollup(spark, folder, b=2).collect()]
    assert [{k: d[k] for k in ("alcaldia", "total_agua", "consumo_promedio")} for _, d in sorted(by_report["top_alcaldias"], key=lambda x: x[0])] == top
    classes = [r.asDict() for r in reports.dev_index_rollup(spark, folder, b=2).collect()]
    assert [d for _, d in sorted(by_report["indice"], key=lambda x: x[0])] == classes


@pytest.mark.parametrize("keys", [["anio", "bimestre"], ["anio", "bimestre", "alcaldia"], ["indice_des"], ["alcaldia"]])
def test_sums_roll_up_to_every_grain(spark, folder, keys):
    from hidromet.operators import reports as rep
    from hidromet.plans import inputs

    facts = inputs.fact_rows(spark, folder)
    sums = rep.record_sums(facts, ["anio", "bimestre", "alcaldia", "indice_des"])
    rolled = {tuple(r[k] for k in keys): (r.total_agua, r.consumo_promedio, r.registros) for r in rep.measures_from_sums(sums, keys).collect()}
    direct = {tuple(r[k] for k in keys): (r.total_agua, r.consumo_promedio, r.registros) for r in rep.consumption_by(facts, keys).collect()}
    assert rolled == direct
