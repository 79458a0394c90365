"""Yearly loads: keys stay, a year is replaced as a whole, and a bad file changes nothing."""

from datetime import date
from decimal import Decimal

import pytest

from hidromet.plans.yearly import load_year, open_years, year_totals
from hidromet.schemas import CONSUMPTION_STAGING
from hidromet.session import scratch_path
from hidromet.sources.staging import StagingError


def year_file(spark, rows):
    """Records made up for the test: date, borough, neighbourhood, class and total."""
    names = CONSUMPTION_STAGING.names
    full = [{"fecha_referencia": d, "alcaldia": a, "colonia": c, "indice_des": i, "consumo_total": t and Decimal(t)} for d, a, c, i, t in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], CONSUMPTION_STAGING)


def stored(spark, root):
    return {name: sorted(map(tuple, df.collect()), key=repr) for name, df in open_years(spark, root).items()}


def test_years_grow_and_are_replaced(spark):
    root = scratch_path(spark, "anual")
    first = [(date(2019, 2, 28), "B", "x", "ALTO", "1.5"), (date(2019, 2, 28), "B", "x", "ALTO", "1.5"), (date(2019, 4, 30), "B", None, "ALTO", "9")]
    second = [(date(2020, 2, 29), "A", "y", "BAJO", None), (date(2020, 12, 31), "B", "x", "ALTO", "3"), (date(2020, 12, 31), "B", "x", "ALTO", "3")]
    load_year(year_file(spark, first), root, 2019)
    before = stored(spark, root)
    load_year(year_file(spark, second), root, 2020)
    after = stored(spark, root)
    assert all(set(before[name]) <= set(after[name]) for name in before)
    assert [tuple(r) for r in year_totals(spark, root).collect()] == [(2019, 1, 2, 3.0, 1), (2020, 1, 1, None, 1), (2020, 6, 2, 6.0, 1)]

    corrected = year_file(spark, second).distinct()
    for times in (2, 3):
        load_year(corrected, root, 2020)
        assert [tuple(r) for r in year_totals(spark, root).collect()] == [(2019, 1, 2, 3.0, 1), (2020, 1, 1, None, times), (2020, 6, 1, 3.0, times)]
    last = stored(spark, root)
    assert all(last[name] == after[name] for name in after if name.startswith("dim"))
    assert set(before["fact_consumo_agua"]) <= set(last["fact_consumo_agua"])
    for name, rows in last.items():
        if name.startswith("dim"):
            assert len({r[0] for r in rows}) == len({r[1:3] for r in rows}) == len(rows)

    for bad in ([], first, [(date(2020, 2, 29), "A" * 300, "y", "BAJO", "1")]):
        with pytest.raises(StagingError):
            load_year(year_file(spark, bad), root, 2020)
    with pytest.raises(StagingError):
        load_year(year_file(spark, second).drop("colonia"), root, 2020)
    assert stored(spark, root) == last


def test_a_load_that_stops_half_way_publishes_nothing(spark, monkeypatch):
    from hidromet.plans import yearly

    root = scratch_path(spark, "anual")
    rows = year_file(spark, [(date(2019, 2, 28), "B", "x", "ALTO", "1")])
    with monkeypatch.context() as m:
        m.setattr(yearly, "build_fact_consumption", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_year(rows, root, 2019)
    assert year_totals(spark, root).collect() == []
    load_year(rows, root, 2019)
    assert year_totals(spark, root).first().registros == 1
