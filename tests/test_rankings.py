"""Orderings, ties, limits and map classes on small made-up reports."""

from decimal import Decimal

import pytest

from hidromet.operators import rankings
from hidromet.operators.maps import join_boundaries

SCHEMA = "anio int, bimestre int, alcaldia string, total_agua decimal(30,2), consumo_promedio decimal(30,2), registros long"


def period_rows(spark, rows):
    return spark.createDataFrame([(2019, b, a, None if t is None else Decimal(t), Decimal("1.00"), 1) for b, a, t in rows], SCHEMA)


def test_equal_totals_rank_by_name_and_null_first(spark):
    df = period_rows(spark, [(1, "B", "5"), (1, "A", "5"), (1, "C", None), (2, "D", "9")])
    got = [(r.alcaldia, r.ranking) for r in rankings.borough_ranking(df).collect()]
    assert got == [("C", 1), ("D", 2), ("A", 3), ("B", 4)]


def test_limit_is_clamped_and_bimester_zero_keeps_everything(spark):
    df = period_rows(spark, [(1 + i % 6, f"N{i:02d}", str(i)) for i in range(30)])
    assert rankings.top_boroughs_rollup(df, limit=0).count() == 1
    assert rankings.top_boroughs_rollup(df, limit=99).count() == 20
    assert rankings.top_boroughs_rollup(df, limit=None).count() == 10
    assert rankings.borough_ranking(df, b=0).count() == 30
    assert rankings.borough_ranking(df, b=3).count() == 5
    assert rankings.borough_ranking(df, b=7).count() == 0


def test_intensity_class_edges(spark):
    df = period_rows(spark, [(1, f"X{t}", t) for t in ["1", "2", "3", "4", "5", "0"]])
    got = {r.alcaldia: r.clase for r in rankings.intensity_classes(rankings.borough_ranking(df)).collect()}
    assert got == {"X1": 1, "X2": 2, "X3": 3, "X4": 4, "X5": 4, "X0": None}


def test_zero_maximum_gives_no_class(spark):
    df = period_rows(spark, [(1, "A", "-3"), (1, "B", "0")])
    got = {r.alcaldia: (r.clase, r.leyenda_max) for r in rankings.intensity_classes(rankings.borough_ranking(df)).collect()}
    assert got == {"A": (None, 0.0), "B": (None, 0.0)}


def test_extremes_treat_null_as_zero_and_break_ties_by_rank(spark):
    df = period_rows(spark, [(1, "A", "7"), (1, "B", "7"), (1, "C", None), (1, "D", "0")])
    got = {r.extremo: (r.alcaldia, r.ranking) for r in rankings.borough_extremes(rankings.borough_ranking(df)).collect()}
    assert got == {"mayor": ("A", 2), "menor": ("D", 4)}


def test_later_ranked_borough_wins_a_shared_key(spark):
    df = period_rows(spark, [(1, "Tláhuac", "9"), (1, "TLAHUAC", "3")])
    features = spark.createDataFrame([(0, "tlahuac."), (1, None)], "posicion int, nombre string")
    got = {r.posicion: (r.alcaldia, r.ranking) for r in join_boundaries(features, rankings.borough_ranking(df)).collect()}
    assert got == {0: ("TLAHUAC", 2), 1: (None, None)}


def test_spanish_collation(spark):
    import unicodedata

    names = ["Ñuñoa", "Nunez", "Álvaro", "alvaro", "Zapata", unicodedata.normalize("NFD", "Álvaro"), "Oaxaca"]
    df = spark.createDataFrame([(n,) for n in names], "alcaldia string")
    got = [r.alcaldia for r in rankings.boroughs_collated(df).collect()]
    assert got.index("Nunez") < got.index("Ñuñoa") < got.index("Oaxaca")
    assert {unicodedata.normalize("NFC", g) for g in got[:3]} == {"Álvaro", "alvaro"}
    decomposed, composed = unicodedata.normalize("NFD", "Álvaro"), "Álvaro"
    assert got.index(decomposed) < got.index(composed)
    assert got[-1] == "Zapata"


def test_leaderboard_limit_is_global(spark):
    df = period_rows(spark, [(b, f"N{i}", str(i)) for b in (1, 2) for i in range(15)])
    board = rankings.period_leaderboard(df, "alcaldia", 20).collect()
    assert [r.posicion for r in board] == list(range(1, 21))
    assert [r.bimestre for r in board] == [1] * 15 + [2] * 5
    assert board[0].alcaldia == "N14"


@pytest.mark.parametrize("n", [1, 3])
def test_top_n(spark, n):
    df = period_rows(spark, [(1, "A", "1"), (1, "B", None), (1, "C", "3")])
    assert [r.alcaldia for r in rankings.top_n(df, ["alcaldia"], n).collect()] == ["B", "C", "A"][:n]
