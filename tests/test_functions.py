"""Column functions against brute-force Python versions."""

import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hidromet.functions.measures import exact_rounded_mean
from hidromet.functions.names import fold_key, normalize_key, normalize_key_py


def brute_key(name):
    text = unicodedata.normalize("NFD", name or "")
    text = "".join(ch for ch in text if not 0x300 <= ord(ch) <= 0x36F).lower()
    return re.sub(r"[^a-z0-9]+", " ", text).strip()


names = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30),
    st.sampled_from(["Peñón  A.", "CERRO ÍNDIGO", unicodedata.normalize("NFD", "Tláhuac"), "Álvaro Obregón ", "ǅemal", "İstanbul", "Kelvin K"]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(names, min_size=1, max_size=40))
def test_normalize_key_equals_unicode_decomposition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "a string")
    got = [r.k for r in df.select(normalize_key(F.col("a")).alias("k")).collect()]
    assert got == [brute_key(v) for v in values]
    assert [normalize_key_py(v) for v in values] == [brute_key(v) for v in values]


def test_named_examples_of_both_keys(spark):
    df = spark.createDataFrame([("Peñón  A.",), (None,), ("ÜÑÍ",)], "a string")
    got = df.select(fold_key(F.col("a")).alias("f"), normalize_key(F.col("a")).alias("n")).collect()
    assert [(r.f, r.n) for r in got] == [("peñon  a.", "penon a"), (None, ""), ("uñi", "uni")]


cents = st.integers(min_value=-(10**9), max_value=10**9)


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(min_value=-(10**12), max_value=10**12), st.integers(min_value=1, max_value=10**6)), min_size=1, max_size=50), st.sampled_from([2, 3, 10]))
def test_exact_rounded_mean_is_exact(spark, pairs, digits):
    rows = [(Decimal(s).scaleb(-digits), n) for s, n in pairs]
    # Values exactly half a cent away from a boundary, where rounding twice goes wrong.
    rows += [((Decimal(2 * k + 1) / 200) * n, n) for k, n in [(7, 3), (-12, 9), (40, 1)]]
    df = spark.createDataFrame(rows, "s decimal(34,10), n long")
    got = [r.r for r in df.select(exact_rounded_mean(F.col("s"), F.col("n"), 10).alias("r")).collect()]
    want = [(s / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for s, n in rows]
    assert got == want


def test_exact_rounded_mean_without_values_is_null(spark):
    df = spark.createDataFrame([(None, 0), (Decimal("1.5"), 0)], "s decimal(34,10), n long")
    assert [r.r for r in df.select(exact_rounded_mean(F.col("s"), F.col("n"), 10).alias("r")).collect()] == [None, None]


def test_name_variants_group_by_key(spark, data_dir):
    from hidromet.plans import inputs, maps

    folder = f"{data_dir}/odd"
    got = {r.clave: (r.variantes, r.registros, r.primera_variante, r.ultima_variante) for r in maps.borough_name_variants(spark, folder).collect()}
    want = {}
    for r in inputs.fact_rows(spark, folder).select("alcaldia").collect():
        want.setdefault(brute_key(r.alcaldia), []).append(r.alcaldia)
    assert got == {k: (len(set(v)), len(v), min(v), max(v)) for k, v in want.items()}


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(min_value=-(10**15), max_value=10**15), st.integers(min_value=1, max_value=10**5)), min_size=1, max_size=40), st.sampled_from([(2, 22), (14, 34)]))
def test_exact_rounded_mean_at_other_scales(spark, pairs, scale_precision):
    scale, precision = scale_precision
    rows = [(Decimal(s).scaleb(-scale), n) for s, n in pairs]
    # Exact half-cent means: an odd number of cents over two.
    rows += [(Decimal(2 * k + 1).scaleb(-2), 2) for k in (3, -5, 40)]
    df = spark.createDataFrame(rows, f"s decimal({precision},{scale}), n long")
    got = [r.r for r in df.select(exact_rounded_mean(F.col("s"), F.col("n"), scale).alias("r")).collect()]
    want = [(s / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for s, n in rows]
    assert got == want
