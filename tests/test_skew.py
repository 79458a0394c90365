"""A borough holding a third of all records, spread over many files."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from hidromet.plans import analytics, dashboard, reports

from helpers import as_multiset, duck_for

HOT = "Cerro Índigo"


@pytest.fixture(scope="module")
def skewed(spark, data_dir):
    src = f"{data_dir}/odd"
    folder = tempfile.mkdtemp(prefix="skew-")
    records = spark.read.parquet(f"{src}/consumo_crudo.parquet")
    n = records.count()
    # Relabel about a third of the rows (by a hash of the whole row) to one borough.
    hot = records.withColumn("alcaldia", F.when(F.abs(F.xxhash64(*records.columns)) % 3 == 0, F.lit(HOT)).otherwise(F.col("alcaldia")))
    hot.repartition(12).write.parquet(os.path.join(folder, "consumo_crudo.parquet"))
    for t in ("clima_crudo", "alcaldias_limites", "alcaldias_esperadas"):
        shutil.copy(f"{src}/{t}.parquet", os.path.join(folder, f"{t}.parquet"))
    share = spark.read.parquet(os.path.join(folder, "consumo_crudo.parquet")).where(F.col("alcaldia") == HOT).count() / n
    assert share > 0.3
    return folder


@pytest.mark.parametrize(
    "job,sql",
    [
        (reports.consumption_by_borough_period, reports.CONSUMPTION_BY_BOROUGH_PERIOD_SQL),
        (reports.top_boroughs, reports.TOP_BOROUGHS_SQL),
        (dashboard.borough_ranking, dashboard.BOROUGH_RANKING_SQL),
        (reports.borough_weather_correlation, reports.BOROUGH_WEATHER_CORRELATION_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_reports_on_a_hot_borough(spark, skewed, job, sql):
    assert as_multiset(job(spark, skewed).collect()) == as_multiset(duck_for(skewed).sql(sql).fetchall())


def test_sketches_on_a_hot_borough(spark, skewed):
    from hidromet.plans import inputs

    facts = inputs.fact_rows(spark, skewed)
    exact = {r.alcaldia: r.n for r in facts.groupBy("alcaldia").agg(F.count_distinct("colonia").alias("n")).collect()}
    approx = {r.alcaldia: r.colonias for r in analytics.approx_distinct_locations(spark, skewed).collect()}
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
    counts = {r.alcaldia: r.registros for r in analytics.approx_consumption_quantiles(spark, skewed).collect()}
    assert counts[HOT] == facts.where((F.col("alcaldia") == HOT) & F.col("consumo_total").isNotNull()).count()
