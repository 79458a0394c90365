"""Neighbourhoods whose consumption departs from their own past and from their peers.

A neighbourhood's mean consumption per account is set against the median of its
peers, those of the same development class in the same period, which takes out
season and weather.  How far the logarithm of that ratio lies above the median of
the neighbourhood's earlier ratios, in units of their usual spread, is its score.
Medians keep an earlier leak or a typing error from hiding or raising a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACE = ["alcaldia", "colonia", "indice_des"]
PERIOD = ["anio", "bimestre"]
# Scales a median absolute deviation to the standard deviation of normal values.
NORMAL = 1.4826


def leak_suspects(facts: DataFrame, score: float = 5.0, rise: float = 0.25, history: int = 6, peers: int = 5, spread: float = 0.05) -> DataFrame:
    """Places and periods with a ``puntaje`` of at least ``score`` and consumption at least ``rise`` above what was expected.

    ``facts`` has the fact columns.  A period is judged only with ``history``
    earlier periods of the place and ``peers`` places to compare.  ``spread`` is the
    least spread assumed, so that a steady past doesn't make small changes suspicious.
    ``esperado`` is what the place's past and this period's peers suggest.
    """
    used = facts.where("consumo_prom > 0").groupBy(*PLACE, *PERIOD).agg(F.avg(F.col("consumo_prom").cast("double")).alias("consumo"))
    typical = used.groupBy("indice_des", *PERIOD).agg(F.expr("percentile(ln(consumo), 0.5) AS tipico"), F.expr("count(*) AS pares"))
    # A row per class and period, so every task gets them all and no class is gathered in one.
    ratios = used.join(F.broadcast(typical), ["indice_des", *PERIOD]).where(F.col("pares") > peers).withColumn("razon", F.expr("ln(consumo) - tipico"))
    # A place has at most as many rows as the calendar has periods.
    before = Window.partitionBy(*PLACE).orderBy(*PERIOD).rowsBetween(Window.unboundedPreceding, -1)
    past = ratios.withColumn("pasado", F.collect_list("razon").over(before)).where(F.size("pasado") >= history)
    middle = "(get(sort_array({0}), cast((size({0}) - 1) / 2 as int)) + get(sort_array({0}), cast(size({0}) / 2 as int))) / 2"
    # Exploded from one element, so that it is calculated once and not again for each past ratio.
    past = past.select("*", F.explode(F.array(F.expr(middle.format("pasado")))).alias("centro")).withColumn("desvios", F.expr("transform(pasado, x -> abs(x - centro))"))
    scored = past.withColumn("puntaje", F.expr(f"(razon - centro) / greatest({NORMAL} * {middle.format('desvios')}, {spread})"))
    return scored.withColumn("esperado", F.expr("exp(tipico + centro)")).where(
        (F.col("puntaje") >= score) & (F.col("consumo") >= (1 + rise) * F.col("esperado"))
    ).select(*PERIOD, *PLACE, "consumo", "esperado", "puntaje").orderBy(F.desc("puntaje"), *PERIOD, *PLACE)
