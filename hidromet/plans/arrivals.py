"""Reports on deliveries: consumption records with their arrival, corrections included.

``consumo_entregas`` holds a row per delivery.  Rows reduce to one per date, or
one per record and month, before any window, so no window sees more rows than
the calendar has dates or months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hidromet.functions.periods import with_period
from hidromet.plans import inputs
from hidromet.sources.tables import read_table

PERIOD = ["anio", "bimestre"]


def late_arrivals_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Per period, how many deliveries came after one of a later period, and how late at most.

    ``atraso_max_dias`` counts from a late row's date to the latest date that had arrived before it.
    """
    rows = read_table(spark, folder, inputs.DELIVERY_TABLE).where("llegada IS NOT NULL AND fecha_referencia IS NOT NULL")
    rows = with_period(rows.select("llegada", "fecha_referencia", "consumo_total"), "fecha_referencia")
    dates = rows.groupBy("fecha_referencia", *PERIOD).agg(F.min("llegada").alias("first"), F.max("llegada").alias("last"))

    later = Window.orderBy(F.desc("anio"), F.desc("bimestre")).rowsBetween(Window.unboundedPreceding, -1)
    limits = dates.groupBy(*PERIOD).agg(F.min("first").alias("first"))
    limits = limits.select(*PERIOD, F.min("first").over(later).alias("limit"))
    late = F.col("llegada") > F.col("limit")
    counts = rows.join(limits, PERIOD).groupBy(*PERIOD).agg(
        F.count("*").alias("registros"),
        F.count_if(late).alias("tardios"),
        F.coalesce(F.sum(F.when(late, F.col("consumo_total"))), F.lit(0)).cast("double").alias("consumo_tardio"),
    )

    # A date's last delivery has the longest delay, as more dates had arrived by then.
    times = dates.select(F.col("first").alias("last"), F.col("fecha_referencia").alias("arrived"))
    times = times.unionByName(dates.select("last"), allowMissingColumns=True).groupBy("last").agg(F.max("arrived").alias("arrived"))
    before = Window.orderBy("last").rowsBetween(Window.unboundedPreceding, -1)
    delays = dates.join(times.select("last", F.max("arrived").over(before).alias("newest")), "last").join(limits, PERIOD)
    delays = delays.where(F.col("last") > F.col("limit")).groupBy(*PERIOD)
    delays = delays.agg(F.max(F.datediff("newest", "fecha_referencia")).alias("atraso_max_dias"))
    return counts.join(delays, PERIOD, "left").orderBy(*PERIOD)


LATE_ARRIVALS_BY_PERIOD_SQL = """WITH e AS (
    SELECT *, year(fecha_referencia)::INT AS anio, ((month(fecha_referencia) + 1) // 2)::INT AS bimestre
    FROM consumo_entregas WHERE llegada IS NOT NULL AND fecha_referencia IS NOT NULL
), x AS (
    SELECT e.*, (SELECT min(o.llegada) FROM e o WHERE (o.anio, o.bimestre) > (e.anio, e.bimestre)) < llegada AS tarde,
           max(fecha_referencia) OVER (ORDER BY llegada RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS nueva
    FROM e
)
SELECT anio, bimestre, count(*), count(*) FILTER (tarde), coalesce(sum(consumo_total) FILTER (tarde), 0)::DOUBLE,
       max(nueva - fecha_referencia) FILTER (tarde)
FROM x GROUP BY ALL ORDER BY anio, bimestre"""


def period_totals_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Per period and month, the period's total by the record versions that had arrived at the month's end."""
    rows = read_table(spark, folder, inputs.DELIVERY_TABLE).where("llegada IS NOT NULL AND id_registro IS NOT NULL")
    rows = rows.withColumn("mes", F.trunc(F.to_date("llegada"), "month"))
    version = F.struct("llegada", "id_entrega", "fecha_referencia", "anulado", "consumo_total")
    versions = rows.groupBy("id_registro", "mes").agg(F.max(version).alias("v"))
    following = F.lead("mes").over(Window.partitionBy("id_registro").orderBy("mes"))
    versions = versions.select("mes", following.alias("until"), "v.fecha_referencia", "v.anulado", "v.consumo_total")
    valid = with_period(versions.where("fecha_referencia IS NOT NULL AND NOT coalesce(anulado, false)"), "fecha_referencia")
    begun = valid.select(*PERIOD, "mes", F.lit(1).alias("n"), F.col("consumo_total").alias("total"))
    ended = valid.where("until IS NOT NULL").select(*PERIOD, F.col("until").alias("mes"), F.lit(-1), -F.col("consumo_total"))
    changes = begun.union(ended).groupBy(*PERIOD, "mes").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    starts = with_period(rows.where("fecha_referencia IS NOT NULL"), "fecha_referencia").groupBy(*PERIOD).agg(F.min("mes").alias("start"))
    end = rows.agg(F.max("mes").alias("end"))
    months = starts.join(F.broadcast(end)).select(*PERIOD, F.explode(F.expr("sequence(start, end, interval 1 month)")).alias("mes"))
    by_month = Window.partitionBy(*PERIOD).orderBy("mes")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    known = months.join(changes, [*PERIOD, "mes"], "left").select(
        *PERIOD,
        "mes",
        F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("registros"),
        F.round(F.coalesce(F.sum("total").over(so_far), F.lit(0)), 2).cast("decimal(38,2)").alias("total_agua"),
    )
    change = (F.col("total_agua") - F.lag("total_agua").over(by_month)).cast("decimal(38,2)")
    return known.withColumn("cambio", change).orderBy(*PERIOD, "mes")


PERIOD_TOTALS_AS_KNOWN_SQL = """WITH e AS (
    SELECT *, year(fecha_referencia)::INT AS anio, ((month(fecha_referencia) + 1) // 2)::INT AS bimestre,
           date_trunc('month', llegada)::DATE AS m
    FROM consumo_entregas WHERE llegada IS NOT NULL AND id_registro IS NOT NULL
), meses AS (
    SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS mes FROM e
), vigente AS (
    SELECT mes, e.* FROM meses JOIN e ON m <= mes
    QUALIFY row_number() OVER (PARTITION BY mes, id_registro ORDER BY llegada DESC, id_entrega DESC) = 1
), t AS (
    SELECT anio, bimestre, mes, count(*) AS n, sum(consumo_total) AS total
    FROM vigente WHERE fecha_referencia IS NOT NULL AND anulado IS DISTINCT FROM true GROUP BY ALL
), p AS (SELECT anio, bimestre, min(m) AS desde FROM e WHERE fecha_referencia IS NOT NULL GROUP BY ALL
), r AS (
    SELECT anio, bimestre, mes, coalesce(n, 0) AS registros, round(coalesce(total, 0), 2)::DECIMAL(38,2) AS total_agua
    FROM p JOIN meses ON mes >= desde LEFT JOIN t USING (anio, bimestre, mes)
)
SELECT *, total_agua - lag(total_agua) OVER (PARTITION BY anio, bimestre ORDER BY mes) FROM r ORDER BY anio, bimestre, mes"""


__all__ = [
    "LATE_ARRIVALS_BY_PERIOD_SQL",
    "PERIOD_TOTALS_AS_KNOWN_SQL",
    "late_arrivals_by_period",
    "period_totals_as_known",
]
