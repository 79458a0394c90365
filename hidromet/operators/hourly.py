"""An hourly weather series without gaps, from readings taken at any time.

Readings are first brought together by hour.  Everything that looks at the hours
before or after then works on these rows, whose number follows the calendar and
not the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds
# What the feed writes for a failed temperature sensor.
SENSOR_ERRORS = "(999.9, -99.9)"
MICROS = """unix_date(CAST(fecha_hora AS DATE)) * 86400000000 + hour(fecha_hora) * 3600000000
    + minute(fecha_hora) * 60000000L + CAST(extract(SECOND FROM fecha_hora) * 1000000 AS BIGINT)"""


def hourly_weather(readings: DataFrame) -> DataFrame:
    """Temperature and humidity at every full hour, and the rain until the next one.

    Values lie on a straight line between the nearest readings before and after the
    hour, NULL if one side has none.  Rain is spread evenly over the time since the
    previous reading; that of the first reading has no known start and is left out.
    Repeated rows count once, sensor errors are ignored, and readings of one time are
    averaged, their rain added up.
    """
    valid = [
        f"if(temperatura IN {SENSOR_ERRORS}, NULL, temperatura) AS temperatura",
        "if(humedad_relativa BETWEEN 0 AND 100, humedad_relativa, NULL) AS humedad",
        "if(lluvia >= 0, lluvia, 0) AS lluvia",
    ]
    columns = ["fecha_hora", "temperatura", "humedad_relativa", "lluvia"]
    rows = readings.where("fecha_hora IS NOT NULL").select(*columns).distinct().selectExpr(f"{MICROS} AS t", *valid)
    times = rows.groupBy("t").agg(
        F.avg("temperatura").cast("double").alias("temperatura"), F.avg("humedad").alias("humedad"), F.sum("lluvia").alias("lluvia")
    )
    ends = []
    for c in ("temperatura", "humedad"):
        known = F.when(F.col(c).isNotNull(), F.struct("t", F.col(c).alias("v")))
        ends += [F.min(known).alias(f"{c}_1"), F.max(known).alias(f"{c}_2")]
    hours = times.groupBy(F.expr(f"(t - pmod(t, {HOUR})) div {HOUR}").alias("h")).agg(
        F.min("t").alias("t1"), F.max("t").alias("t2"), F.min_by("lluvia", "t").alias("r1"), F.sum("lluvia").alias("r"), *ends
    )

    order = Window.orderBy("h")
    before, upto = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, 0)
    # Looking ahead is looking back in reverse order, which takes one step per hour.
    back = Window.orderBy(F.desc("h"))
    since, after = back.rowsBetween(Window.unboundedPreceding, 0), back.rowsBetween(Window.unboundedPreceding, -1)
    around = {"t0": F.lag("t2").over(order), "h3": F.lead("h").over(order), "t3": F.lead("t1").over(order), "r3": F.lead("r1").over(order)}
    for c in ("temperatura", "humedad"):
        around |= {
            f"{c}_before": F.last(f"{c}_2", ignorenulls=True).over(before),
            f"{c}_upto": F.last(f"{c}_2", ignorenulls=True).over(upto),
            f"{c}_since": F.last(f"{c}_1", ignorenulls=True).over(since),
            f"{c}_after": F.last(f"{c}_1", ignorenulls=True).over(after),
        }
    # Hours without readings follow from the last hour that has some.
    every = hours.withColumns(around).withColumn("hh", F.explode(F.expr("sequence(h, coalesce(h3 - 1, h))"))).withColumn("start", F.col("hh") * HOUR)

    def level(c: str) -> str:
        a = f"if(hh > h, {c}_upto, if({c}_1.t = start, {c}_1, {c}_before))"
        b = f"if(hh > h, {c}_after, {c}_since)"
        return f"CASE WHEN {a}.t = {b}.t THEN {a}.v ELSE {a}.v + ({b}.v - {a}.v) * (start - {a}.t) / ({b}.t - {a}.t) END AS {c}"

    own = "CAST(r - r1 AS DOUBLE) + coalesce(CAST(r1 AS DOUBLE) * (t1 - start) / (t1 - t0), 0D)"
    coming = f"coalesce(CAST(r3 AS DOUBLE) * (start + {HOUR} - greatest(start, t2)) / (t3 - t2), 0D)"
    return every.selectExpr(
        "TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, CAST(hh AS INT)) AS hora",
        level("temperatura"),
        level("humedad"),
        f"if(hh > h, 0D, {own}) + {coming} AS lluvia",
    ).orderBy("hora")
