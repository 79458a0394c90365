"""Neighbourhoods compared over time and space: missing periods, seasonal shape, and clusters on the map.

A place is a borough, by its loose name key, and a neighbourhood.  Records are
summed by spelling first, so a name is keyed once and not once per record.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hidromet.functions.names import normalize_key
from hidromet.functions.periods import bimester
from hidromet.operators.analytics import period_index
from hidromet.session import shared_dir

PLACE = ["clave", "colonia"]
EARTH_KM = 6371.0


def place_sums(records: DataFrame, sums: dict[str, str]) -> DataFrame:
    """Per place the sum of each SQL expression."""
    spelled = records.groupBy("alcaldia", "colonia").agg(*[F.expr(f"sum({e})").alias(name) for name, e in sums.items()])
    return spelled.groupBy(normalize_key(F.col("alcaldia")).alias("clave"), "colonia").agg(*[F.sum(name).alias(name) for name in sums])


def reporting_gaps(records: DataFrame) -> DataFrame:
    """Runs of periods without any record of a place, after its first one.

    ``anio, bimestre`` is the first missing period and ``periodos`` the length.  A
    gap that lasts until the latest period of all records is ``abierto``.
    """
    date = F.col("fecha_referencia")
    dated = records.where("fecha_referencia IS NOT NULL AND alcaldia IS NOT NULL AND colonia IS NOT NULL")
    seen = dated.select("alcaldia", "colonia", period_index(F.year(date), bimester(date)).alias("periodo")).distinct()
    latest = seen.select(F.max("periodo")).scalar()
    keyed = seen.select(normalize_key(F.col("alcaldia")).alias("clave"), "colonia", "periodo").distinct()
    # A place has at most as many rows as the calendar has periods.
    following = F.lead("periodo").over(Window.partitionBy(*PLACE).orderBy("periodo"))
    gaps = keyed.withColumn("siguiente", following).withColumn("abierto", F.col("siguiente").isNull())
    gaps = gaps.withColumn("periodos", (F.coalesce("siguiente", latest + 1) - F.col("periodo") - 1).cast("int")).where("periodos > 0")
    first = "CAST(floor((periodo + 1) / 6) AS INT) AS anio", "CAST((periodo + 1) % 6 + 1 AS INT) AS bimestre"
    return gaps.selectExpr(*PLACE, *first, "periodos", "abierto").orderBy(*PLACE, "anio", "bimestre")


def hot_spots(records: DataFrame, km: float = 2.0) -> DataFrame:
    """Getis-Ord Gi* of each place's mean consumption: high where places of high consumption lie together.

    ``vecinos`` counts the places within ``km``, itself included.  Places are set
    on a sphere in three dimensions and compared only with those in the same or an
    adjoining cube of side ``km``; places at one point are summed before that.
    The score is NULL where all places are neighbours or all consume the same.
    """
    shared_dir(records.sparkSession)
    located = "latitud BETWEEN -90 AND 90 AND longitud IS NOT NULL"
    sums = {
        "consumo": "consumo_prom",
        "cuentas": "if(consumo_prom IS NULL, 0, 1)",
        "norte": f"if({located}, latitud, NULL)",
        "este": f"if({located}, longitud, NULL)",
        "puntos": f"if({located}, 1, 0)",
    }
    means = {"latitud": ("norte", "puntos"), "longitud": ("este", "puntos"), "consumo_promedio": ("consumo", "cuentas")}
    exprs = [f"CAST({total} AS DOUBLE) / {count} AS {name}" for name, (total, count) in means.items()]
    # One row per place, read for the overall mean and for both sides of the join.
    places = place_sums(records, sums).where("cuentas > 0 AND puntos > 0").selectExpr(*PLACE, *exprs).checkpoint()
    value = F.col("consumo_promedio")
    n, mean, spread, low, high = places.agg(F.count(value), F.avg(value), F.stddev_pop(value), F.min(value), F.max(value)).first()

    points = places.groupBy("latitud", "longitud").agg(F.count("*").alias("lugares"), F.sum(value).alias("suma"))
    axes = {
        "x": "cos(radians(latitud)) * cos(radians(longitud))",
        "y": "cos(radians(latitud)) * sin(radians(longitud))",
        "z": "sin(radians(latitud))",
    }
    points = points.selectExpr("*", *[f"{EARTH_KM} * {e} AS {a}" for a, e in axes.items()])
    cells = [f"CAST(floor({a} / {km}) AS BIGINT)" for a in axes]
    others = points.selectExpr("lugares", "suma", *[f"{a} AS {a}2" for a in axes], *[f"{c} AS c{a}" for a, c in zip(axes, cells)])
    near = points.select("latitud", "longitud", *axes, *[F.expr(c).alias(f"c{a}") for a, c in zip(axes, cells)])
    for a in axes:
        near = near.withColumn(f"c{a}", F.explode(F.sequence(F.col(f"c{a}") - 1, F.col(f"c{a}") + 1)))
    chord = 2 * EARTH_KM * math.sin(km / (2 * EARTH_KM))
    apart = " + ".join(f"({a} - {a}2) * ({a} - {a}2)" for a in axes)
    found = near.join(others, [f"c{a}" for a in axes]).where(f"{apart} <= {chord * chord!r}")
    around = found.groupBy("latitud", "longitud").agg(F.sum("lugares").alias("vecinos"), F.sum("suma").alias("suma"))

    k = F.col("vecinos").cast("double")
    scale = F.lit(spread if n > 1 and low < high else 0.0) * F.sqrt((n * k - k * k) / max(n - 1, 1))
    score = F.try_divide(F.col("suma") - k * F.lit(mean or 0.0), scale)
    return places.join(around, ["latitud", "longitud"]).select(
        *PLACE, "latitud", "longitud", "consumo_promedio", "vecinos", score.alias("puntuacion")
    ).orderBy(*PLACE)


def _nearest(centres: list[list[float]]) -> Column:
    """The squared distance ``d`` to the nearest centre and its number ``g``; of equally near ones the first."""
    options = []
    for g, centre in enumerate(centres):
        steps = [F.col("perfil")[i] - F.lit(c) for i, c in enumerate(centre)]
        options.append(F.struct(sum(s * s for s in steps).alias("d"), F.lit(g + 1).alias("g")))
    return F.array_min(F.array(*options))


def _centres(profiles: DataFrame, groups: int, tolerance: float) -> list[list[float]]:
    """Centres that are the means of the profiles nearest to them, each profile weighted by ``n``."""
    groups = min(groups, profiles.count())
    if not groups:
        return []
    centres = [profiles.agg(F.min("perfil")).first()[0]]
    while len(centres) < groups:
        centres.append(profiles.agg(F.max(F.struct(_nearest(centres)["d"], "perfil"))).first()[0][1])
    size = len(centres[0])
    sums = [F.sum(F.col("n") * F.col("perfil")[i]) for i in range(size)]
    while True:
        near = profiles.withColumn("cerca", _nearest(centres)).groupBy("cerca.g")
        rows = near.agg(F.sum("n"), F.max(F.struct("cerca.d", "perfil")), *sums).collect()  # a row per group
        means = {r[0]: [s / r[1] for s in r[3:]] for r in rows}
        # A group that lost all its profiles starts again at the profile worst served.
        worst = sorted((r[2] for r in rows), reverse=True)
        lost = [g for g in range(1, groups + 1) if g not in means]
        means |= {g: profile for g, (_, profile) in zip(lost, worst)}
        moved = [means.get(g + 1, c) for g, c in enumerate(centres)]
        if not lost and max(map(math.dist, centres, moved)) <= tolerance:
            return centres
        centres = moved


def demand_profiles(facts: DataFrame, groups: int = 4, tolerance: float = 1e-9) -> DataFrame:
    """Each place's share of consumption per bimester, ``b1`` to ``b6``, and its group of similar places.

    Places without positive consumption have no share and are left out.  Groups are
    found by k-means, repeated until no centre moves, so every place is in the
    group whose mean is nearest.  Fewer different profiles than ``groups`` get one
    group each.
    """
    shared_dir(facts.sparkSession)
    names = [f"b{b}" for b in range(1, 7)]
    sums = {"total": "consumo_total"} | {name: f"if(bimestre = {name[1]}, consumo_total, 0)" for name in names}
    shares = [f"coalesce(CAST({name} AS DOUBLE) / CAST(total AS DOUBLE), 0D) AS {name}" for name in names]
    rows = place_sums(facts, sums).where("total > 0").selectExpr(*PLACE, *shares)
    # Rounded, so that equal shares of different totals are one profile.
    rows = rows.withColumn("perfil", F.array(*[F.round(name, 12) for name in names])).checkpoint()
    profiles = rows.groupBy("perfil").agg(F.count("*").alias("n")).checkpoint()
    centres = _centres(profiles, groups, tolerance)
    group = _nearest(centres)["g"] if centres else F.lit(None).cast("int")
    return rows.select(*PLACE, *names, group.alias("grupo")).orderBy(*PLACE)
