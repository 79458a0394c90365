"""Map data: boundary polygons matched to the borough ranking by a loose name key, and to coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hidromet.functions.names import normalize_key
from hidromet.operators.rankings import intensity_class, with_share_of_max

# Polygons are cut into bands of this share of a degree of latitude (about 550 m).
BANDS_PER_DEGREE = 200


def keyed_ranking(ranking: DataFrame) -> DataFrame:
    """One ranking row per name key: when several boroughs share a key, the later-ranked wins."""
    shared = with_share_of_max(ranking)
    row = F.struct("alcaldia", "total_agua", "consumo_promedio", "ranking", "maximo")
    return (
        shared.withColumn("clave", normalize_key(F.col("alcaldia")))
        .groupBy("clave")
        .agg(F.max_by(row, F.col("ranking")).alias("r"))
        .select("clave", "r.*")
    )


def join_boundaries(features: DataFrame, ranking: DataFrame) -> DataFrame:
    """Every feature with the matched borough's figures; unmatched polygons keep NULLs.

    Output: ``posicion, nombre, clave, alcaldia, total_agua, consumo_promedio,
    ranking`` plus ``coordenadas`` and ``maximo`` for map layers.
    """
    keyed = features.withColumn("clave", normalize_key(F.col("nombre")))
    return keyed.join(keyed_ranking(ranking), "clave", "left")


def borough_map_layer(features: DataFrame, ranking: DataFrame) -> DataFrame:
    """Map-ready rows: polygon, matched total and rank, and intensity class."""
    joined = join_boundaries(features, ranking)
    return joined.select(
        "posicion",
        "nombre",
        "coordenadas",
        "total_agua",
        "ranking",
        intensity_class(F.col("total_agua"), F.col("maximo")).alias("clase"),
    ).orderBy("posicion")


def lookup_borough(ranking: DataFrame, name: str) -> DataFrame:
    """The ranking row, smallest rank first, whose name key equals ``name``'s; none for an empty key."""
    wanted = normalize_key(F.lit(name))
    hits = ranking.where((normalize_key(F.col("alcaldia")) == wanted) & (wanted != F.lit("")))
    return hits.orderBy("ranking").limit(1)


def polygon_bands(features: DataFrame, bands_per_degree: int = BANDS_PER_DEGREE) -> DataFrame:
    """An index over polygons: for each band of latitude, the polygons that reach into it.

    Output: ``franja`` (the band's number) and ``poligonos``, ordered by
    ``posicion``; each has its ``posicion``, ``nombre``, western and eastern end
    in the band, and only those edges of its first ring that touch the band.
    """
    rings = features.selectExpr("posicion", "nombre", "filter(get(coordenadas, 0), p -> get(p, 0) IS NOT NULL AND get(p, 1) IS NOT NULL) AS p")
    edges = rings.where("size(p) > 2").selectExpr(
        "posicion",
        "nombre",
        "inline(transform(p, (a, i) -> named_struct('x1', a[0], 'y1', a[1], 'x2', p[(i + 1) % size(p)][0], 'y2', p[(i + 1) % size(p)][1])))",
    )
    # A level edge never crosses the level line from a point to the east.
    placed = edges.where("y1 <> y2").withColumn(
        "franja",
        F.expr(f"explode(sequence(floor(least(y1, y2) * {bands_per_degree}), floor(greatest(y1, y2) * {bands_per_degree})))"),
    )
    parts = placed.groupBy("franja", "posicion", "nombre").agg(
        F.expr("min(least(x1, x2)) AS oeste"), F.expr("max(greatest(x1, x2)) AS este"), F.expr("collect_list(struct(x1, y1, x2, y2)) AS lados")
    )
    return parts.groupBy("franja").agg(F.expr("array_sort(collect_list(struct(posicion, nombre, oeste, este, lados))) AS poligonos"))


def locate_points(points: DataFrame, features: DataFrame, x: str = "longitud", y: str = "latitud", bands_per_degree: int = BANDS_PER_DEGREE) -> DataFrame:
    """Add ``posicion`` and ``nombre`` of the first polygon that contains each point, NULL if none does.

    A point is compared only with the polygons of its band that reach from west
    to east of it.  It lies inside if a line to the east crosses an odd number
    of edges; a point on an edge may count either way.
    """
    index = polygon_bands(features, bands_per_degree)
    placed = points.withColumn("x_", F.col(x).cast("double")).withColumn("y_", F.col(y).cast("double"))
    crossed = "(e.y1 > y_) <> (e.y2 > y_) AND x_ < e.x1 + (y_ - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)"
    inside = f"filter(poligonos, g -> x_ >= g.oeste AND x_ <= g.este AND size(filter(g.lados, e -> {crossed})) % 2 = 1)"
    found = placed.withColumn("franja", F.expr(f"floor(y_ * {bands_per_degree})")).join(index, "franja", "left")
    found = found.withColumn("poligono", F.expr(f"get({inside}, 0)"))
    return found.select(*points.columns, F.col("poligono.posicion").alias("posicion"), F.col("poligono.nombre").alias("nombre"))


def audit_locations(records: DataFrame, features: DataFrame) -> DataFrame:
    """Count records by the borough they name and the polygon that holds their coordinates."""
    placed = records.where("latitud IS NOT NULL AND longitud IS NOT NULL").select("alcaldia", "latitud", "longitud")
    # Names are keyed after counting, once per spelling instead of once per record.
    counts = locate_points(placed, features).groupBy("alcaldia", "posicion", "nombre").agg(F.expr("count(*) AS n"))
    keyed = counts.groupBy(normalize_key(F.col("alcaldia")).alias("clave"), "posicion", "nombre").agg(F.sum("n").alias("registros"))
    agrees = (F.col("clave") != "") & F.col("posicion").isNotNull() & (F.col("clave") == normalize_key(F.col("nombre")))
    return keyed.withColumn("coincide", agrees).orderBy("clave", "posicion")
