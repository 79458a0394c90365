"""Records placed in polygons, against testing every point with every polygon."""

import random
from collections import Counter

from hidromet.functions.names import normalize_key_py
from hidromet.operators.maps import locate_points
from hidromet.plans import maps
from hidromet.sources.tables import read_table

FEATURES = "posicion int, nombre string, coordenadas array<array<array<double>>>"


def contains(ring, x, y):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def first_polygon(features, x, y):
    return next(((p, n) for p, n, rings in features if rings and contains(rings[0], x, y)), (None, None))


def star(rng, x, y, points):
    """A ring with notches around a centre, wider than a band."""
    from math import cos, pi, sin

    return [[x + r * cos(2 * pi * k / points), y + r * sin(2 * pi * k / points)] for k in range(points) for r in [rng.uniform(0.002, 0.05)]]


def test_points_equal_a_full_comparison(spark):
    rng = random.Random(7)
    features = [(k, f"b{k}", [star(rng, rng.uniform(-0.05, 0.05), rng.uniform(-0.05, 0.05), 40)]) for k in range(8)]
    features += [(8, None, None), (9, "hole only", []), (10, "square", [[[0.2, 0.2], [0.3, 0.2], [0.3, 0.3], [0.2, 0.3], [0.2, 0.2]]])]
    points = [(rng.uniform(-0.12, 0.12), rng.uniform(-0.12, 0.12)) for _ in range(2000)] + [(0.25, 0.25), (1e13, -1e13), (0.25, 0.35)]
    got = locate_points(spark.createDataFrame(points, "longitud double, latitud double"), spark.createDataFrame(features, FEATURES)).collect()
    assert len(got) == len(points)
    assert all((r.posicion, r.nombre) == first_polygon(features, r.longitud, r.latitud) for r in got)
    assert len({r.posicion for r in got}) > 8


def test_audit_counts_every_record_with_coordinates(spark, data_dir):
    folder = f"{data_dir}/odd"
    features = [(r.posicion, r.nombre, r.coordenadas) for r in maps.read_boundaries(spark, folder).collect()]
    want = Counter()
    for r in read_table(spark, folder, "consumo_crudo").where("latitud IS NOT NULL AND longitud IS NOT NULL").collect():
        key, (position, name) = normalize_key_py(r.alcaldia), first_polygon(features, float(r.longitud), float(r.latitud))
        want[key, position, name, key != "" and position is not None and key == normalize_key_py(name)] += 1
    got = {(r.clave, r.posicion, r.nombre, r.coincide): r.registros for r in maps.borough_location_audit(spark, folder).collect()}
    assert got == want and any(k[3] for k in want) and any(k[1] is None for k in want)
