"""Helpers shared by the tests: DuckDB views over a table folder and order-free row comparison."""

import math
import os

import duckdb

RAW_TABLES = ["consumo_crudo", "clima_crudo", "consumo_entregas", "alcaldias_limites", "alcaldias_esperadas", "ubicacion_previa"]


def duck_for(folder: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if hasattr(v, "as_tuple"):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def as_multiset(rows, digits: int = 6):
    return sorted((tuple(norm(x, digits) for x in r) for r in rows), key=repr)
