"""Data-quality checks of a warehouse build.

Parquet tables enforce no key, uniqueness, range or foreign-key rule, so these
checks supply the guarantees before a build is published.  Each check is a
DataFrame of counts or offending keys; the ``require_*`` gates collect only
that small result and raise ``QualityError``.

Uniqueness is checked with grouped counts (partial aggregation, so a key held
by a third of all rows still combines on the map side), and the ids of facts
by bitmaps.  Foreign keys are checked by joins whose kind Spark chooses.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hidromet.functions.names import fold_key
from hidromet.schemas import MAX_LEN_DEV_INDEX, MAX_LEN_PLACE
from hidromet.session import together


class QualityError(RuntimeError):
    """A check failed; the build must not be published."""


def _any(rules: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(r, F.lit(False)) for r in rules])


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``tabla, registros`` for each named table, in the given order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("registros")).select(F.lit(i).alias("_orden"), F.lit(name).alias("tabla"), "registros")
        for i, (name, df) in enumerate(tables.items())
    ]
    return reduce(DataFrame.unionByName, parts).orderBy("_orden").drop("_orden")


def fact_counts(fact_consumption: DataFrame, fact_weather: DataFrame) -> DataFrame:
    """Row counts of the two fact tables, consumption first."""
    return table_row_counts({"fact_consumo_agua": fact_consumption, "fact_clima": fact_weather})


def require_not_empty(counts: DataFrame) -> None:
    """Raise when a fact table is empty, naming the first empty one in order."""
    for row in counts.collect():
        if not row["registros"]:
            raise QualityError(f"{row['tabla']} is empty; the load stops and publishes nothing")


def check_duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys occurring more than once, with their count ``duplicados``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("duplicados")).where(F.col("duplicados") > 1)


def orphan_facts(fact: DataFrame, dim_time: DataFrame, dim_location: DataFrame, dim_dev_index: DataFrame) -> DataFrame:
    """``hechos_agua_huerfanos``: fact rows missing any of their three dimension rows, each counted once."""
    flagged = _with_presence(fact, [
        (dim_time, "id_tiempo", "_t"),
        (dim_location, "id_ubicacion", "_u"),
        (dim_dev_index, "id_indice_des", "_i"),
    ])
    missing = F.col("_t").isNull() | F.col("_u").isNull() | F.col("_i").isNull()
    return flagged.agg(F.count_if(missing).alias("hechos_agua_huerfanos"))


def _with_presence(fact: DataFrame, dims: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Left-join a presence flag per dimension key (distinct keys, so no fact row repeats)."""
    out = fact
    for dim, key, flag in dims:
        present = dim.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
        out = out.join(present, key, "left")
    return out


def missing_expected(expected: DataFrame, present_names: DataFrame) -> DataFrame:
    """``alcaldia_sin_datos``: expected names whose validation key matches no present name, sorted."""
    have = present_names.select("alcaldia").distinct().select(fold_key(F.col("alcaldia")).alias("clave")).where(F.col("clave").isNotNull()).distinct()
    want = expected.select("alcaldia").distinct().withColumn("clave", fold_key(F.col("alcaldia")))
    return (
        want.join(have, "clave", "left_anti")
        .select(F.col("alcaldia").alias("alcaldia_sin_datos"))
        .orderBy("alcaldia_sin_datos")
    )


def count_violations(df: DataFrame, id_col: str, row_rules: list[Column], unique_keys: list[list[str]] | None = None) -> DataFrame:
    """Number of rows breaking any rule: a row rule, a repeated ``id_col``, or a repeated unique key.

    Extra unique keys are flagged with a window count per key (dimensions only).
    Ids are counted by bitmaps over ranges of 32768, so a table with unique ids
    moves one row per range and task; ids are compared singly only in ranges
    that hold fewer distinct ids than rows.
    """
    flagged = df.withColumn("_row_bad", _any(row_rules) if row_rules else F.lit(False))
    for i, keys in enumerate(unique_keys or []):
        dup = F.count(F.lit(1)).over(Window.partitionBy(*keys)) > 1
        null_key = _any([F.col(k).isNull() for k in keys])
        flagged = flagged.withColumn("_row_bad", F.col("_row_bad") | (dup & ~null_key))
    flagged = flagged.select(F.col(id_col).cast("long").alias("_id"), "_row_bad").withColumn("_range", F.bitmap_bucket_number("_id"))
    ranges = flagged.groupBy("_range").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("_row_bad").alias("_bad"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("_id"))).alias("_distinct"),
    )
    single = F.col("_range").isNotNull() & (F.col("_n") == F.col("_distinct"))
    sums = ranges.agg(
        F.sum(F.when(single, F.col("_bad")).when(F.col("_range").isNull(), F.col("_n"))).alias("bad"),
        F.count_if(F.col("_range").isNotNull() & ~single).alias("open"),
    ).first()
    total = F.lit(sums["bad"] or 0)
    if not sums["open"]:
        return df.sparkSession.range(1).select(total.cast("long").alias("violaciones"))
    per_id = flagged.join(ranges.where(~single).select("_range"), "_range").groupBy("_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_row_bad").alias("_bad")
    )
    bad = F.when(F.col("_n") > 1, F.col("_n")).otherwise(F.col("_bad"))
    return per_id.agg((total + F.coalesce(F.sum(bad), F.lit(0))).cast("long").alias("violaciones"))


def constraint_violations(wh: dict[str, DataFrame]) -> DataFrame:
    """``tabla, violaciones`` for the five warehouse tables; a correct build gives 0 everywhere."""
    t = wh["dim_tiempo"]
    u = wh["dim_ubicacion"]
    i = wh["dim_indice_des"]
    fc = wh["fact_consumo_agua"]
    fw = wh["fact_clima"]

    def nulls(*cols):
        return [F.col(c).isNull() for c in cols]

    time_rules = nulls("id_tiempo", "fecha", "anio", "mes", "dia", "bimestre") + [
        ~F.col("mes").between(1, 12),
        ~F.col("dia").between(1, 31),
        ~F.col("bimestre").between(1, 6),
    ]
    loc_rules = nulls("id_ubicacion", "alcaldia", "colonia") + [
        F.length("alcaldia") > MAX_LEN_PLACE,
        F.length("colonia") > MAX_LEN_PLACE,
    ]
    dev_rules = nulls("id_indice_des", "indice_des") + [F.length("indice_des") > MAX_LEN_DEV_INDEX]

    fc_flagged = _with_presence(fc, [(t, "id_tiempo", "_t"), (u, "id_ubicacion", "_u"), (i, "id_indice_des", "_i")])
    fc_rules = nulls("id_fact", "id_tiempo", "id_ubicacion", "id_indice_des") + [
        F.col("_t").isNull(),
        F.col("_u").isNull(),
        F.col("_i").isNull(),
    ]
    fw_flagged = _with_presence(fw, [(t, "id_tiempo", "_t")])
    fw_rules = nulls("id_fact_clima", "id_tiempo") + [F.col("_t").isNull()]

    counted = {
        "dim_tiempo": partial(count_violations, t, "id_tiempo", time_rules, [["fecha"]]),
        "dim_ubicacion": partial(count_violations, u, "id_ubicacion", loc_rules, [["alcaldia", "colonia"]]),
        "dim_indice_des": partial(count_violations, i, "id_indice_des", dev_rules, [["indice_des"]]),
        "fact_consumo_agua": partial(count_violations, fc_flagged, "id_fact", fc_rules),
        "fact_clima": partial(count_violations, fw_flagged, "id_fact_clima", fw_rules, [["id_tiempo"]]),
    }
    return reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("tabla"), "violaciones") for name, df in zip(counted, together(*counted.values()))],
    )


def require_no_violations(violations: DataFrame) -> None:
    """Raise when any table breaks a rule."""
    broken = {r["tabla"]: r["violaciones"] for r in violations.collect() if r["violaciones"]}
    if broken:
        raise QualityError(f"constraint violations {broken}; the build is not published")
