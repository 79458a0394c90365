"""The consumption fact, appended from records that arrive as a stream.

Each micro-batch finds the rows of all three dimensions in one grouping-sets
pass, adds those it sees for the first time (insert-only, keyed after the
largest stored key), then appends its records with all four natural keys as
facts carrying the stored surrogate keys.  Everything a batch writes goes to folders named by its batch id and
written with ``overwrite``, and a batch reads only what earlier batches
wrote, so a batch replayed after a restart reproduces the same keys and rows:
nothing is lost and nothing doubles.

Fact rows are keyed by ``(batch_id, id_fact)``: ``id_fact`` is unique within
its batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hidromet.operators.dimensions import dimension_candidate_rows, insert_if_absent, time_attributes
from hidromet.operators.facts import FACT_COLUMNS, accepted_consumption
from hidromet.schemas import (
    CONSUMPTION_STAGING,
    DIM_INDICE_DES,
    DIM_TIEMPO,
    DIM_UBICACION,
    FACT_CONSUMO_AGUA,
    MEASURES,
    WEATHER_STAGING,
)
from hidromet.sources import files
from hidromet.sources.sinks import cast_to

DIMENSIONS = {
    "dim_tiempo": (DIM_TIEMPO, ["fecha"], "id_tiempo"),
    "dim_ubicacion": (DIM_UBICACION, ["alcaldia", "colonia"], "id_ubicacion"),
    "dim_indice_des": (DIM_INDICE_DES, ["indice_des"], "id_indice_des"),
}


def records_stream(spark: SparkSession, path: str, bytes_per_batch: str | None = None) -> DataFrame:
    """Consumption records read as a stream from the files under ``path``, oldest first.

    A batch takes every file that has arrived, or about ``bytes_per_batch`` of them.
    """
    reader = spark.readStream.schema(CONSUMPTION_STAGING)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(path)


def _stored(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame:
    """Rows of a batch-partitioned table written by batches before ``before``."""
    if not files.exists(spark, path) or not files.child_names(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.option("basePath", path).parquet(f"{path}/batch_id=*")
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def incoming_dimensions(candidates: DataFrame) -> dict[str, DataFrame]:
    """The batch's rows of each dimension, cut from one grouping-sets pass."""

    def part(name: str) -> DataFrame:
        return candidates.where(F.col("conjunto") == name)

    return {
        "dim_tiempo": time_attributes(part("fecha").select("fecha")),
        "dim_ubicacion": part("ubicacion").select("alcaldia", "colonia", "latitud", "longitud"),
        "dim_indice_des": part("indice").select("indice_des"),
    }


def append_batch(table: str):
    """``foreachBatch`` function: grow the dimensions, then append the batch's facts."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # One pass over the batch finds the rows of all three dimensions; the
        # result is small (bounded by the batch's distinct keys) and kept.
        no_weather = spark.createDataFrame([], WEATHER_STAGING)
        candidates = dimension_candidate_rows(batch, no_weather).persist()
        incoming = incoming_dimensions(candidates)
        dims = {}
        for name, (schema, keys, id_col) in DIMENSIONS.items():
            path = f"{table}/{name}"
            existing = _stored(spark, path, schema, before=batch_id)
            added = insert_if_absent(existing, incoming[name], keys, id_col)
            cast_to(added, schema).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
            dims[name] = _stored(spark, path, schema, before=batch_id + 1)
        candidates.unpersist()
        t = dims["dim_tiempo"].select("id_tiempo", "fecha")
        u = dims["dim_ubicacion"].select("id_ubicacion", "alcaldia", "colonia")
        i = dims["dim_indice_des"].select("id_indice_des", "indice_des")
        facts = accepted_consumption(batch).join(t, "fecha").join(u, ["alcaldia", "colonia"]).join(i, "indice_des").select(
            F.monotonically_increasing_id().alias("id_fact"), "id_tiempo", "id_ubicacion", "id_indice_des", *MEASURES
        )
        facts.write.mode("overwrite").parquet(f"{table}/fact_consumo_agua/batch_id={batch_id}")

    return apply


def run_consumption_facts(records: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Process every available record; returns the stored facts by natural keys."""
    query = (
        records.writeStream.foreachBatch(append_batch(table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stored_facts(records.sparkSession, table)


def stored_facts(spark: SparkSession, table: str) -> DataFrame:
    """The stored fact rows shown by natural keys: ``fecha, alcaldia, colonia, indice_des`` and measures."""
    fact_path = f"{table}/fact_consumo_agua"
    if not files.exists(spark, fact_path):
        fact = spark.createDataFrame([], FACT_CONSUMO_AGUA)
    else:
        fact = spark.read.option("basePath", fact_path).parquet(f"{fact_path}/batch_id=*")
    dims = {name: _stored(spark, f"{table}/{name}", schema) for name, (schema, _, _) in DIMENSIONS.items()}
    t = dims["dim_tiempo"].select("id_tiempo", "fecha")
    u = dims["dim_ubicacion"].select("id_ubicacion", "alcaldia", "colonia")
    i = dims["dim_indice_des"].select("id_indice_des", "indice_des")
    rows = fact.join(t, "id_tiempo").join(u, "id_ubicacion").join(i, "id_indice_des")
    cols = [c for c in FACT_COLUMNS if c not in ("anio", "bimestre")]
    return rows.select(*cols)
