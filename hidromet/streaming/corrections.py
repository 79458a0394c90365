"""The current state of every consumption record, and its period totals, from streamed deliveries.

A record can be delivered again with other figures, in another period, or to
withdraw it.  Its current version is the one that arrived last, whatever order
the deliveries are read in.  The stored table keeps that version of every record,
withdrawn ones too, so that an older version read later cannot revive them.

Taking the latest version gives the same result in any order and any number of
times.  So the table needs no other state, and a batch replayed after a restart
changes nothing.  A stored table and the stream's checkpoint belong together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hidromet.functions.measures import exact_rounded_mean
from hidromet.functions.periods import with_period
from hidromet.schemas import DELIVERIES, PERIOD_COUNTERS
from hidromet.sources import files
from hidromet.streaming import runs

VERSION = ["llegada", "id_entrega"]
VALUES = [f.name for f in DELIVERIES.fields if f.name not in ("id_registro", *VERSION)]
GROUP = ["anio", "bimestre", "alcaldia"]
COUNTERS = [f.name for f in PERIOD_COUNTERS.fields if f.name not in GROUP]


def deliveries_stream(spark: SparkSession, path: str, bytes_per_batch: str | None = None) -> DataFrame:
    """Deliveries read as a stream from the files under ``path``.

    A batch takes every file that has arrived, or about ``bytes_per_batch`` of them.
    """
    reader = spark.readStream.schema(DELIVERIES)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(path)


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """One row per record: the version that arrived last; without a time counts as earliest."""
    version = F.max(F.struct(*VERSION, *VALUES)).alias("v")
    return deliveries.groupBy("id_registro").agg(version).select("id_registro", "v.*").select(*DELIVERIES.names)


def _counters(versions: DataFrame, sign: int) -> DataFrame:
    """Each version's share in its period's counters, added or (``sign`` -1) taken away."""
    counted = versions.where(
        "NOT coalesce(anulado, false) AND fecha_referencia IS NOT NULL AND alcaldia IS NOT NULL AND colonia IS NOT NULL AND indice_des IS NOT NULL"
    )
    return with_period(counted, "fecha_referencia").selectExpr(
        *GROUP,
        f"{sign}L AS registros",
        f"{sign} * consumo_total AS total",
        f"if(consumo_total IS NULL, 0L, {sign}L) AS con_total",
        f"{sign} * consumo_prom AS promedios",
        f"if(consumo_prom IS NULL, 0L, {sign}L) AS con_promedio",
    )


def _added_up(counters: DataFrame) -> DataFrame:
    sums = [F.expr(f"CAST(coalesce(sum({c}), 0) AS {PERIOD_COUNTERS[c].dataType.simpleString()}) AS {c}") for c in COUNTERS]
    return counters.groupBy(*GROUP).agg(*sums)


def apply_deliveries(table: str, totals: bool = False):
    """``foreachBatch`` function: bring the stored records, and their ``totals`` if wanted, up to date.

    Deliveries without a record number go to a table of their own.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.where("id_registro IS NULL").write.mode("overwrite").parquet(f"{table}/sin_registro/batch_id={batch_id}")
        changed = latest_versions(batch.where("id_registro IS NOT NULL")).persist()  # used up to four times
        if totals:
            # Earlier deliveries aren't read again: the stored versions say what to take away.
            stored = runs.read_table(spark, f"{table}/registros", DELIVERIES, end=batch_id)
            before = latest_versions(stored.join(changed.select("id_registro"), "id_registro", "left_semi"))
            after = latest_versions(before.unionByName(changed))
            change = _added_up(_counters(after, 1).unionByName(_counters(before, -1)))
            runs.add_batch(f"{table}/totales", batch_id, change, _added_up)
        runs.add_batch(f"{table}/registros", batch_id, changed, latest_versions)
        changed.unpersist()

    return apply


def run_corrections(deliveries: DataFrame, table: str, checkpoint: str, totals: bool = False) -> None:
    """Process every available delivery into the stored tables."""
    query = (
        deliveries.writeStream.foreachBatch(apply_deliveries(table, totals))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_records(spark: SparkSession, table: str) -> DataFrame:
    """The current version of every record that isn't withdrawn."""
    stored = runs.read_table(spark, f"{table}/registros", DELIVERIES)
    return latest_versions(stored).where("NOT coalesce(anulado, false)").drop("anulado")


def deliveries_without_record(spark: SparkSession, table: str) -> DataFrame:
    """The deliveries set aside because they name no record, each once."""
    path = f"{table}/sin_registro"
    if not files.child_names(spark, path):
        return spark.createDataFrame([], DELIVERIES)
    return spark.read.schema(DELIVERIES).parquet(f"{path}/batch_id=*").dropDuplicates(["id_entrega"])


def current_totals(spark: SparkSession, table: str) -> DataFrame:
    """Per period and borough, the total and mean average consumption of its current records."""
    sums = _added_up(runs.read_table(spark, f"{table}/totales", PERIOD_COUNTERS)).where("registros > 0")
    return sums.select(
        *GROUP,
        F.when(F.col("con_total") > 0, F.round("total", 2)).alias("total_agua"),
        exact_rounded_mean(F.col("promedios"), F.col("con_promedio"), scale=10).alias("consumo_promedio"),
        "registros",
    )
