"""The daily weather table, kept current from readings that arrive as a stream.

Readings are aggregated per calendar day in Spark's state store (running
maximum, minimum, sums and counts), in ``update`` mode: every micro-batch emits
the full, current aggregate of each day it touched.  No watermark is set,
because a reading counts however late it arrives; the state holds one row per
day, so it grows with the calendar, not with the readings.

Each batch upserts its changed days into the stored table by writing a new
version: the previous version without those days, plus their new rows.  A
version is named by its batch id and written with ``overwrite``, so a batch
replayed after a restart rewrites the same version instead of adding to it.
Readers open the newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hidromet.operators.facts import daily_weather_aggregates
from hidromet.schemas import DEC, MEAN_DEC, WEATHER_STAGING
from hidromet.sources import files

DAY_COLUMNS = ["fecha", "temp_maxima", "temp_minima", "temp_promedio", "humedad_promedio", "lluvia_total"]


def readings_stream(spark: SparkSession, path: str, bytes_per_batch: str | None = None) -> DataFrame:
    """Weather readings read as a stream from the files under ``path``, oldest first.

    A batch takes every file that has arrived, or about ``bytes_per_batch`` of them.
    """
    reader = spark.readStream.schema(WEATHER_STAGING)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(path)


def daily_updates(readings: DataFrame) -> DataFrame:
    """Streaming per-day aggregate of the readings with a non-NULL timestamp."""
    return (
        readings.where(F.col("fecha_hora").isNotNull())
        .groupBy(F.to_date("fecha_hora").alias("fecha"))
        .agg(*daily_weather_aggregates())
    )


def _versions(spark: SparkSession, table: str) -> list[int]:
    names = files.child_names(spark, f"{table}/versions")
    done = []
    for n in names:
        if n.startswith("v=") and files.exists(spark, f"{table}/versions/{n}/_SUCCESS"):
            done.append(int(n[2:]))
    return sorted(done)


def read_daily_table(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of the stored daily table (older than ``before`` if given)."""
    versions = [v for v in _versions(spark, table) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{table}/versions/v={versions[-1]}")


def upsert_days(table: str):
    """``foreachBatch`` function: replace the batch's days in the stored table."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.select(*DAY_COLUMNS).persist()  # used twice
        previous = read_daily_table(spark, table, before=batch_id)
        if previous is None:
            current = changed
        else:
            current = previous.join(changed.select("fecha"), "fecha", "left_anti").unionByName(changed)
        current.write.mode("overwrite").parquet(f"{table}/versions/v={batch_id}")
        changed.unpersist()

    return apply


def run_daily_weather(readings: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Process every available reading into the stored daily table; returns the table."""
    query = (
        daily_updates(readings)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_days(table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    spark = readings.sparkSession
    result = read_daily_table(spark, table)
    if result is None:
        return spark.createDataFrame([], daily_table_schema())
    return result


def daily_table_schema() -> T.StructType:
    """Schema of the stored daily table."""
    return T.StructType(
        [
            T.StructField("fecha", T.DateType()),
            T.StructField("temp_maxima", DEC),
            T.StructField("temp_minima", DEC),
            T.StructField("temp_promedio", MEAN_DEC),
            T.StructField("humedad_promedio", MEAN_DEC),
            T.StructField("lluvia_total", T.DecimalType(34, 10)),
        ]
    )
