"""Typed staging of the raw consumption records and weather readings.

Staging keeps every input row unchanged, repeats included.  A load fails as a
whole, before anything is published, when a column is missing or typed
differently from its declaration, when the input is empty, or when a string is
longer than the warehouse accepts.  Types are checked on the schema alone;
emptiness and lengths take one aggregation pass (or ride along a write with
``observe``, see ``hidromet.plans.warehouse``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hidromet.schemas import (
    CONSUMPTION_STAGING,
    MAX_LEN_DEV_INDEX,
    MAX_LEN_PLACE,
    WEATHER_STAGING,
)
from hidromet.sources.csv_files import read_csv


class StagingError(ValueError):
    """The input cannot be staged; nothing may be published from it."""


def conform(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Select the declared columns in declared order, failing on a missing or retyped one."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise StagingError(f"{what}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def consumption_violations() -> dict[str, Column]:
    """Per-row length rules of the consumption staging, as Boolean columns."""
    return {
        "indice_des_largo": F.length("indice_des") > MAX_LEN_DEV_INDEX,
        "colonia_larga": F.length("colonia") > MAX_LEN_PLACE,
        "alcaldia_larga": F.length("alcaldia") > MAX_LEN_PLACE,
    }


def staging_metrics(rules: dict[str, Column]) -> list[Column]:
    """Aggregates for ``agg`` or ``observe``: row count and one count per rule."""
    return [F.count(F.lit(1)).alias("filas")] + [
        F.count_if(rule).alias(name) for name, rule in rules.items()
    ]


def raise_on_metrics(metrics: dict, what: str) -> None:
    if not metrics.get("filas"):
        raise StagingError(f"{what}: the input is empty")
    broken = {k: v for k, v in metrics.items() if k != "filas" and v}
    if broken:
        raise StagingError(f"{what}: values too long {broken}")


def load_consumption_staging(df: DataFrame, validate: bool = True) -> DataFrame:
    """The consumption records as staged: 16 declared columns, every row kept.

    With ``validate`` one pass counts rows and over-long strings and raises
    ``StagingError`` on an empty input or a violation.
    """
    staged = conform(df, CONSUMPTION_STAGING, "consumo")
    if validate:
        row = staged.agg(*staging_metrics(consumption_violations())).first()
        raise_on_metrics(row.asDict(), "consumo")
    return staged


def load_weather_staging(df: DataFrame, validate: bool = True) -> DataFrame:
    """The weather readings as staged: 4 declared columns, timestamps without zone."""
    staged = conform(df, WEATHER_STAGING, "clima")
    if validate:
        row = staged.agg(*staging_metrics({})).first()
        raise_on_metrics(row.asDict(), "clima")
    return staged


def read_consumption_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read consumption CSV files by position; only an unquoted ``NA`` (or nothing) is NULL.

    ``multi_line`` allows line breaks inside quoted fields (see ``read_csv``).
    """
    return read_csv(spark, path, CONSUMPTION_STAGING, multi_line=multi_line)


def read_weather_csv(spark: SparkSession, path: str, null_value: str = "NA") -> DataFrame:
    """Read weather CSV files by position; timestamps like ``2019-01-01T05:00`` have no zone."""
    return read_csv(spark, path, WEATHER_STAGING, null_value)
