"""Writing tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cast_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns, each cast to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def export_report_json(report: DataFrame, path: str) -> DataFrame:
    """Write report rows as JSON Lines: decimals as floats, NULL fields written as null.

    Returns the rows read back from the written folder with the exported types.
    """
    cols = []
    for f in report.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DecimalType):
            c = c.cast("double")
        cols.append(c.alias(f.name))
    out = report.select(*cols)
    out.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return report.sparkSession.read.schema(out.schema).json(path)
