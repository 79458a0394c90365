"""CSV files whose text survives a round trip: only an unquoted ``NA`` is NULL.

Spark's own CSV reader drops the quotes before it looks for NULL, so it cannot
tell the text ``"NA"`` from a missing value.  Here a line becomes fields, quotes
kept, by one regular expression inside Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hidromet import session

FIELD = r""",("(?:[^"]++|"")*+"|[^,]*+)"""


def write_csv(df: DataFrame, path: str, null_value: str = "NA") -> None:
    """Write a folder of CSV files with a header, quoting text that is empty, is ``null_value`` or holds `,`, `"` or line breaks."""
    fields = []
    for f in df.schema.fields:
        text = f"CAST(`{f.name}` AS STRING)"
        if f.dataType.simpleString() == "string":
            odd = f"""{text} IN ('', '{null_value}') OR {text} RLIKE '[,"\\\\n\\\\r]'"""
            text = f"""if({odd}, concat('"', replace({text}, '"', '""'), '"'), {text})"""
        fields.append(f"coalesce({text}, '{null_value}')")
    lines = df.select(F.expr(f"concat_ws(',', {', '.join(fields)})").alias("value"))
    header = df.sparkSession.range(1, numPartitions=1).select(F.lit(",".join(df.columns)).alias("value"))
    header.union(lines).write.mode("errorifexists").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record, its line breaks within quotes kept; large files are read in blocks by many tasks.

    A line with an odd number of quotes begins or ends text that spans lines.  So
    a line is within such text if an odd number of these come before it in its file.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(path, lineSep="\n").withColumn("turns", quotes % 2)
    if lines.where("turns = 1").isEmpty():
        return lines.select("value")
    place = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    # Saved, so that every later step sees the same blocks.
    lines = session.Scratch(spark, "csv_lines").saved(lines.select(*place, F.monotonically_increasing_id().alias("line"), "turns", "value"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("turns").alias("turns"))
    blocks = blocks.select("file", "block", F.coalesce(F.sum("turns").over(earlier.partitionBy("file").orderBy("block")), F.lit(0)).alias("before"))
    within = F.coalesce(F.sum("turns").over(earlier.partitionBy("file", "block").orderBy("line")), F.lit(0))
    lines = lines.withColumn("within", within).join(F.broadcast(blocks), ["file", "block"]).withColumn("turn", F.expr("before + within"))
    # The lines of one record share the number of the turn that began its text.
    lines = lines.withColumn("record", F.expr("CASE WHEN turn % 2 = 1 THEN turn WHEN turns = 1 THEN turn + 1 END"))
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    spanning = lines.where("record IS NOT NULL").groupBy("file", "record").agg(F.array_join(parts["value"], "\n").alias("value"))
    return lines.where("record IS NULL").select("value").union(spanning.select("value"))


def read_csv(spark: SparkSession, path: str, schema: StructType, null_value: str = "NA", multi_line: bool = False) -> DataFrame:
    """Read CSV files by position with the declared types; a line that starts with the first column's name is a header.

    An unquoted ``null_value`` or nothing at all is NULL; quoted text stays as it
    is, spaces included.  Reading a line with another number of fields or a value
    that isn't of its column's type raises an error.  ``multi_line`` allows line
    breaks inside quotes, at the price of one more look at the files, and of a copy
    of their lines if there are any such breaks.
    """
    lines = read_records(spark, path) if multi_line else spark.read.text(path, lineSep="\n")
    lines = lines.select(F.regexp_replace("value", "\r$", "").alias("value"))
    lines = lines.where((F.col("value") != "") & ~F.col("value").rlike(f'^\ufeff?"?{schema.names[0]}"?,'))
    rows = lines.select(F.regexp_extract_all(F.concat(F.lit(","), "value"), F.lit(FIELD), F.lit(1)).alias("f"))
    wrong = F.raise_error(F.concat(F.lit(f"expected {len(schema)} fields, found "), F.size("f").cast("string"), F.lit(" in: "), F.array_join("f", ",")))
    rows = rows.select(F.when(F.size("f") == len(schema), F.col("f")).otherwise(wrong).alias("f"))
    columns = []
    for i, f in enumerate(schema.fields):
        kind, raw = f.dataType.simpleString(), f"f[{i}]"
        text = f"""if(startswith({raw}, '"'), replace(substring({raw}, 2, length({raw}) - 2), '""', '"'), {raw})"""
        value = text
        if kind != "string":
            value = f"coalesce(try_cast({text} AS {kind}), raise_error(concat('not a {kind} in {f.name}: ', {raw})))"
        columns.append(F.expr(f"if({raw} IN ('{null_value}', ''), NULL, {value})").cast(f.dataType).alias(f.name))
    return rows.select(*columns)
