"""Tables kept as runs of streamed batches that are merged now and then.

Each batch writes one run.  Every eighth batch's run takes in the seven before
it, every sixty-fourth the seven larger ones too, and so on.  So a row is written
again only a few times however many batches follow, and a reader opens few runs.
Which runs are merged follows from the batch's number alone: a batch replayed
after a restart writes its own run again and touches no other.  Runs that were
merged stay on disk for the table's owner to expire.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hidromet.sources import files

FAN = 8


def _length(end: int) -> int:
    """How many batches the run holds that ends before batch ``end``."""
    length = 1
    while end % (length * FAN) == 0:
        length *= FAN
    return length


def runs_before(end: int) -> list[tuple[int, int]]:
    """First and last batch of each run that a reader needs for all batches before ``end``."""
    runs = []
    while end > 0:
        runs.append((end - _length(end), end - 1))
        end -= _length(end)
    return runs


def _read(spark: SparkSession, path: str, schema: StructType, runs: list[tuple[int, int]]) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{path}/run={a}-{b}" for a, b in runs))


def stored_batches(spark: SparkSession, path: str) -> int:
    """How many batches the table holds, counting complete runs only."""
    names = [n for n in files.child_names(spark, path) if n.startswith("run=")]
    ends = sorted((int(n.rsplit("-", 1)[1]) + 1, n) for n in names)
    while ends and not files.exists(spark, f"{path}/{ends[-1][1]}/_SUCCESS"):
        ends.pop()
    return ends[-1][0] if ends else 0


def read_table(spark: SparkSession, path: str, schema: StructType, end: int | None = None) -> DataFrame:
    """All stored rows of the batches before ``end`` (by default all), not merged with each other."""
    return _read(spark, path, schema, runs_before(stored_batches(spark, path) if end is None else end))


def add_batch(path: str, batch_id: int, rows: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write the batch's run: its own ``rows``, merged with the runs that this one replaces."""
    first = batch_id + 1 - _length(batch_id + 1)
    replaced = [run for run in runs_before(batch_id) if run[0] >= first]
    if replaced:
        rows = merge(rows.unionByName(_read(rows.sparkSession, path, rows.schema, replaced)))
    rows.write.mode("overwrite").parquet(f"{path}/run={first}-{batch_id}")
