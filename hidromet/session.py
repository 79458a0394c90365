"""Where jobs keep the files they make.

Checkpoints, published warehouse builds and exports live under the folder the
cluster names in ``spark.checkpoint.dir``: a shared file system every executor
and the driver can reach.  A local-mode session without one (a test, a
notebook) gets a fresh private folder, set once as that session's checkpoint
directory; a cluster session without one is an error, because a folder on
one machine is not shared.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hidromet.sources import files

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, set to a new private folder only when unset."""
    configured = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        try:
            configured = spark.conf.get(CHECKPOINT_KEY)
        except Exception:
            configured = None
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # Already chosen earlier in this session: keep using its parent folder.
            configured = current.rsplit("/", 1)[0]
        else:
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
            configured = tempfile.mkdtemp(prefix="hidromet-")
            try:
                spark.conf.set(CHECKPOINT_KEY, configured)
            except Exception:
                # Some sessions refuse runtime changes to core settings; the
                # checkpoint directory below is what the jobs rely on.
                pass
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def together(*steps: Callable[[], Any]) -> list[Any]:
    """Results of steps that don't need each other, with their Spark jobs running side by side.

    A small job leaves most of a cluster idle, so the next can start meanwhile.
    If a step fails, the others still end before its error is raised.
    """
    spark = SparkSession.active()
    # Wrapped one by one: each step needs job properties of its own.
    wrapped = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(step) for step in wrapped]
    return [r.result() for r in running]


class Scratch:
    """Tables that one run writes for itself and can remove once its result no longer reads them."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.folder, self.tables = spark, scratch_path(spark, name), 0

    def saved(self, rows: DataFrame) -> DataFrame:
        """The rows, written to the shared folder and read back, so that later steps don't compute them again."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        rows.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        files.remove_own(self.spark, self.folder)
