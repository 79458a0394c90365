"""Group vectors around centroids with exact integers, comparing coarse features first.

Vectors become integers and then Walsh-Hadamard coefficients, which keep squared
distances up to a constant factor.  Ordered from coarse to fine, the first few
coefficients usually tell a far centroid from a near one: a centroid whose part
of the distance is already larger than the whole distance of another is dropped.
All arithmetic is exact, so the result equals a full comparison and doesn't
depend on how rows are dealt over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hidromet.llm.arrays import large_binary_rows
from hidromet.session import scratch_path

SIZE = 64
SCALE = 1024
# Integers below this size keep coefficients within 32 bits and distances within 64.
LIMIT = 1 << 24
ROWS = 4096
BANDS = ((0, 1), (1, 2), (2, 4), (4, 8), (8, 16), (16, 32), (32, 64))
LEADER_FROM = 4


def walsh_matrix(size: int = SIZE) -> np.ndarray:
    """The Hadamard matrix with its rows ordered by their number of sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix, axis=1) != 0).sum(axis=1))]


WALSH = walsh_matrix()


def transform(integers: np.ndarray) -> np.ndarray:
    """Coefficients of rows of integers; exact, because all sums stay far below 2**53."""
    return (integers.astype(np.float64) @ WALSH.T.astype(np.float64)).astype(np.int64)


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and the squared distance of each row, all in coefficients.

    The smaller number wins a tie.
    """
    part = np.zeros((len(rows), len(centroids)), np.int64)
    racing = np.ones(part.shape, bool)
    bound = None
    for start, end in BANDS:
        row, centroid = np.nonzero(racing)
        part[row, centroid] += ((rows[row, start:end] - centroids[centroid, start:end]) ** 2).sum(axis=1)
        if end == LEADER_FROM:
            bound = ((rows - centroids[part.argmin(axis=1)]) ** 2).sum(axis=1, keepdims=True)
        if bound is not None:
            racing &= part <= bound
    part[~racing] = np.iinfo(np.int64).max
    return part.argmin(axis=1), part.min(axis=1) // SIZE


def _coefficients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        integers = np.floor(SCALE * values).reshape(-1, SIZE)
        if np.abs(integers).max(initial=0) >= LIMIT:
            raise ValueError(f"components must lie between -{LIMIT // SCALE} and {LIMIT // SCALE}")
        found = transform(integers).astype(np.int32)
        column = large_binary_rows(found.ravel(), np.arange(len(found) + 1) * SIZE)
        yield pa.RecordBatch.from_arrays([batch.column("id"), column], ["id", "coefficients"])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
    """Ids, coefficients, cluster and distance of some thousand rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            some = batch.slice(at, ROWS)
            rows = np.frombuffer(b"".join(some.column("coefficients").to_pylist()), np.int32).reshape(-1, SIZE).astype(np.int64)
            yield some.column("id"), rows, *nearest(rows, centroids)


def _totals(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per cluster, the whole task's number of rows, distances and coefficients added up, one per row."""
    sums = np.zeros((len(centroids), SIZE + 2), np.int64)
    for _, rows, cluster, distance in _assigned(batches, centroids):
        for c in np.unique(cluster):
            mine = cluster == c
            sums[c] += [mine.sum(), distance[mine].sum(), *rows[mine].sum(axis=0)]
    cluster, item = np.indices(sums.shape, np.int32)
    yield pa.RecordBatch.from_arrays([pa.array(cluster.ravel()), pa.array(item.ravel()), pa.array(sums.ravel())], ["cluster", "item", "part"])


def _members(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for ids, _, cluster, distance in _assigned(batches, centroids):
        yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])


def _add_up(table: DataFrame, centroids: np.ndarray) -> list[list[int]]:
    """Per cluster its number of rows, its inertia and its sums of coefficients."""
    parts = table.mapInArrow(partial(_totals, centroids=transform(centroids)), "cluster int, item int, part long")
    totals = [[0] * (SIZE + 2) for _ in centroids]
    for r in parts.groupBy("cluster", "item").agg(F.expr("sum(cast(part as decimal(20, 0))) as total")).collect():
        totals[r.cluster][r.item] = int(r.total)
    return totals


def _floor_means(centroids: np.ndarray, totals: list[list[int]]) -> np.ndarray:
    """Each centroid's new components; one without rows stays."""
    moved = centroids.copy()
    for cluster, (count, _, *sums) in enumerate(totals):
        if count:
            components = np.array(sums, object) @ WALSH.astype(object)
            moved[cluster] = [c // SIZE // count for c in components]
    return moved


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, vec_id: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, DataFrame]:
    """Two tables: each vector's ``cluster`` and squared ``distance``, and the clusters themselves.

    A component ``x`` counts as the integer ``floor(1024 * x)``.  The start is
    the ``k`` vectors whose id, after ``seed`` and a colon, has the smallest
    SHA-256; equal ids are ordered by their coefficients.  Each round assigns
    every vector to its nearest centroid (the smaller number on a tie) and moves
    each centroid to the floor of its vectors' mean.  The table of clusters has
    ``cluster``, ``centroid``, ``n_vectors``, ``cluster_inertia`` and ``inertia``.

    Vectors that are null, don't have 64 components or hold a null, NaN or
    infinite one are left out; repeated rows count each.  Fewer than ``k``
    vectors make as many clusters, an empty table none.  A null id counts as an
    empty one.  A component of 16384 or more in size is an error, because
    distances could then exceed 64 bits.
    """
    spark = vectors.sparkSession
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(f"`{vec_id}`").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    kind = rows.schema["id"].dataType.simpleString()
    path = scratch_path(spark, "coefficients")
    whole = rows.where((F.size("vector") == SIZE) & usable)
    whole.mapInArrow(_coefficients, f"id {kind}, coefficients binary").write.option("compression", "zstd").parquet(path)
    table = spark.read.parquet(path)

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chosen = table.orderBy(order, "coefficients").limit(k).collect()
    start = np.array([np.frombuffer(r.coefficients, np.int32) for r in chosen], np.int64).reshape(-1, SIZE)
    centroids = start @ WALSH // SIZE
    if not chosen:
        rounds = 0
    for _ in range(rounds):
        centroids = _floor_means(centroids, _add_up(table, centroids))
    totals = _add_up(table, centroids) if chosen else []
    inertia = sum(t[1] for t in totals)
    clusters = [Row(c, [int(v) for v in centroids[c]], t[0], t[1], inertia) for c, t in enumerate(totals)]
    members = table.mapInArrow(partial(_members, centroids=transform(centroids)), f"id {kind}, cluster int, distance long")
    return members.withColumnRenamed("id", vec_id), spark.createDataFrame(
        clusters, "cluster int, centroid array<long>, n_vectors long, cluster_inertia long, inertia long"
    )
