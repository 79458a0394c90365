"""Find byte strings of a given length that start in more than one place, by prefix doubling.

Prefix doubling ranks all positions by a short prefix, then by pairs of ranks
at a growing offset; positions with a rank of their own can't repeat and leave.
Here a fingerprint is the rank, so equal prefixes have equal ranks anywhere.

To sort few positions, each string is first represented by one place inside it,
the least of its shorter prefixes' fingerprints.  Neighbouring strings share
that place, so a run of starts is one row: a third of the length decides whether
any of them can repeat.  Runs whose place is met again are compared whole, and
only where the surroundings differ are single starts ranked at the full length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hidromet.llm.arrays import Fingerprints, mix, text_slices
from hidromet.session import scratch_path

SLICE_BYTES = 2 << 20
CELL = 32  # starts that are ranked together at the full length
CODEC = pa.Codec("zstd")
LOW = np.uint64(0xFFFFFFFF)


def window_of(length: int) -> int:
    """Starts that one place can stand for: a power of two, at most two thirds of the length."""
    return 1 << max(0, (2 * length // 3).bit_length() - 1)


def runs_of_starts(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First start, number of starts, row, way to the place, its fingerprint, and that of all the run covers."""
    window = window_of(length)
    short = length - window + 1
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none.view(np.uint64), none.view(np.uint64)
    prints = Fingerprints(data)
    place = np.arange(len(data) - short + 1)
    ranks = prints.of(place, place + short)
    least = (ranks & ~LOW) | place.astype(np.uint64)
    step = 1
    while step < window:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    at = (least & LOW).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(at)]
    starts = np.flatnonzero(np.arange(len(at)) + length <= offsets[row + 1])
    if not len(starts):
        return none, none, none, none, none.view(np.uint64), none.view(np.uint64)
    at = at[starts]
    first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)))
    count = np.diff(np.append(first, len(starts)))
    begin, middle = starts[first], at[first]
    whole = mix(prints.of(begin, begin + count - 1 + length) * np.uint64(31) + (middle - begin).astype(np.uint64))
    return begin, count, row[begin], middle - begin, ranks[middle], whole


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text, so that it can be moved at less than half its size."""
    for batch in batches:
        texts = batch.column("text")
        sizes = pa.array([len(t.as_buffer()) for t in texts], pa.int64())
        packed = pa.array([CODEC.compress(t.as_buffer(), asbytes=True) for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("doc"), sizes, packed], ["id", "doc", "n_bytes", "text"])


def _unpacked(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for size, packed in zip(batch.column("n_bytes").to_pylist(), batch.column("text")):
        yield np.frombuffer(CODEC.decompress(packed.as_buffer(), size), np.uint8) if size else np.zeros(0, np.uint8)


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
            begin, count, row, ahead, place, whole = runs_of_starts(data, offsets, length)
            bounds = pa.array(np.searchsorted(row, np.arange(len(offsets))).astype(np.int32))
            numbers = (x.astype(np.int32) for x in (begin - offsets[row], count, ahead))
            lists = [pa.ListArray.from_arrays(bounds, pa.array(v)) for v in (place.view(np.int64), whole.view(np.int64), *numbers)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").slice(first, len(offsets) - 1), *lists], ["doc", "place", "whole", "at", "n", "ahead"]
            )


def _ranks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Ranks at the full length for the starts of listed runs, cut by their way to the place.

    Equal strings are equally far from their place, so they meet in the same cell.
    """
    for batch in batches:
        for data, runs in zip(_unpacked(batch), batch.column("runs")):
            place, whole, at, n, ahead = (runs.values.field(k).to_numpy() for k in ("place", "whole", "at", "n", "ahead"))
            run = np.repeat(np.arange(len(n)), n)
            start = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
            cell = (ahead[run] - start) // CELL
            first = np.flatnonzero(np.append(True, (run[1:] != run[:-1]) | (cell[1:] != cell[:-1])))
            ranks = Fingerprints(data).of(at[run] + start, at[run] + start + length).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(run)).astype(np.int32)), pa.array(ranks))
            run = run[first]
            columns = [place[run], cell[first].astype(np.int32), whole[run], start[first].astype(np.int32)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), lists], ["place", "cell", "whole", "begin", "ranks"])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, spans = [], []
        for data, runs in zip(_unpacked(batch), batch.column("runs")):
            edges = np.zeros(len(data) + 1, np.int64)
            for run in runs.as_py() or ():
                starts = run["at"] + (np.array(run["starts"]) if run["starts"] is not None else np.arange(run["n"]))
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + length, -1)
            gone = np.cumsum(edges[:-1]) > 0
            turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
            kept.append(data[~gone].tobytes())
            spans.append(turns.tolist())
        columns = [batch.column("id"), batch.column("n_bytes")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.int64()))], ["id", "n_bytes", "kept", "bounds"])


def cut_repeated_strings(docs: DataFrame, length: int = 400, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its ``n_bytes``, the bytes ``kept``, and the ``bounds`` of what was removed.

    A byte is removed if a string of ``length`` bytes covers it that also starts
    anywhere else in the corpus.  All copies go, the first too.  ``bounds`` lists
    begin and end of each removed stretch in turn.  A null text is empty, and
    repeated rows are copies of each other.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).cast("binary")
    columns = docs.select(F.col(f"`{doc_id}`").alias("id"), F.xxhash64(body).alias("doc"), body.alias("text"))
    kind = columns.schema["id"].dataType.simpleString()
    path = scratch_path(spark, "repeats")
    lists = "doc long, place array<long>, whole array<long>, at array<int>, n array<int>, ahead array<int>"
    columns.select("doc", "text").mapInArrow(partial(_runs, length=length), lists).write.parquet(f"{path}/runs")
    runs = spark.read.parquet(f"{path}/runs").select("doc", F.inline(F.arrays_zip("place", "whole", "at", "n", "ahead")))
    packed = columns.mapInArrow(_packed, f"id {kind}, doc long, n_bytes long, text binary")

    # Rank at the short length: a place that is seen once has no repeats.
    # They are written first: a join of two plain tables can split a hot place.
    runs.groupBy("place").agg(F.count("*").alias("all")).where("all > 1").select("place").write.parquet(f"{path}/places")
    runs.join(spark.read.parquet(f"{path}/places"), "place").write.parquet(f"{path}/met")
    met = spark.read.parquet(f"{path}/met")
    wholes = met.groupBy("place", "whole").agg(
        F.count("*").alias("times"), F.min("doc").alias("doc"), *(F.min_by(c, "doc").alias(c) for c in ("at", "n", "ahead"))
    )
    unsure = met.groupBy("place").agg(F.min("whole").alias("low"), F.max("whole").alias("high")).where("low != high").select("place")

    # Rank at the full length, one copy of each surrounding.
    listed = wholes.join(unsure, "place").groupBy("doc").agg(F.collect_list(F.struct("place", "whole", "at", "n", "ahead")).alias("runs"))
    texts = packed.select("doc", "n_bytes", "text").join(listed, "doc").dropDuplicates(["doc"])
    ranks = texts.select("n_bytes", "text", "runs").mapInArrow(
        partial(_ranks, length=length), "place long, cell int, whole long, begin int, ranks array<long>"
    )
    ranks = ranks.repartition("place", "cell").select("place", "cell", "whole", "begin", F.posexplode("ranks").alias("at", "rank"))
    again = ranks.withColumn("times", F.count("*").over(Window.partitionBy("place", "cell", "rank"))).where("times > 1")
    again = again.groupBy("whole").agg(F.collect_list(F.col("begin") + F.col("at")).alias("starts"))

    once = wholes.where("times = 1").select("whole").join(again, "whole")
    repeated = wholes.where("times > 1").select("whole", F.lit(None).cast("array<int>").alias("starts")).unionByName(once)
    found = met.select("doc", "whole", "at", "n").join(repeated, "whole")
    found = found.groupBy("doc").agg(F.collect_set(F.struct("at", "n", "starts")).alias("runs"))
    rows = packed.join(found, "doc", "left").select("id", "n_bytes", "text", "runs")
    out = rows.mapInArrow(partial(_cut, length=length), f"id {kind}, n_bytes long, kept binary, bounds array<long>")
    return out.withColumnRenamed("id", doc_id)
