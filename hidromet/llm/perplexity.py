"""Score texts with an interpolated word model: pairs, single words and a uniform part.

The corpus is cut into blocks.  Each block cuts its distinct words and word
pairs, as sorted fingerprints with their training counts, into 256 slices.
Equal slices of some 256 blocks are merged into one unit of about a block's
size, and units are cut and merged again until each range of fingerprints has
one owner.  The counts of the whole corpus then return the same way.  So a block
sends a fixed number of rows however large the corpus is, a word costs an entry
per block, not per occurrence, and no table of counts has to fit anywhere whole.

The parts are mixed by weights that depend on how often the previous word was
seen.  Expectation-maximisation learns them on held-out counts: each training
token is predicted from counts without itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hidromet.llm.arrays import LOWER, SPACES, Fingerprints, mix, spans, text_slices
from hidromet.session import scratch_path

CODEC = pa.Codec("zstd")
SLICE_BYTES = 2 << 20
BLOCK_BYTES = 8 << 20
SLICE_BITS = 8  # a unit is cut into 2 ** SLICE_BITS slices, and as many units are merged
CELL = 0.25  # width of a cell of held-out counts, in natural logarithms
END = np.uint64(0)
STEP = np.uint64(0x9E3779B97F4A7C15)


def packed(values: np.ndarray) -> bytes:
    """Compressed bytes after their full size: blocks and their counts are shuffled twice, once to learn weights and once to score."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + CODEC.compress(planes, asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    raw = np.frombuffer(CODEC.decompress(data[8:], size), np.uint8) if size else np.zeros(0, np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each row's words and its end, and the number of tokens of each row."""
    data = LOWER[data]
    starts, ends, rows = spans(data, offsets, SPACES)
    n = np.bincount(rows, minlength=len(offsets) - 1) + 1
    out = np.full(int(n.sum()), END, np.uint64)
    inside = np.ones(len(out), bool)
    inside[np.cumsum(n) - 1] = False
    out[inside] = Fingerprints(data).of(starts, ends) | np.uint64(1)
    return out, n


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, part, size, gathered = 0, TaskContext.get().partitionId(), 0, []

    def block() -> pa.RecordBatch:
        ids, train, words, lengths = (list(x) for x in zip(*gathered))
        vocabulary, sequence = np.unique(np.concatenate(words), return_inverse=True)
        values = [
            pa.array([(part << 32) + number]),
            pa.ListArray.from_arrays(pa.array([0, sum(map(len, ids))], pa.int32()), pa.concat_arrays(ids)),
            pa.array([np.concatenate(train).tobytes()], pa.binary()),
            pa.array([np.concatenate(lengths).astype(np.int64).tobytes()], pa.binary()),
            pa.array([vocabulary.tobytes()], pa.binary()),
            pa.array([packed(sequence.astype(np.uint32))], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(values, ["block", "ids", "train", "lengths", "vocabulary", "sequence"])

    for batch in batches:
        for first, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
            words, lengths = tokens(data, offsets)
            train = batch.column("train").slice(first, len(lengths)).to_numpy(zero_copy_only=False).astype(bool)
            gathered.append((batch.column("id").slice(first, len(lengths)), train, words, lengths))
            size += len(data)
            if size >= BLOCK_BYTES:
                yield block()
                number, size, gathered = number + 1, 0, []
    if gathered:
        yield block()


def _unpack(row: dict) -> tuple[np.ndarray, ...]:
    """Lengths and training flags of the documents; vocabulary, word places and pair fingerprints of the tokens."""
    lengths, train = np.frombuffer(row["lengths"], np.int64), np.frombuffer(row["train"], bool)
    vocabulary, sequence = np.frombuffer(row["vocabulary"], np.uint64), unpacked(row["sequence"], np.uint32)
    words = vocabulary[sequence]
    before = np.append(END, words[:-1])  # every document but the first follows another's end
    return lengths, train, vocabulary, sequence, mix(before * STEP + words)


def _slices(kind: int, unit: int, grams: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    """Sorted fingerprints and their counts, cut where the first ``bits`` bits change."""
    branch = grams >> np.uint64(64 - bits)
    first = np.flatnonzero(np.append(True, branch[1:] != branch[:-1])[: len(grams)])
    bounds = list(zip(first.tolist(), [*first[1:].tolist(), len(grams)]))
    lists = [pa.array([packed(values[a:b]) for a, b in bounds], pa.binary()) for values in (grams, counts.astype(np.int64))]
    columns = [pa.array([kind] * len(first), pa.int32()), pa.array(branch[first].astype(np.int64)), pa.array([unit] * len(first), pa.int64())]
    return pa.RecordBatch.from_arrays([*columns, *lists], ["kind", "branch", "unit", "grams", "counts"])


def _block_slices(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Slices of a block's distinct words (kind 0) and pairs (kind 1) with training counts."""
    for batch in batches:
        for row in batch.to_pylist():
            lengths, train, vocabulary, sequence, pairs = _unpack(row)
            used = np.repeat(train, lengths)
            distinct, place = np.unique(pairs, return_inverse=True)
            for kind, grams, at in ((0, vocabulary, sequence), (1, distinct, place)):
                yield _slices(kind, row["block"], grams, np.bincount(at[used], minlength=len(grams)), bits)


def _unit_slices(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _slices(row["kind"], row["unit"], unpacked(row["grams"], np.uint64), unpacked(row["counts"], np.int64), bits)


def _joined(slices: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct fingerprints of some slices, the place there of each entry, and where each slice's entries begin."""
    grams = [unpacked(x, np.uint64) for x in slices.column("grams").to_pylist()]
    return *np.unique(np.concatenate(grams), return_inverse=True), np.cumsum([0, *map(len, grams)])


def _sums(slices: pa.Table, place: np.ndarray, size: int) -> np.ndarray:
    counts = np.concatenate([unpacked(x, np.int64) for x in slices.column("counts").to_pylist()])
    return np.bincount(place, counts, size).astype(np.int64)


def _merge(slices: pa.Table) -> pa.Table:
    grams, place, _ = _joined(slices)
    values = [packed(grams), packed(_sums(slices, place, len(grams)))]
    return pa.table([*(slices.column(c).slice(0, 1) for c in ("kind", "branch", "into")), *(pa.array([v], pa.binary()) for v in values)],
                    ["kind", "branch", "unit", "grams", "counts"])


def _answers(slices: pa.Table, totals: np.ndarray, place: np.ndarray, starts: np.ndarray, known: int, seen: int) -> pa.Table:
    """The totals for each slice in its own order; the first row carries what all of them count."""
    rest = [0] * (len(slices) - 1)
    values = pa.array([packed(totals[place[a:b]]) for a, b in zip(starts[:-1], starts[1:])], pa.binary())
    columns = [*(slices.column(c) for c in ("kind", "branch", "unit")), values, *(pa.array([int(x), *rest], pa.int64()) for x in (known, seen))]
    return pa.table(columns, ["kind", "branch", "unit", "totals", "distinct", "seen"])


def _own(slices: pa.Table) -> pa.Table:
    """Answer the slices of all units there are."""
    grams, place, starts = _joined(slices)
    sums = _sums(slices, place, len(grams))
    return _answers(slices, sums, place, starts, (sums > 0).sum(), sums.sum())


def _hand_down(slices: pa.Table, above: pa.Table) -> pa.Table:
    """Answer the slices of some units from what their merged unit was told."""
    _, place, starts = _joined(slices)
    known, seen = (sum(above.column(c).to_pylist()) for c in ("distinct", "seen"))
    return _answers(slices, _in_order(above), place, starts, known, seen)


def _in_order(answers: pa.Table) -> np.ndarray:
    """The totals of one unit's slices, put together again."""
    rows = sorted(zip(answers.column("branch").to_pylist(), answers.column("totals").to_pylist()))
    return np.concatenate([np.zeros(0, np.int64), *(unpacked(t, np.int64) for _, t in rows)])


def corpus_counts(slices: DataFrame, units: int, path: str, slice_bits: int = SLICE_BITS, depth: int = 1) -> DataFrame:
    """``totals`` over the whole corpus for each slice's fingerprints, in their order.

    The slices come from ``units`` units.  ``distinct`` and ``seen`` add up, for
    each ``kind``, to the fingerprints with a count and to the sum of all counts.
    """
    groups = max(1, -(-units >> slice_bits))
    together = slices.withColumn("into", F.pmod(F.xxhash64("unit"), F.lit(groups))).groupBy("kind", "branch", "into")
    fields = "kind int, branch long, unit long, totals binary, distinct long, seen long"
    if groups == 1:
        out = together.applyInArrow(_own, fields)
    else:
        merged = f"{path}/merged{depth}"
        unit = "kind int, branch long, unit long, grams binary, counts binary"
        together.applyInArrow(_merge, unit).write.parquet(merged)
        finer = slices.sparkSession.read.parquet(merged).mapInArrow(partial(_unit_slices, bits=slice_bits * (depth + 1)), unit)
        above = corpus_counts(finer, groups, path, slice_bits, depth + 1)
        whole = F.shiftright("branch", slice_bits).alias("whole")
        out = together.cogroup(above.groupBy("kind", whole, "unit")).applyInArrow(_hand_down, fields)
    out.write.parquet(f"{path}/totals{depth}")
    return slices.sparkSession.read.parquet(f"{path}/totals{depth}")


def _with_counts(block: pa.Table, totals: pa.Table) -> tuple[dict, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per token the counts of its word, the word before it, and both together."""
    row = block.to_pylist()[0]
    lengths, train, _, sequence, pairs = _unpack(row)
    words, twos = (_in_order(totals.filter(pc.field("kind") == kind)) for kind in (0, 1))
    word = words[sequence]
    ends = words[0] if len(words) else 0  # the end's fingerprint is the least of all
    return row, lengths, train, word, np.append(ends, word[:-1]), twos[np.unique(pairs, return_inverse=True)[1]]


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.where(context > 0, np.log2(np.maximum(context, 1)).astype(np.int64) + 1, 0)


def _held_out_cells(block: pa.Table, totals: pa.Table, n: int, v: int) -> pa.Table:
    """Training tokens by bucket and by how their pair and word estimates compare with the uniform one."""
    _, lengths, train, word, context, pair = _with_counts(block, totals)
    used = np.repeat(train, lengths)
    word, context, pair = word[used] - 1, context[used] - 1, pair[used] - 1
    two = np.where(pair > 0, pair / np.maximum(context, 1), 0) * (v + 1)
    one = word / max(n - 1, 1) * (v + 1)
    with np.errstate(divide="ignore"):
        cells = [np.where(x > 0, np.round(np.log(x) / CELL), -9999).astype(np.int64) for x in (two, one)]
    keys, times = np.unique(np.stack([_bucket(context), *cells]), axis=1, return_counts=True)
    return pa.table([*map(pa.array, keys), pa.array(times)], ["bucket", "two", "one", "times"])


def learn_weights(cells: list[tuple[int, int, int, int]], rounds: int = 100) -> np.ndarray:
    """Weights of pair, word and uniform estimate for each of 65 buckets, by expectation-maximisation."""
    weights = np.tile([0.3, 0.6, 0.1], (65, 1))
    weights[0] = [0, 0.9, 0.1]
    data = np.array(cells, np.int64).reshape(-1, 4)
    for bucket in np.unique(data[:, 0]):
        own = data[data[:, 0] == bucket]
        ratios = np.where(own[:, 1:3] > -9999, np.exp(CELL * own[:, 1:3]), 0)
        ratios, times = np.hstack([ratios, np.ones((len(own), 1))]), own[:, 3].astype(float)
        w = weights[bucket]
        for _ in range(rounds):
            share = w * ratios
            w = (times @ (share / share.sum(axis=1, keepdims=True)) + [0, 0, 1e-3]) / (times.sum() + 1e-3)
        weights[bucket] = w
    return weights


def _score(block: pa.Table, totals: pa.Table, weights: np.ndarray, n: int, v: int) -> pa.Table:
    row, lengths, train, word, context, pair = _with_counts(block, totals)
    w = weights[_bucket(context)]
    chance = w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * word / max(n, 1) + w[:, 2] / (v + 1)
    first = np.cumsum(lengths) - lengths
    sums = [np.add.reduceat(x, first) for x in ((word > 0).astype(np.int64), np.log10((word + 1) / (n + v + 1)), np.log10(chance))]
    ids = block.column("ids").combine_chunks().flatten()
    return pa.table([ids, pa.array(~train), pa.array(lengths), *map(pa.array, sums)], ["id", "held_out", "n_tokens", "n_known", "base_score", "score"])


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", slice_bits: int = SLICE_BITS) -> DataFrame:
    """Per document its log10 probability under the model, and under add-one word counts.

    The model learns from documents where ``held_out`` is false; null counts as
    held out.  A null or empty text has its end as the only token.  Repeated rows
    count and are scored each.  A very long text is a block of its own.  With
    nothing to learn from, every token is as likely as any other.
    """
    spark = docs.sparkSession
    body = F.col(f"`{text}`").cast("string")
    columns = docs.select(F.col(f"`{doc_id}`").alias("id"), F.coalesce(~held_out, F.lit(False)).alias("train"), body.alias("text"))
    kind = columns.schema["id"].dataType.simpleString()
    path = scratch_path(spark, "counts")
    fields = f"block long, ids array<{kind}>, train binary, lengths binary, vocabulary binary, sequence binary"
    columns.mapInArrow(_blocks, fields).write.option("compression", "zstd").parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    slices = blocks.drop("ids").mapInArrow(partial(_block_slices, bits=slice_bits), "kind int, branch long, unit long, grams binary, counts binary")
    totals = corpus_counts(slices, blocks.count(), path, slice_bits)
    known = totals.where("kind = 0").agg(F.sum("seen").alias("n"), F.sum("distinct").alias("v")).first()
    n, v = known.n or 0, known.v or 0
    answers = totals.select("unit", "kind", "branch", "totals")

    def joined(function, schema: str) -> DataFrame:
        def one(a: pa.Table, b: pa.Table) -> pa.Table:
            return function(a, b) if a.num_rows else pa.schema([]).empty_table()

        return blocks.groupBy("block").cogroup(answers.groupBy("unit")).applyInArrow(one, schema)

    cells = joined(partial(_held_out_cells, n=n, v=v), "bucket long, two long, one long, times long")
    cells = cells.groupBy("bucket", "two", "one").agg(F.sum("times").alias("times")).collect()  # a fixed grid at most
    weights = learn_weights([tuple(r) for r in cells])
    fields = f"id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    out = joined(partial(_score, weights=weights, n=n, v=v), fields)
    return out.withColumn("train_tokens", F.lit(n).cast("long")).withColumnRenamed("id", doc_id)
