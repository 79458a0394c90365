"""Near-duplicate documents: BagMinHash signatures, banding, and verified overlap.

A document is the multiset of its runs of five words.  The weight axis is cut at
0, 1, 2, 4, 8, ...; on each piece every run has a Poisson process of points, and
a document takes the points that lie below the run's count.  Each point falls
on one of the signature's places, and a place keeps its earliest point.  Two documents agree
in a place with a chance equal to their weighted Jaccard similarity.  Points are
made in order and only as far as the signature still needs them.

Signatures are cut into bands.  Documents that share a band are compared by the
exact overlap of their multisets, and verified links are closed to classes.  A
band compares all its members with a few of them at a time, then leaves out what
has become one class, so that a large group of copies costs few comparisons and
yet no two documents of a band stay apart without having been compared.  Most
pairs below the similarity are told apart by their parities, which cannot differ
in more places than the multisets do, before any multiset is moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hidromet.llm.arrays import LOWER, SPACES, Fingerprints, large_binary_rows, mix, ngrams, spans, text_slices
from hidromet.llm.components import connected
from hidromet.session import Scratch

BANDS, ROWS = 32, 7
SLICE_BYTES = 2 << 20
PARITY_WORDS = 16
STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and row of each run of words, sorted by row and fingerprint."""
    data = LOWER[data]
    starts, ends, rows = spans(data, offsets, SPACES)
    runs, rows = ngrams(Fingerprints(data).of(starts, ends), rows, words)
    order = np.lexsort((runs, rows))
    return runs[order], rows[order]


def bag_signatures(runs: np.ndarray, rows: np.ndarray, counts: np.ndarray, n_rows: int, places: int) -> np.ndarray:
    """An array of ``places`` earliest points per row; rows without runs stay infinite."""
    pieces = 1 + np.where(counts > 1, np.ceil(np.log2(np.maximum(counts, 1))), 0).astype(np.int64)
    owner = np.repeat(np.arange(len(runs)), pieces)
    piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    low = np.where(piece > 0, 2.0 ** (piece - 1), 0.0)
    width = np.maximum(low, 1.0)
    seed = mix(runs[owner] + STEP * (piece.astype(np.uint64) + np.uint64(1)))
    row, weight = rows[owner], counts[owner].astype(float)

    def uniform(x: np.ndarray) -> np.ndarray:
        return ((x >> np.uint64(11)).astype(float) + 0.5) / 2.0**53

    weights = np.bincount(rows, counts, n_rows)
    filled = weights == 0
    until = np.where(filled, -1.0, places * (np.log(places) + 2) / np.maximum(weights, 1))
    out = np.full(n_rows * places, np.inf)
    state = mix(seed + STEP)
    time = -np.log(uniform(state)) / width
    while not filled.all():
        live = np.flatnonzero(time <= until[row])
        while len(live):
            point = mix(state[live] ^ STEP)
            taken = low[live] + uniform(mix(point)) * width[live] < weight[live]
            place = row[live] * places + (point % np.uint64(places)).astype(np.int64)
            np.minimum.at(out, place[taken], time[live][taken])
            state[live] = mix(state[live] + STEP)
            time[live] -= np.log(uniform(state[live])) / width[live]
            live = live[time[live] <= until[row[live]]]
        filled |= np.isfinite(out.reshape(n_rows, places)).all(axis=1)
        until = np.where(filled, -1.0, until * 1.5)
    return out.reshape(n_rows, places)


def parities(marks: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Per row ``PARITY_WORDS`` 64-bit numbers: for each bit, whether an odd number of marks fall on it."""
    bits = 64 * PARITY_WORDS
    odd = np.bincount(rows * bits + marks % bits, minlength=n_rows * bits).astype(np.uint8) & 1
    return np.packbits(odd.reshape(n_rows, bits), axis=1).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
            n = len(offsets) - 1
            runs, rows = shingles(data, offsets, words)
            new = np.append(True, (runs[1:] != runs[:-1]) | (rows[1:] != rows[:-1]))[: len(runs)]
            at = np.flatnonzero(new)
            counts = np.diff(np.append(at, len(runs)))
            signature = bag_signatures(runs[at], rows[at], counts, n, BANDS * ROWS)
            band = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), n)
            for k in range(ROWS):
                band = mix(band * STEP + np.ascontiguousarray(signature[:, k::ROWS]).view(np.uint64).ravel())
            some = np.isfinite(signature[:, 0])
            bounds = np.append(0, np.cumsum(some * BANDS)).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(bounds), pa.array(band[np.repeat(some, BANDS)].view(np.int64)))
            # A run of words as a 32-bit number that also counts its repetitions.
            repetition = np.arange(len(runs)) - np.repeat(at, counts)
            marks = (mix(runs + STEP * repetition.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
            bag = large_binary_rows(marks, np.searchsorted(rows, np.arange(n + 1)))
            odd = pa.ListArray.from_arrays(
                pa.array(np.arange(n + 1, dtype=np.int32) * PARITY_WORDS), pa.array(parities(marks, rows, n).ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).slice(first, n) for c in ("id", "key")] + [bands, odd, bag], ["id", "key", "bands", "odd", "bag"]
            )


def _verify(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("bag_a"), batch.column("bag_b")):
            x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
            both = np.sort(np.concatenate([x, y]))
            common = np.count_nonzero(both[1:] == both[:-1])
            keep.append(common >= similarity * (len(both) - common))
        yield batch.select(["a", "b", "class_a", "class_b"]).filter(pa.array(keep, pa.bool_()))


def _classes(members: DataFrame, bags: DataFrame, similarity: float, work: Scratch) -> DataFrame:
    """The ``component`` of each ``key``: the least key that verified links lead to.

    ``members`` has a row per ``band`` and document ``key`` with its ``size`` and parities ``odd``.
    Each round compares the members of a band with some of them, the pivots,
    unless both are in one class already.  Pivots then leave the band, and a band
    whose other members are all of one class is done.
    """
    open_bands = members.withColumn("class", F.col("key"))
    classes = bags.select("key", F.col("key").alias("component"))
    pivots = 2
    while True:
        part = F.pmod(F.xxhash64("key"), F.lit(pivots))
        chosen = open_bands.groupBy("band", part.alias("part")).agg(F.min(F.struct("key", "class", "size", "odd")).alias("pivot"))
        chosen = chosen.select("band", "pivot")
        near = F.least("size", "pivot.size") >= similarity * F.greatest("size", "pivot.size")
        apart = sum(F.bit_count(F.col("odd")[i].bitwiseXOR(F.col("pivot.odd")[i])) for i in range(PARITY_WORDS))
        near &= apart * (1 + similarity) <= (1 - similarity) * (F.col("size") + F.col("pivot.size")) + 1e-6
        met = open_bands.join(chosen, "band").where((F.col("class") != F.col("pivot.class")) & near)
        own, other = F.struct("key", "class"), F.struct("pivot.key", "pivot.class")
        pairs = met.select(F.least(own, other).alias("x"), F.greatest(own, other).alias("y")).distinct()
        pairs = pairs.select(
            F.col("x.key").alias("a"), F.col("y.key").alias("b"), F.col("x.class").alias("class_a"), F.col("y.class").alias("class_b")
        )
        found = pairs.join(bags.select(F.col("key").alias("a"), F.col("bag").alias("bag_a")), "a")
        found = found.join(bags.select(F.col("key").alias("b"), F.col("bag").alias("bag_b")), "b")
        found = found.select("a", "b", "class_a", "class_b", "bag_a", "bag_b")
        links = found.mapInArrow(partial(_verify, similarity=similarity), "a long, b long, class_a long, class_b long")
        links = work.saved(links)
        rest = open_bands.join(chosen.select("band", F.col("pivot.key").alias("key")), ["band", "key"], "left_anti")
        if not links.isEmpty():
            merged = connected(links.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")), work)
            rest = rest.join(merged, F.col("class") == F.col("node"), "left")
            rest = rest.select("band", "key", "size", "odd", F.coalesce("component", "class").alias("class"))
            merged = merged.withColumnRenamed("component", "next")
            classes = classes.join(merged, F.col("component") == F.col("node"), "left")
            classes = work.saved(classes.select("key", F.coalesce("next", "component").alias("component")))
        mixed = rest.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
        open_bands = work.saved(rest.join(mixed, "band", "left_semi"))
        if open_bands.isEmpty():
            return classes
        pivots *= 16


def near_duplicates(
    docs: DataFrame, similarity: float = 0.8, words: int = 5, doc_id: str = "doc_id", text: str = "text", work: Scratch | None = None
) -> DataFrame:
    """Per document the class of its near duplicates.

    ``class_id`` is the smallest id in the class and ``class_size`` its number of
    rows; ``text_key`` is a hash of the text and ``class_key`` the least of its
    class.  Equal texts are always one class; a text of under five words is one
    run; texts without words are near no other text.  The result reads tables in
    ``work``, by default a folder that is kept.
    """
    work = work or Scratch(docs.sparkSession, "near-duplicates")
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    columns = docs.select(F.col(f"`{doc_id}`").alias("id"), F.xxhash64(body).alias("key"), body.alias("text"))
    kind = columns.schema["id"].dataType.simpleString()
    sketches = columns.mapInArrow(partial(_sketch, words=words), f"id {kind}, key long, bands array<long>, odd array<long>, bag binary")
    sketches = work.saved(sketches)
    bands = sketches.select("key", F.explode("bands").alias("band")).distinct()
    shared = bands.groupBy("band").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low != high")
    members = work.saved(bands.join(shared, "band", "left_semi"))
    bags = sketches.select("key", "odd", "bag").join(members.select("key").distinct(), "key", "left_semi")
    bags = work.saved(bags.dropDuplicates(["key"]))
    members = members.join(bags.select("key", (F.octet_length("bag") / 4).cast("int").alias("size"), "odd"), "key")
    rows = sketches.select("id", "key").join(_classes(members, bags, similarity, work), "key", "left")
    rows = rows.withColumn("component", F.coalesce("component", "key"))
    sizes = rows.groupBy("component").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(sizes, "component").select(
        F.col("id").alias(doc_id), "class_id", "class_size", F.col("key").alias("text_key"), F.col("component").alias("class_key")
    )


def one_per_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each class, the one with the smallest id, with all its columns."""
    work = Scratch(docs.sparkSession, "near-duplicates")
    classes = near_duplicates(docs, doc_id=doc_id, text=text, work=work, **options)
    first = F.min(F.struct(F.col(doc_id).isNull(), F.col(doc_id).alias("id"), F.col("text_key").alias("key")))
    kept = classes.groupBy("class_key").agg(first.alias("x")).select(F.col("x.id").alias("kept_id"), F.col("x.key").alias("kept_key"))
    kept = Scratch(docs.sparkSession, "kept").saved(kept)
    work.remove()
    key = F.xxhash64(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), F.col(f"`{doc_id}`").alias("id"), key.alias("key"))
    rows = rows.join(kept, rows.id.eqNullSafe(kept.kept_id) & (rows.key == kept.kept_key), "left_semi")
    return rows.dropDuplicates(["id", "key"]).select("document.*")
