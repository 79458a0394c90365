"""Remove passages that repeat across documents, found by content-defined chunks.

A gear hash rolls over the text, and a chunk ends at the white space where the
hash of the last bytes is small, or the least among ``LONGEST`` words in a row.
The cuts depend on nearby text alone, so an insertion changes few chunks around
it, and any long passage is cut alike wherever it stands.  Equal chunks meet by their
digest; the first keeps its place and a run of later ones is removed if it is
long enough to be a passage rather than a phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hidromet.llm.arrays import SPACES, Fingerprints, spans, text_slices
from hidromet.session import scratch_path

CHUNK_WORDS = 6
LONGEST = 12  # words in a row of which one at least ends a chunk
SLICE_BYTES = 2 << 20
GEAR = np.random.default_rng(20).integers(0, 2**32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """At each byte, the 32-bit gear hash of the 16 bytes up to it within its row."""
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    out = GEAR[data]
    for span in (1, 2, 4, 8):
        earlier = np.zeros_like(out)
        earlier[span:] = out[:-span] << np.uint32(2 * span)
        out = out + np.where(place >= span, earlier, np.uint32(0))
    return out


def least_nearby(values: np.ndarray, rows: np.ndarray, span: int) -> np.ndarray:
    """Whether each value is the least of some ``span`` neighbours in its row; equal ones all are."""
    n = len(values) - span + 1
    if n < 1:
        return np.zeros(len(values), bool)
    least = values[:n].copy()
    for k in range(1, span):
        np.minimum(least, values[k : k + n], out=least)
    whole = rows[:n] == rows[span - 1 :]
    out = np.zeros(len(values), bool)
    for k in range(span):
        out[k : k + n] |= whole & (values[k : k + n] == least)
    return out


def cut_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end, row and number of words of each chunk; a chunk begins and ends with a word."""
    starts, ends, rows = spans(data, offsets, SPACES)
    if not len(starts):
        return starts, ends, rows, starts
    hashes = gear_hashes(data, offsets)[ends - 1]
    cut = (hashes < np.uint32(2**32 // CHUNK_WORDS)) | least_nearby(hashes, rows, LONGEST)
    first = np.flatnonzero(np.append(True, cut[:-1] | (rows[1:] != rows[:-1])))
    last = np.append(first[1:], len(starts)) - 1
    return starts[first], ends[last], rows[first], last - first + 1


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's chunks, and the places of those that stand earlier in the same document."""
    for batch in batches:
        for first, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
            starts, ends, rows, _ = cut_chunks(data, offsets)
            values = Fingerprints(data).of(starts, ends).view(np.int64)
            order = np.lexsort((values, rows))
            same = (values[order[1:]] == values[order[:-1]]) & (rows[order[1:]] == rows[order[:-1]])
            again = np.sort(order[1:][same])
            bounds = np.searchsorted(rows, np.arange(len(offsets)))
            chunks = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))
            places = pa.array((again - bounds[rows[again]]).astype(np.int32))
            own = pa.ListArray.from_arrays(pa.array(np.searchsorted(again, bounds).astype(np.int32)), places)
            yield pa.RecordBatch.from_arrays([batch.column("doc").slice(first, len(offsets) - 1), chunks, own], ["doc", "chunks", "own"])


def _without(batches: Iterator[pa.RecordBatch], text: str, min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column("document")
        at = rows.type.get_field_index(text)
        texts, removed = [], []
        for value, repeated in zip(rows.field(text), batch.column("repeated")):
            if not repeated.is_valid:
                texts.append(value.as_py())
                removed.append(0)
                continue
            data = np.frombuffer(value.as_py().encode(), np.uint8)
            starts, ends, _, words = cut_chunks(data, np.array([0, len(data)]))
            again = np.zeros(len(starts) + 2, bool)
            again[np.array(repeated.as_py(), np.int64) + 1] = True
            edges = np.flatnonzero(again[1:] != again[:-1]).reshape(-1, 2)
            upto = np.append(0, np.cumsum(words))
            stays, done, lost = [], 0, 0
            for a, b in edges.tolist():
                if upto[b] - upto[a] >= min_words:
                    stop = int(starts[b]) if b < len(starts) else len(data)
                    stays.append(data[done : starts[a]].tobytes())
                    done, lost = stop, lost + int(upto[b] - upto[a])
            texts.append(b"".join([*stays, data[done:].tobytes()]).decode())
            removed.append(lost)
        fields = [rows.field(i) if i != at else pa.array(texts, rows.type.field(i).type) for i in range(rows.type.num_fields)]
        document = pa.StructArray.from_arrays(fields, fields=list(rows.type))
        yield pa.RecordBatch.from_arrays([document, pa.array(removed, pa.int64())], ["document", "removed_words"])


def remove_repeats(docs: DataFrame, min_words: int = 12, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``document`` (the input row with its text shortened) and ``removed_words``.

    A passage stays in one document and, within that, where it stands first.
    Rows with the same id and text count as one document and keep the same text.
    Null and empty texts stay as they are.
    """
    spark = docs.sparkSession
    body = F.col(f"`{text}`").cast("string")
    doc = F.xxhash64(F.col(f"`{doc_id}`"), body)
    path = scratch_path(spark, "chunks")
    columns = docs.select(doc.alias("doc"), body.alias("text"))
    columns.mapInArrow(_digests, "doc long, chunks array<long>, own array<int>").write.parquet(path)
    written = spark.read.parquet(path)
    chunks = written.select("doc", F.posexplode("chunks").alias("at", "digest"))
    firsts = chunks.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first != last")
    later = chunks.join(firsts.select("digest", "first"), "digest").where("doc != first").select("doc", "at")
    later = later.union(written.select("doc", F.explode("own").alias("at")))
    repeated = later.groupBy("doc").agg(F.collect_set("at").alias("repeated"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), doc.alias("doc"))
    rows = rows.join(repeated, "doc", "left").select("document", "repeated")
    kind = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(partial(_without, text=text, min_words=min_words), f"document {kind}, removed_words long")
