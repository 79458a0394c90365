"""Pack a corpus into fixed token windows: concatenate all documents and cut.

The first pass tokenizes every document once and writes its ids with the
document's position among the tokens of its partition.  Prefix sums over the
partitions' totals, one number each, turn that into a position in the whole
corpus.  The second pass cuts each document at the multiples of the window.
No row is moved between partitions, and only the last window is not full.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hidromet.llm.arrays import SPACES, text_slices
from hidromet.session import scratch_path

SLICE_BYTES = 4 << 20
CACHED_WORDS = 450_000
WORD_END = "</w>"
# Letters that no normalisation changes but lower-casing; in UTF-8, those outside ASCII start with C3.
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
TIMES, DIVIDED = "×÷".encode()[1::2]
ALPHANUMERIC = np.array([chr(c).isalnum() and c < 128 for c in range(256)])
SYMBOL = np.array([0x20 < c < 0x7F for c in range(256)]) & ~ALPHANUMERIC


def _word_starts(data: np.ndarray, offsets: np.ndarray, symbols: bool) -> np.ndarray:
    """Which bytes start a word: after white space and, with ``symbols``, at a symbol after a letter or digit."""
    starts = np.ones(len(data) + 1, bool)
    starts[1:] = SPACES[data]
    if symbols:
        ends = ALPHANUMERIC[data]
        ends[1:] |= (data[:-1] == 0xC3) & (data[1:] != TIMES) & (data[1:] != DIVIDED)
        starts[1:-1] |= ends[:-1] & SYMBOL[data[1:]]
    starts[offsets] = True
    return starts[:-1] & ~SPACES[data]


class CachedTokenizer:
    """Token ids of texts, for byte-level tokenizers that lower-case and mark word ends.

    No token may cross white space or the place between a letter or digit and a
    symbol after it; only special tokens may hold the latter.  Texts are cut
    there, and each distinct word is tokenized once while the cache holds it.
    New words of plain letters go through the tokenizer as one text, whose ids
    are cut after each word's last token.  Ids are kept as little-endian 32-bit
    numbers.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        # The same model without the steps that leave plain lower-case letters as they are.
        self.plain = Tokenizer(self.tokenizer.model)
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), to_bytes])
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.last[[i for piece, i in vocabulary.items() if piece.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}

    def _encode(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encode_plain(self, words: list[str]) -> list[bytes]:
        """One text for all words; each is one run of lower-case letters, so one word end."""
        ids = np.array(self.plain.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist()
        if len(ends) != len(words):
            return self._encode(words)
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, words: list[str]) -> None:
        plain = {w: w.lower() for w in words if PLAIN.fullmatch(w)}
        lower = list(set(plain.values()).difference(self.known))
        self.known.update(zip(lower, self._encode_plain(lower)))
        self.known.update({w: self.known[small] for w, small in plain.items()})
        others = [w for w in words if w not in plain]
        self.known.update(zip(others, self._encode(others)))

    def encode_slice(self, data: np.ndarray, offsets: np.ndarray, tail: bytes = b"") -> pa.Array:
        """The ids of each text between two offsets, followed by ``tail``."""
        raw = data.tobytes()
        starts = _word_starts(data, offsets, symbols=not any(token in raw for token in self.special))
        before = np.searchsorted(np.flatnonzero(starts), offsets)
        inside = ~SPACES[data]
        letters = data[inside]
        bounds = np.append(np.flatnonzero(starts[inside]), len(letters))
        words = pa.Array.from_buffers(
            pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(letters)]
        ).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_WORDS:
            self.known = {w: self.known[w] for w in distinct if w in self.known}
        self._learn([w for w in distinct if w not in self.known])
        # The tail is one more word at the end of each text.
        places = np.insert(words.indices.to_numpy(), before[1:], len(distinct))
        ids = pa.array([*map(self.known.__getitem__, distinct), tail], pa.large_binary()).take(pa.array(places))
        ends = np.frombuffer(ids.buffers()[1], np.int64)[before + np.arange(len(before))]
        return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), ids.buffers()[2]])

    def encode(self, texts: list[str]) -> list[bytes]:
        slices = text_slices(pa.array(texts, pa.string()), SLICE_BYTES)
        return [ids for _, data, offsets in slices for ids in self.encode_slice(data, offsets).to_pylist()]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> CachedTokenizer:
    """One tokenizer per process, so that its words stay known from task to task."""
    return CachedTokenizer(definition)


def _tokenize(batches: Iterator[pa.RecordBatch], definition, end: int) -> Iterator[pa.RecordBatch]:
    tokenizer = _tokenizer(definition.value)
    part, total, tail = TaskContext.get().partitionId(), 0, np.array([end], "<u4").tobytes()
    for batch in batches:
        for first, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
            ids = tokenizer.encode_slice(data, offsets, tail)
            sizes = np.diff(np.frombuffer(ids.buffers()[1], np.int64)) // 4
            before = total + np.cumsum(sizes) - sizes
            total += int(sizes.sum())
            some = batch.column("id").slice(first, len(ids))
            columns = [some, pa.array(np.full(len(ids), part, np.int32)), pa.array(before), pa.array(sizes), ids.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "part", "before", "n", "ids"])


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, starts, pieces = [], [], []
        begins = batch.column("begin").to_pylist()
        for k, (begin, ids) in enumerate(zip(begins, batch.column("ids"))):
            data = memoryview(ids.as_buffer())
            n = len(data) // 4
            at = 0
            while at < n:
                to = min(n, at + window - (begin + at) % window)
                rows.append(k)
                starts.append(at)
                pieces.append(data[4 * at : 4 * to])
                at = to
        at = np.array(starts, np.int64)
        place = np.array(begins, np.int64)[rows] + at if rows else at
        columns = [
            batch.column("id").take(pa.array(rows, pa.int64())),
            pa.array(at),
            pa.array(np.array([len(p) // 4 for p in pieces], np.int64)),
            pa.array([zlib.crc32(p) for p in pieces], pa.int64()),
            batch.column("n").take(pa.array(rows, pa.int64())),
            pa.array(place // window),
            pa.array(place % window),
            pa.array([bytes(p) for p in pieces], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])


def pack_sequences(
    docs: DataFrame, tokenizer_file: str, end: int = 1, window: int = 2048, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of a document: where it comes from, where it goes, and its ids.

    ``start`` and ``length`` place the piece in its document's ``doc_tokens``
    ids, ``sequence_id`` and ``offset`` in the windows.  ``ids`` holds the
    piece's ids and ``ids_crc32`` their checksum, both as little-endian 32-bit
    numbers.  Each document ends with the id ``end``, so a null or empty text is
    that id alone.  Repeated rows are packed each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    columns = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = columns.schema["id"].dataType.simpleString()
    path = scratch_path(spark, "tokens")
    columns.mapInArrow(
        partial(_tokenize, definition=definition, end=end), f"id {kind}, part int, before long, n long, ids binary"
    ).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)
    totals = tokens.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    placed = tokens.join(F.broadcast(offsets), "part").select("id", (F.col("first") + F.col("before")).alias("begin"), "n", "ids")
    pieces = placed.mapInArrow(
        partial(_cut, window=window),
        f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary",
    )
    return pieces.withColumnRenamed("id", doc_id)
