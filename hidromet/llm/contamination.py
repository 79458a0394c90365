"""Find benchmark passages inside documents with Wu-Manber search over words.

The patterns are all runs of ``window`` consecutive words of each benchmark
item.  Patterns of one length share three tables: how far a pair of words lets
the search jump ahead, which patterns end in a pair, and, among those, which
begin with a pair.  Only patterns that agree at both ends are compared in full.

The benchmark is cut into blocks of bounded size.  Each block is sent to the
executors once and the documents pass through the blocks in turn, so any
benchmark size works without a shuffle of the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 16 << 20

# Bytes that can be part of a word (digits, letters, all of non-ASCII) map to
# themselves in lower case, all others to a space.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split() if text else []


class Patterns:
    """Search tables for patterns that all have ``length`` words."""

    def __init__(self, length: int, patterns: dict[tuple[int, ...], set[str]], base: int) -> None:
        self.length, self.base, self.owners = length, base, patterns
        self.pair = min(length, 2)
        self.far = length - self.pair + 1
        self.shift: dict[int, int] = {}
        self.ends: dict[int, dict[int, list[tuple[int, ...]]]] = defaultdict(lambda: defaultdict(list))
        for p in patterns:
            for end in range(self.pair, length + 1):
                key = self.key(p, end - 1)
                self.shift[key] = min(self.shift.get(key, self.far), length - end)
            self.ends[self.key(p, length - 1)][self.key(p, self.pair - 1)].append(p)

    def key(self, ids: list[int] | tuple[int, ...], last: int) -> int:
        return ids[last - 1] * self.base + ids[last] if self.pair == 2 else ids[last]

    def find(self, ids: list[int]) -> Iterator[tuple[int, tuple[int, ...]]]:
        """First word and pattern of every occurrence."""
        at, n, length, base, shift, far = self.length - 1, len(ids), self.length, self.base, self.shift, self.far
        two = self.pair == 2
        while at < n:
            key = ids[at - 1] * base + ids[at] if two else ids[at]
            jump = shift.get(key, far)
            if jump:
                at += jump
                continue
            first = at - length + 1
            for p in self.ends[key].get(self.key(ids, first + self.pair - 1), ()):
                if tuple(ids[first : at + 1]) == p:
                    yield first, p
            at += 1


class Matcher:
    """All patterns of a list of (item id, text)."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int) -> None:
        self.ids: dict[bytes, int] = {}
        by_length: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            ids = tuple(self.ids.setdefault(w, len(self.ids) + 1) for w in words_of(text))
            length = min(len(ids), window)
            for at in range(len(ids) - length + 1 if ids else 0):
                by_length[length][ids[at : at + length]].add(item)
        self.groups = [Patterns(n, dict(p), len(self.ids) + 1) for n, p in sorted(by_length.items())]

    def search(self, words: list[bytes], hit: bytearray, items: set[str]) -> None:
        """Mark the words inside occurrences in ``hit`` and add the items found."""
        known = self.ids.get
        ids = [known(w, 0) for w in words]
        for group in self.groups:
            for first, pattern in group.find(ids):
                hit[first : first + group.length] = b"\1" * group.length
                items.update(group.owners[pattern])


def _scan(batches: Iterator[pa.RecordBatch], block, window: int, text: str) -> Iterator[pa.RecordBatch]:
    matcher = Matcher(block.value, window)
    for batch in batches:
        rows = batch.column("document")
        hits, found = [], []
        for value, before, items in zip(rows.field(text), batch.column("hit"), batch.column("items")):
            words = words_of(value.as_py())
            hit, got = bytearray(before.as_py() or bytes(len(words))), set(items.as_py() or ())
            matcher.search(words, hit, got)
            hits.append(bytes(hit))
            found.append(sorted(x for x in got if x is not None))
        counts = pa.array([sum(h) for h in hits], pa.int64())
        columns = [rows, pa.array(hits, pa.binary()), pa.array(found, pa.list_(pa.string())), counts]
        yield pa.RecordBatch.from_arrays(columns, ["document", "hit", "items", "n_hit"])


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per document: ``document`` (the whole input row), ``hit``, ``items``, ``n_hit``.

    ``hit`` has a byte for each word, 1 if the word is inside a passage;
    ``items`` lists the benchmark items found, ``n_hit`` counts the marked words.
    A null text has no words.  A benchmark text without words matches nothing.
    Repeated items count once; an item with a null id marks words but is not
    listed.  An empty benchmark leaves every document clean.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("string").alias("text"))
    items = items.where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    out = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"),
        F.lit(None).cast("binary").alias("hit"),
        F.lit(None).cast("array<string>").alias("items"),
        F.lit(None).cast("long").alias("n_hit"),
    )
    schema = out.schema
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k)
        shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in part.collect()])
        out = out.mapInArrow(partial(_scan, block=shared, window=window, text=text), schema)
    return out


def contamination_report(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Per document: words, words inside benchmark passages, and a digest of the items found."""
    found = find_passages(docs.select(doc_id, text), benchmark, text=text, **options)
    return found.select(
        F.col(f"document.{doc_id}"),
        F.octet_length("hit").cast("long").alias("n_words"),
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    return find_passages(docs, benchmark, **options).where("n_hit = 0").select("document.*")
