"""Fill-in-the-middle examples: a document's middle moves behind its prefix and suffix.

A document becomes a piece table.  Its pieces say where they start and end in
one of two buffers that never change: the document's text and the sentinels.
Cutting splits a piece, an arrangement puts the pieces in another order, and the
inverse order restores the text.  Digests read the pieces where they lie, so a
text is only copied when the finished example is handed over.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hidromet.llm.arrays import text_slices

BLOCK = 1 << 20
SENTINELS = b"<P><S><M>"
SENTINEL = re.compile(b"<[PSM]>")
# Pieces before an arrangement: prefix, middle, suffix, then <P>, <S> and <M>.
ORDERS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}

LETTERS = np.zeros(256, bool)
LETTERS[ord("A") : ord("Z") + 1] = LETTERS[ord("a") : ord("z") + 1] = True
INNER = np.zeros(256, bool)
INNER[0x80:0xC0] = True


class PieceTable:
    """Pieces ``(buffer, start, end)`` over buffers that are never copied or changed."""

    def __init__(self, *buffers) -> None:
        self.buffers = [memoryview(b) for b in buffers]
        self.pieces = [(0, 0, len(self.buffers[0]))]

    def cut(self, *places: int) -> None:
        """Split the last piece at places in its buffer, given in ascending order."""
        buffer, start, end = self.pieces.pop()
        bounds = [start, *places, end]
        self.pieces += [(buffer, a, b) for a, b in zip(bounds, bounds[1:])]

    def arrange(self, order: tuple[int, ...]) -> None:
        self.pieces = [self.pieces[i] for i in order]

    def views(self) -> Iterator[memoryview]:
        return (self.buffers[b][start:end] for b, start, end in self.pieces)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for view in self.views():
            digest.update(view)
        return digest.hexdigest()


class Units:
    """The units of a text: runs of the letters A to Z in either case, and each other character.

    Only their number per block is kept, so a very long text takes little more
    memory than its bytes.
    """

    def __init__(self, data: np.ndarray) -> None:
        self.data = data
        self.counts = [int(np.count_nonzero(self._starts(at))) for at in range(0, len(data), BLOCK)]
        self.total = sum(self.counts)

    def _starts(self, at: int) -> np.ndarray:
        block = self.data[at : at + BLOCK]
        letters = LETTERS[block]
        goes_on = np.empty_like(letters)
        goes_on[:1] = at > 0 and LETTERS[self.data[at - 1]]
        goes_on[1:] = letters[:-1]
        return ~(letters & goes_on | INNER[block])

    def place(self, unit: int) -> int:
        """The byte at which a unit starts; the end of the text for the number after the last."""
        for k, count in enumerate(self.counts):
            if unit < count:
                return k * BLOCK + int(np.flatnonzero(self._starts(k * BLOCK))[unit])
            unit -= count
        return len(self.data)


def _characters(data: np.ndarray) -> int:
    return len(data) - int(np.count_nonzero(INNER[data]))


def _example(data: np.ndarray, key: str, plain_from: int, spm_below: int) -> tuple[PieceTable, int, str, int | None, int | None]:
    table, units = PieceTable(data, SENTINELS), Units(data)
    digest = hashlib.sha256(key.encode()).hexdigest()
    a, b, chance, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not units.total or chance % 100 >= plain_from or SENTINEL.search(data):
        return table, units.total, "plain", None, None
    first, second = (units.place(u) for u in sorted((a % (units.total + 1), b % (units.total + 1))))
    form = "spm" if order % 100 < spm_below else "psm"
    table.cut(first, second)
    table.pieces += [(1, 0, 3), (1, 3, 6), (1, 6, 9)]
    table.arrange(ORDERS[form])
    return table, units.total, form, _characters(data[:first]), _characters(data[first:second])


def _original(output: np.ndarray, form: str) -> PieceTable:
    """The text of an example: cut it at its sentinels and undo the arrangement."""
    table = PieceTable(output)
    if form in ORDERS:
        table.cut(*[place for found in SENTINEL.finditer(output) for place in found.span()])
        # The cut also leaves the empty piece before the first sentinel.
        del table.pieces[0]
        table.arrange(tuple(np.argsort(ORDERS[form])))
        del table.pieces[3:]
    return table


def _texts(tables: list[PieceTable]) -> pa.Array:
    return pa.array([b"".join(t.views()) for t in tables], pa.binary()).cast(pa.string())


def _transform(batches: Iterator[pa.RecordBatch], plain_from: int, spm_below: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column("text"), BLOCK):
            n = len(offsets) - 1
            keys = batch.column("key").slice(first, n).to_pylist()
            made = [_example(data[a:b], key, plain_from, spm_below) for a, b, key in zip(offsets, offsets[1:], keys)]
            tables, units, forms, prefixes, middles = zip(*made)
            columns = [
                batch.column("id").slice(first, n),
                pa.array(units, pa.int64()),
                pa.array(forms, pa.string()),
                pa.array(prefixes, pa.int64()),
                pa.array(middles, pa.int64()),
                _texts(tables),
                pa.array([t.sha256() for t in tables], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])


def fill_in_middle(
    docs: DataFrame, seed: int = 1, plain_from: int = 90, spm_below: int = 20, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One example per document: its text with the middle moved to the end.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain`` (unchanged).  ``plain_from`` and ``spm_below`` are
    percentages: of all documents to transform, and of those to put the suffix
    first.  Cuts and form follow from ``seed`` and the document's id alone, so
    repeated rows give equal examples.  Cuts fall between the ``n`` units of a
    text (see ``Units``).  A null text counts as empty and a null id as an empty
    one.  Empty texts and texts that hold a sentinel stay plain.  An empty table
    gives no rows; other columns are ignored.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{doc_id}`").cast("string"), F.lit("")))
    columns = docs.select(F.col(f"`{doc_id}`").alias("id"), key.alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = columns.schema["id"].dataType.simpleString()
    examples = columns.mapInArrow(
        partial(_transform, plain_from=plain_from, spm_below=spm_below),
        f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string",
    )
    return examples.withColumnRenamed("id", doc_id)


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column("output"), BLOCK):
            n = len(offsets) - 1
            forms = batch.column("form").slice(first, n).to_pylist()
            tables = [_original(data[a:b], form) for a, b, form in zip(offsets, offsets[1:], forms)]
            columns = [*batch.slice(first, n).columns, _texts(tables), pa.array([t.sha256() for t in tables], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "restored", "restored_sha256"])


def restore_texts(examples: DataFrame) -> DataFrame:
    """Add to each example the text it was made from, rebuilt from ``output`` and ``form`` alone."""
    added = [StructField("restored", StringType()), StructField("restored_sha256", StringType())]
    schema = StructType([*examples.schema.fields, *added])
    return examples.mapInArrow(_restore, schema)
