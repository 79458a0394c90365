"""Repeated strings against a table of every string of the length."""

import hashlib
from collections import Counter

import pytest
from corpus_rows import corpus, frame

from hidromet.llm import queries
from hidromet.llm.suffixes import cut_repeated_strings


@pytest.mark.parametrize("length", [2, 17, 60, 400])
def test_every_repeated_string_goes(spark, length):
    data = [(t or "").encode() for t in corpus()]
    times = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    rows = {r.doc_id: r for r in cut_repeated_strings(frame(spark), length=length).collect()}
    assert len(rows) == len(data)
    for i, d in enumerate(data):
        gone = {k for p in range(len(d) - length + 1) if times[d[p : p + length]] > 1 for k in range(p, p + length)}
        assert rows[i].kept == bytes(b for k, b in enumerate(d) if k not in gone)
        assert rows[i].n_bytes == len(d)
        spans = [range(a, b) for a, b in zip(rows[i].bounds[::2], rows[i].bounds[1::2])]
        assert {k for s in spans for k in s} == gone
        assert all(a.stop < b.start for a, b in zip(spans, spans[1:]))


def test_query_gives_the_text_that_is_left(spark, tmp_path):
    """Made-up texts; the shared passage ends inside a character, as é and è start with the same byte."""
    shared = " ".join(f"word{i}" for i in range(70))
    texts = ["First. " + shared + "é one", shared + "è two", "Nothing of it.", None]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in queries.without_repeated_strings(spark, str(tmp_path)).collect()}
    assert [rows[i].text for i in range(4)] == ["First. \ufffd one", "\ufffd two", "Nothing of it.", ""]
    assert [rows[i].n_removed for i in range(4)] == [len(shared) + 1, len(shared) + 1, 0, 0]
    assert rows[0].kept_sha256 == hashlib.sha256(b"First. \xa9 one").hexdigest()


def test_no_documents(spark):
    assert cut_repeated_strings(frame(spark, [])).count() == 0
