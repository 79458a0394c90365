"""Fill-in-the-middle examples against plain Python, and their exact way back."""

import hashlib
import re

from corpus_rows import corpus, frame

from hidromet.llm import infill
from hidromet.llm.infill import fill_in_middle, restore_texts

TEXTS = corpus() + ["a<P>b", "<S", "P> x <M", "é" * 40, "ab" * 700 + " ñ " + "c" * 900, "<", ">>", "́á", "1:2"]


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


def test_examples_equal_plain_python_and_lead_back(spark):
    rows = restore_texts(fill_in_middle(frame(spark, TEXTS))).collect()
    assert len(rows) == len(TEXTS)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        want = expected(r.doc_id, TEXTS[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == want
        assert r.restored == (TEXTS[r.doc_id] or "")
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(r.restored.encode()).hexdigest()


def test_units_of_texts_longer_than_a_block(monkeypatch):
    monkeypatch.setattr(infill, "BLOCK", 7)
    for text in ["abc def ñandú ghijklmnopqrstu, é", "x" * 30, "é" * 11, "a1" * 9]:
        data = infill.np.frombuffer(text.encode(), infill.np.uint8)
        units = infill.Units(data)
        starts = [len(text[: m.start()].encode()) for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text)]
        assert units.total == len(starts)
        assert [units.place(u) for u in range(units.total + 1)] == [*starts, len(data)]


def test_null_ids_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "one two", "z"), (None, "one two", "z"), (7, "one two", None)], "doc_id long, text string, n string")
    rows = fill_in_middle(docs).collect()
    assert len(rows) == 3 and len({r[1:] for r in rows if r.doc_id is None}) == 1
    assert restore_texts(fill_in_middle(docs.limit(0))).count() == 0
