"""Benchmark passages against a search that tries every place."""

import hashlib
import re

from corpus_rows import corpus, frame

from hidromet.llm.contamination import contamination_report, without_contaminated


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items):
    w, hit, found = words(text), set(), set()
    for item, passage in items:
        p = words(passage)
        n = min(10, len(p))
        for at in range(len(p) - n + 1 if p else 0):
            for k in range(len(w) - n + 1):
                if w[k : k + n] == p[at : at + n]:
                    hit.update(range(k, k + n))
                    found.add(str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(w), len(hit), len(found), digest, bool(hit)


def test_every_occurrence_is_found(spark):
    texts = corpus(size=40)
    items = [(i, texts[7 * i].upper() if i % 2 else texts[7 * i]) for i in range(4)]
    items += [(10, "x"), (11, "123 x"), (12, ""), (13, None), (14, "word word word"), (2, texts[3]), (15, " ".join(texts[5].split()[-12:]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {i: expected(t, items) for i, t in enumerate(texts)}
    for block_bytes in (1 << 20, 500):
        got = contamination_report(frame(spark, texts), benchmark, block_bytes=block_bytes).collect()
        assert {r[0]: tuple(r[1:]) for r in got} == want
    kept = without_contaminated(frame(spark, texts), benchmark)
    assert kept.columns == frame(spark, []).columns
    assert {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if not w[-1]}
    assert contamination_report(frame(spark, texts), benchmark.limit(0)).where("contaminated").count() == 0
    assert contamination_report(frame(spark, []), benchmark).count() == 0
