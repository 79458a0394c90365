"""Classes against all pairs, and signatures against the similarity they estimate."""

from collections import Counter

import numpy as np
from corpus_rows import corpus, frame, rows

from hidromet.llm.neardup import bag_signatures, near_duplicates, one_per_class, parities


def bag(text):
    w = (text or "").lower().split(" " if text and "\x1c" in text else None)
    return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def expected(texts):
    bags, label = [bag(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            same = (texts[i] or "") == (texts[j] or "")
            if same or a and b and sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_classes_equal_all_pairs(spark):
    texts = corpus(size=80)
    got = {r.doc_id: r.class_id for r in near_duplicates(frame(spark, texts)).collect()}
    want = expected(texts)
    assert [got[i] for i in range(len(texts))] == want
    kept = one_per_class(frame(spark, texts))
    assert kept.columns == frame(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want))


def test_a_group_whose_members_are_near_some_others_only(spark):
    words = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(24):  # each text changes one more word of the last, so the ends of the chain differ
        words[i * 37 % 200] = f"new{i}"
        texts.append(" ".join(words))
    texts += [" ".join(words[:100]) + f" {i}" * 90 for i in range(20)]
    got = {r.doc_id: r.class_id for r in near_duplicates(frame(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts)


def test_rows_without_ids_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, *r[1:]) for r in rows(["a b c d e f", "g h i j k l", "a b c d e f"])], frame(spark, []).schema)
    assert sorted(r.text for r in one_per_class(docs).collect()) == ["a b c d e f", "g h i j k l"]
    assert near_duplicates(frame(spark, [])).count() == 0


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    runs = rng.integers(1, 2**63, 200, dtype=np.uint64)
    a, b = rng.integers(1, 9, 200), rng.integers(1, 9, 200)
    both = bag_signatures(np.tile(runs, 2), np.repeat([0, 1], 200), np.concatenate([a, b]), 2, 4096)
    assert abs(np.mean(both[0] == both[1]) - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_parities_never_differ_more_than_the_multisets():
    rng = np.random.default_rng(5)
    for size in (0, 1, 50, 3000):
        a, b = (rng.integers(0, 2 * size + 1, size).astype(np.uint32) for _ in range(2))
        marks, rows = np.concatenate([a, b]), np.repeat([0, 1], size)
        x, y = parities(marks, rows, 2)
        apart = np.unpackbits((x ^ y).view(np.uint8)).sum()
        a, b = Counter(a.tolist()), Counter(b.tolist())
        assert apart <= ((a - b) + (b - a)).total()
        assert (apart > 0) == (a != b)
