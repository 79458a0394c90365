"""Toxicity scores: held-out accuracy on made-up insults, and odd inputs."""

import random

import numpy as np
import pyarrow as pa
from corpus_rows import ODD
from pyspark.sql import functions as F

from hidromet.llm import toxicity
from hidromet.llm.toxicity import features, learn_lexicon, score_toxicity

SCHEMA = "doc_id long, text string, toxic int, id string, score string"
NONE = (np.zeros(0, np.uint64), np.zeros(0))


def made_up(n, seed=3):
    """Random words; every fourth text is called toxic and holds a few of eight invented insults."""
    rng = random.Random(seed)
    syllables = [a + b for a in "bdfglmnprst" for b in "aeiou"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 3)))
    insults = ["zukk" + s for s in ("a", "ero", "ito", "ado", "ble", "ing", "ent", "os")]
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(5, 60))]
        if i % 4 == 0:
            for _ in range(rng.randint(2, 5)):
                words.insert(rng.randint(0, len(words)), rng.choice(insults))
        rows.append((i, " ".join(words), int(i % 4 == 0), "x", None))
    return rows


def test_held_out_texts_are_told_apart_and_odd_ones_scored(spark):
    rows = made_up(1200)
    docs = spark.createDataFrame([*rows, *((5000 + i, t, None, None, "s") for i, t in enumerate(ODD))], SCHEMA)
    labels = docs.select("doc_id", "toxic").union(docs.select("doc_id", F.lit(None).cast("int")))
    found = score_toxicity(docs, labels, F.col("doc_id") % 3 == 0, trees=5).collect()
    assert len(found) == 1200 + len(ODD) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    held = [(r.predicted, rows[r.doc_id][2]) for r in found if r.held_out and r.doc_id < 5000]
    assert sum(p == y for p, y in held) >= 0.98 * len(held)
    assert all(not r.predicted for r in found if r.doc_id >= 5000)


def test_without_labels_or_with_one_class(spark):
    docs = spark.createDataFrame([(i, "a b", 1, None, None) for i in range(6)], SCHEMA)
    never = F.lit(False)
    assert {r.score for r in score_toxicity(docs, docs.select("doc_id", "toxic").limit(0), never).collect()} == {0.0}
    assert {r.score for r in score_toxicity(docs, docs.select("doc_id", "toxic"), never).collect()} == {1.0}
    assert score_toxicity(docs.limit(0), docs.select("doc_id", "toxic"), never).count() == 0


def test_the_lexicon_holds_insults_and_their_stem(spark):
    sample = spark.createDataFrame(made_up(400), SCHEMA)
    lexicon = learn_lexicon(sample)
    texts = pa.array(["zukkero", "ZUKKERO bado", "bado", "you zukkero", "zukker0 bado", "zukkxyz", None])
    density, weight, stems, close, second, shouted, mixed, spelled = features(texts, lexicon).T[:8]
    assert density.tolist() == [1, 0.5, 0, 0.5, 0, 0, 0]
    assert close.tolist() == [0, 0, 0, 1, 0, 0, 0] and second[3] == 0.5
    assert shouted[1] == 0.5 and mixed[4] > 0 and spelled[4] > 0 and (spelled[:4] == 0).all()


def test_a_long_text_is_measured_in_pieces(monkeypatch):
    text = " ".join(r[1] for r in made_up(60)) + " you YOU b4d! " * 40
    whole = features(pa.array([text, "x"]), NONE)
    monkeypatch.setattr(toxicity, "PIECE_BYTES", 500)
    assert np.allclose(features(pa.array([text, "x"]), NONE), whole)
