"""Languages of held-out texts, and texts that have none."""

import random

from corpus_rows import ODD, SCHEMA, frame
from pyspark.sql import functions as F

from hidromet.llm.language import predict_languages

SYLLABLES = {"en": "the ing and th wh ed", "de": "ein ich sch ung der keit", "fr": "eau que oi les ment ou", "es": "ción os ar ña ado el"}


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choice(SYLLABLES[lang].split()) for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(5, 60))]
        rows.append((i, " ".join(words), lang, None, "x", None, "y"))
    rows += [(1000 + i, t, None, None, "x", None, "y") for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = predict_languages(docs, F.col("doc_id") % 4 == 2).join(docs.select("doc_id", "lang", "text"), "doc_id").collect()
    held = [r for r in got if r.held_out and r.lang]
    assert len(held) > 80 and sum(r.lang == r.lang_pred for r in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in got) and len(got) == len(rows)
    for r in got:
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or ""))


def test_no_labels(spark):
    got = predict_languages(frame(spark, ["some text"]), F.lit(False)).collect()
    assert [(r.lang_pred, r.score) for r in got] == [("und", 0.0)]
    assert predict_languages(frame(spark, []), F.lit(False)).count() == 0


def test_every_labelled_language_is_learned(spark):
    rows = []
    for i in range(205):  # made-up languages, each with letters of its own; the last has the fewest texts
        word = "".join(chr(0x4E00 + 50 * i + k) for k in range(8))
        rows += [(10 * i + k, f"{word} {word[k:]} {word[::-1]}", f"l{i:03}", None, "x", None, "y") for k in range(3 if i < 204 else 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r.lang_pred for r in predict_languages(docs, F.lit(False)).collect()}
    assert got[2040] == got[2041] == "l204"
