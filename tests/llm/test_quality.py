"""Quality counts against plain Python, and the promise of the chosen cut-offs."""

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from hidromet.llm.quality import binomial_tail, choose_cutoffs, keep_good, measured, quality_report

TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a b c a b c a b",
    "x x x x x x",
    "La ñ é.\nLa ñ é.\n \nother # line $$ <b>\x0bva\x1cl",
    "same\n same\nsame\n\n\nsame",
    "w1 w2 w3 w4 w1 w2 w3 w5 w2 w3 w4 " * 3,
    " ".join(f"u{i}" for i in range(5000)) + " u1 u2 u3",
]
SCHEMA = "doc_id long, text string, lang string, n_words string"


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    hit = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(hit)


def test_counts_equal_plain_python(spark):
    docs = spark.createDataFrame([(i, t, None, "clash") for i, t in enumerate(TEXTS)], SCHEMA)
    got = measured(docs).select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: expected(t) for i, t in enumerate(TEXTS)}


def test_a_very_long_text_of_different_words_has_no_repeats(spark):
    docs = spark.range(1).selectExpr("id AS doc_id", "array_join(transform(sequence(1, 500000), i -> conv(i, 10, 36)), ' ') AS text", "'en' AS lang")
    assert measured(docs).select("n_words", "n_repeat_words").first() == (500_000, 0)


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (3, 40), (10, 100), (30, 3000), (10, 10)]
    df = spark.createDataFrame(cases, "k long, n long")
    for r in df.select("k", "n", binomial_tail(F.col("k"), F.col("n"), 0.02).alias("p")).collect():
        want = math.fsum(math.comb(r.n, j) * 0.02**j * 0.98 ** (r.n - j) for j in range(r.k + 1))
        assert math.isclose(r.p, want, rel_tol=1e-9)


def labelled(spark, n):
    """Made-up texts: every fifth is full of symbols and labelled poor."""
    rows = []
    for i in range(n):
        words = [f"w{(i * 37 + k * k) % 9973}" for k in range(60)]
        rows.append((i, " ".join(w + "$$" * (i % 5 == 0) for w in words), "en", None))
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs, docs.select("doc_id", F.when(F.col("doc_id") % 5 == 0, 0).otherwise(1).alias("quality"))


def test_poor_documents_go_and_good_ones_stay(spark):
    docs, labels = labelled(spark, 2000)
    got = quality_report(docs, labels).where("not base_failed").select("doc_id", "kept").collect()
    assert len(got) == 2000 and all(r.kept == (r.doc_id % 5 != 0) for r in got)
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 1600


def test_too_few_labels_reject_nothing(spark):
    docs, labels = labelled(spark, 40)
    assert quality_report(docs, labels).where("kept").count() == 40
    assert quality_report(docs.limit(0), labels.limit(0)).count() == 0


def test_a_cutoff_that_loses_good_documents_is_not_chosen(spark):
    rows = [(i % 2, 100, 100, 0, 0, 10 if i % 20 == 1 else 0, 1, 0, "en") for i in range(20000)]
    names = "good int, n_words long, word_chars long, n_symbols long, n_exclamations long, n_repeat_words long, n_lines long, n_dup_lines long, stratum string"
    assert choose_cutoffs(spark.createDataFrame(rows, names)).count() == 0


def test_a_language_tested_on_its_own_never_gets_the_pooled_cutoffs(spark):
    docs, labels = labelled(spark, 2040)
    # Made-up mix: the last 40 texts are of a language whose good texts are full of symbols.
    own = F.col("doc_id") >= 2000
    docs = docs.withColumn("lang", F.when(own, "xx")).withColumn("text", F.when(own, F.replace("text", F.lit(" "), F.lit("$$ "))).otherwise(F.col("text")))
    labels = labels.withColumn("quality", F.when(own, 1).otherwise(F.col("quality")))
    got = {r.doc_id: r.kept for r in quality_report(docs, labels).collect()}
    assert all(got[i] == (i >= 2000 or i % 5 != 0) for i in range(2040))
