"""Base scores against plain counting, and a better score for texts that were held out."""

import math
import re
from collections import Counter
from pathlib import Path

import numpy as np
from corpus_rows import corpus, frame
from pyspark.sql import functions as F

from hidromet.llm import perplexity
from hidromet.llm.arrays import mix


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def test_scores(spark):
    texts = corpus(size=300)
    got = {r.doc_id: r for r in perplexity.score_texts(frame(spark, texts).repartition(4), F.col("doc_id") % 5 == 2).collect()}
    counts = Counter(w for i, t in enumerate(texts) if i % 5 != 2 for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        r, w = got[i], tokens(text)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 == 2, len(w), sum(counts[x] > 0 for x in w), n)
        assert math.isclose(r.base_score, math.fsum(math.log10((counts[x] + 1) / (n + v + 1)) for x in w), abs_tol=1e-6)
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert all(r.score <= 0 for r in got.values())


def test_counts_merged_in_several_steps_give_the_same_scores(spark):
    texts = [*corpus(size=120), None, "", "word " * 50_000]
    docs = frame(spark, texts).repartition(9, "doc_id")
    one, many = ({r.doc_id: r for r in perplexity.score_texts(docs, F.col("doc_id") % 5 == 2, slice_bits=b).collect()} for b in (8, 1))
    assert one == many and len(one) == len(texts)


def test_every_merging_step_exchanges_a_fixed_number_of_rows_per_block(spark, tmp_path):
    grams = np.sort(mix(np.arange(1000, dtype=np.uint64)))
    for blocks, steps in ((4, 1), (16, 2), (40, 3)):
        slices = [r for k in range(blocks) for r in perplexity._slices(0, k, grams, np.ones(1000), 2).to_pylist()]
        table = spark.createDataFrame(slices, "kind int, branch long, unit long, grams binary, counts binary")
        totals = perplexity.corpus_counts(table, blocks, f"{tmp_path}/{blocks}", 2).collect()
        assert all((perplexity.unpacked(r.totals, np.int64) == blocks).all() for r in totals)
        assert (sum(r.distinct for r in totals), sum(r.seen for r in totals)) == (1000, 1000 * blocks)
        written = [spark.read.parquet(str(p)).count() for p in Path(f"{tmp_path}/{blocks}").glob("totals*")]
        assert len(written) == steps and max(written) <= 2 * 4 * blocks


def test_nothing_to_learn_from(spark):
    rows = perplexity.score_texts(frame(spark, ["a b", None]), F.lit(True)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in rows) == [(1, 0, 0), (3, 0, 0)]
    assert all(math.isfinite(r.score) for r in rows)
    assert perplexity.score_texts(frame(spark, []), F.lit(True)).count() == 0


def test_weights_follow_the_better_estimate():
    weights = perplexity.learn_weights([(3, 20, 4, 900), (3, -9999, 8, 100), (5, -9999, 8, 50)])
    assert weights[3][0] > 0.8 and weights[5][1] > 0.9
    assert all(math.isclose(sum(w), 1) for w in weights)


def test_scores_do_not_depend_on_how_the_corpus_is_cut_into_blocks(spark):
    docs = frame(spark, corpus(size=100))
    one, many = ({r.doc_id: r.score for r in perplexity.score_texts(docs.repartition(n, "doc_id"), F.col("doc_id") % 5 == 2).collect()} for n in (1, 6))
    assert all(math.isclose(one[i], many[i], rel_tol=1e-6) for i in one)
