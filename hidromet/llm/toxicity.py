"""Score texts for toxicity with boosted trees over a few dense features.

The lexicon is learned: words, and stems of five bytes, that occur in toxic
texts far more often than in others.  A text's features are how densely it uses
the lexicon, how close such words stand to a second-person pronoun, and its rates
of capitals, punctuation and disguised words.  Gradient-boosted trees turn them
into a margin, and an isotonic regression on texts kept back from the trees turns
that into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hidromet.llm.arrays import LOWER, Fingerprints, mix, spans, text_pieces
from hidromet.session import scratch_path

PIECE_BYTES = 1 << 20
SAMPLE_PER_CLASS = 10_000
LEXICON_TERMS = 5_000
# Twice the log-likelihood ratio of a term that toxic texts use as often as others rarely exceeds this.
SURPRISE = 16.0
STEM_BYTES = 5
STEM = np.uint64(0x9E3779B97F4A7C15)
NEAR_WORDS = 5

SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos tú ti tuyo usted ustedes vosotros"
).split()
# Signs that stand for letters in disguised words.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

CAPITALS = np.zeros(256, bool)
CAPITALS[ord("A") : ord("Z") + 1] = True
LETTERS = CAPITALS.copy()
LETTERS[ord("a") : ord("z") + 1] = LETTERS[0x80:] = True
DISGUISES = np.zeros(256, bool)
PLAIN = LOWER.copy()
for sign, letter in LOOKALIKES.items():
    DISGUISES[ord(sign)], PLAIN[ord(sign)] = True, ord(letter)
DIGITS = np.zeros(256, bool)
DIGITS[ord("0") : ord("9") + 1] = True
MARKS = np.zeros(256, bool)
MARKS[0x21:0x7F] = ~(LETTERS | DIGITS)[0x21:0x7F]
SHOUTS = np.zeros(256, bool)
SHOUTS[[ord("!"), ord("?")]] = True


def _word_values(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    return np.sort(Fingerprints(LOWER[data]).of(np.append(0, ends[:-1]), ends))


PRONOUNS = _word_values(SECOND_PERSON)


class Words:
    """The words of some texts: runs of letters, with the text each is from and its value as a term and as a stem."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.starts, self.ends, self.rows = spans(data, offsets, ~LETTERS)
        values = Fingerprints(LOWER[data])
        self.terms = values.of(self.starts, self.ends)
        self.stems = mix(values.of(self.starts, np.minimum(self.ends, self.starts + STEM_BYTES)) ^ STEM)


def _weights(values: np.ndarray, lexicon: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Each value's weight in the lexicon (sorted values and their weights), 0 outside it."""
    terms, weights = lexicon
    if not len(terms):
        return np.zeros(len(values))
    at = np.minimum(np.searchsorted(terms, values), len(terms) - 1)
    return np.where(terms[at] == values, weights[at], 0.0)


def _closeness(hits: np.ndarray, pronouns: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each hit (a word's number), how near a pronoun of its text stands: 1 beside it, 0 beyond some words."""
    out = np.zeros(len(hits))
    if len(pronouns):
        after = np.searchsorted(pronouns, hits)
        for k in (np.maximum(after - 1, 0), np.minimum(after, len(pronouns) - 1)):
            apart = np.abs(pronouns[k] - hits)
            near = (rows[pronouns[k]] == rows[hits]) & (apart <= NEAR_WORDS)
            out = np.maximum(out, near * (1 - (apart - 1) / NEAR_WORDS))
    return out


def _measure(data: np.ndarray, offsets: np.ndarray, lexicon: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Per text its counts, which add up over pieces, and its largest weights, which don't."""
    n = len(offsets) - 1
    words = Words(data, offsets)
    term, stem = _weights(words.terms, lexicon), _weights(words.stems, lexicon)
    hits = np.flatnonzero(term > 0)
    second = np.flatnonzero(_weights(words.terms, (PRONOUNS, np.ones(len(PRONOUNS)))) > 0)
    capitals = np.append(0, np.cumsum(CAPITALS[data]))
    shouted = (capitals[words.ends] - capitals[words.starts] == words.ends - words.starts) & (words.ends - words.starts > 1)

    # Words with look-alike signs among their letters, and what they spell.
    starts, ends, rows = spans(data, offsets, ~(LETTERS | DISGUISES))
    signs = np.append(0, np.cumsum(DISGUISES[data]))
    mixed = signs[ends] - signs[starts]
    some = (mixed > 0) & (mixed < ends - starts)
    spelled = _weights(Fingerprints(PLAIN[data]).of(starts[some], ends[some]), lexicon)

    def per_text(at: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(at, weights, minlength=n).astype(float)

    def bytes_of(kind: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(kind[data]))
        return (total[offsets[1:]] - total[offsets[:-1]]).astype(float)

    counts = [
        per_text(words.rows),
        per_text(words.rows[hits]),
        per_text(words.rows, term),
        per_text(words.rows, stem),
        per_text(words.rows[hits], _closeness(hits, second, words.rows)),
        per_text(words.rows[second]),
        per_text(words.rows[shouted]),
        per_text(rows[some]),
        per_text(rows[some], spelled),
        np.diff(offsets).astype(float),
        bytes_of(LETTERS),
        bytes_of(CAPITALS),
        bytes_of(MARKS),
        bytes_of(SHOUTS),
    ]
    largest = np.zeros((2, n))
    np.maximum.at(largest[0], words.rows, term)
    np.maximum.at(largest[1], words.rows, stem)
    return np.array(counts).T, largest.T


COUNTS, LARGEST = 14, 2


def features(column: pa.Array, lexicon: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A row of dense features per text; a text without words has zeros."""
    counts, largest = np.zeros((len(column), COUNTS)), np.zeros((len(column), LARGEST))
    for rows, data, offsets in text_pieces(column, PIECE_BYTES):
        more, tops = _measure(data, offsets, lexicon)
        counts[rows] += more
        largest[rows] = np.maximum(largest[rows], tops)
    words, hits, term, stem, close, second, shouted, mixed, spelled, size, letters, capitals, marks, shouts = counts.T
    words, size, letters = np.maximum(words, 1), np.maximum(size, 1), np.maximum(letters, 1)
    dense = [hits / words, term / words, stem / words, close / np.maximum(hits, 1), second / words, shouted / words]
    dense += [mixed / words, spelled / words, capitals / letters, marks / size, shouts / size, np.log1p(hits), np.log1p(stem)]
    return np.hstack([np.array(dense).T, largest])


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct terms and stems with its label."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for rows, data, offsets in text_pieces(batch.column("text"), PIECE_BYTES):
            words = Words(data, offsets)
            pairs = np.empty(2 * len(words.rows), [("row", np.int64), ("term", np.uint64)])
            pairs["row"], pairs["term"] = np.tile(rows[words.rows], 2), np.append(words.terms, words.stems)
            pairs = np.unique(pairs)
            yield pa.RecordBatch.from_arrays([pa.array(pairs["term"].view(np.int64)), pa.array(toxic[pairs["row"]])], ["term", "toxic"])


def learn_lexicon(sample: DataFrame, size: int = LEXICON_TERMS) -> tuple[np.ndarray, np.ndarray]:
    """The terms that most clearly mark toxic texts, sorted, with the log of how much more often those use them."""
    totals = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.expr("count(*) as n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return np.zeros(0, np.uint64), np.zeros(0)
    used = sample.select("text", "toxic").mapInArrow(_terms, "term long, toxic int").groupBy("term")
    used = used.agg(F.expr("cast(sum(toxic) as double) as a"), F.expr("cast(sum(1 - toxic) as double) as b")).where("a >= 3")
    share = toxic / (toxic + clean)
    surprise = f"2 * (a * ln(a / ((a + b) * {share})) + if(b > 0, b * ln(b / ((a + b) * {1 - share})), 0))"
    weight = f"ln((a + 0.5) / (b + 0.5) * {(clean + 1) / (toxic + 1)})"
    marked = used.selectExpr("term", f"{surprise} as surprise", f"{weight} as weight").where(f"weight > 1 and surprise >= {SURPRISE}")
    rows = marked.orderBy(F.desc("surprise"), "term").limit(size).collect()
    terms = np.array([r.term for r in rows], np.int64).view(np.uint64)
    order = np.argsort(terms)
    return terms[order], np.array([r.weight for r in rows], float)[order]


def _features(batches: Iterator[pa.RecordBatch], lexicon) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dense = features(batch.column("text"), lexicon.value)
        kept = [n for n in batch.schema.names if n != "text"]
        column = pa.ListArray.from_arrays(np.arange(len(dense) + 1, dtype=np.int32) * dense.shape[1], dense.ravel())
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), column], [*kept, "dense"])


def _labelled_sample(docs: DataFrame, labels: DataFrame, held_out: Column, doc_id: str, text: str, label: str, sample: int) -> DataFrame:
    """Written out: up to about ``sample`` toxic and as many other texts, each with the number of texts it stands for.

    Equal texts share a part, so that no text is learned from and calibrated on.
    """
    spark = docs.sparkSession
    marks = labels.groupBy(F.col(f"`{doc_id}`").alias("id")).agg(F.max(F.col(f"`{label}`").cast("int")).alias("toxic")).where("toxic in (0, 1)")
    totals = {r.toxic: r.n for r in marks.groupBy("toxic").agg(F.expr("count(*) as n")).collect()}
    share = {t: min(1.0, sample / totals.get(t, 1)) for t in (0, 1)}
    chance = f"if(toxic = 1, {share[1]}D, {share[0]}D)"
    drawn = marks.where(f"pmod(xxhash64(id, 'toxicity'), 1000000007) < 1000000007 * {chance}")
    drawn = drawn.selectExpr("id", "toxic", f"1 / {chance} as weight")
    texts = docs.where(~held_out).select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    path = scratch_path(spark, "toxicity-sample")
    rows = texts.join(F.broadcast(drawn), "id").selectExpr("text", "toxic", "weight", "pmod(xxhash64(text), 4) as part")
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    held_out: Column,
    threshold: float = 0.3,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample: int = SAMPLE_PER_CLASS,
    trees: int = 20,
) -> DataFrame:
    """Per document, the probability that ``labels`` would call it toxic, and whether that reaches ``threshold``.

    Documents where ``held_out`` is true or null teach nothing.  The model learns
    from about ``sample`` labelled texts of each class; every text is scored
    whole.  A null text counts as empty; texts without words get the share that
    such labelled texts have.  Labels other than 0 and 1 are ignored, and of
    several labels for one id the largest counts.  If only one class is
    labelled, every score is that class; without any label it is 0.  Repeated
    rows are scored each and an empty table gives no rows.
    """
    spark = docs.sparkSession
    known = _labelled_sample(docs, labels, held_out, doc_id, text, label, sample)
    lexicon = spark.sparkContext.broadcast(learn_lexicon(known.where("part != 0")))
    path = scratch_path(spark, "toxicity-features")
    known.mapInArrow(partial(_features, lexicon=lexicon), "toxic int, weight double, part long, dense array<double>").write.parquet(path)
    learned = spark.read.parquet(path).withColumn("features", array_to_vector("dense")).coalesce(8)
    classes = {(r.kept_back, r.toxic) for r in learned.selectExpr("part = 0 as kept_back", "toxic").distinct().collect()}

    columns = docs.select(
        F.col(f"`{doc_id}`").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(f"`{text}`").cast("string").alias("text")
    )
    kind = columns.schema["id"].dataType.simpleString()
    if not {(False, 0), (False, 1)} <= classes:
        scored = columns.withColumn("score", F.lit(float(bool(classes) and all(toxic for _, toxic in classes))))
    else:
        model = GBTClassifier(labelCol="toxic", weightCol="weight", maxIter=trees, maxDepth=3, stepSize=0.3, seed=1).fit(learned.where("part != 0"))
        dense = columns.mapInArrow(partial(_features, lexicon=lexicon), f"id {kind}, held_out boolean, dense array<double>")
        scored = model.transform(dense.withColumn("features", array_to_vector("dense"))).withColumn("raw", vector_to_array("probability")[1])
        if {(True, 0), (True, 1)} <= classes:
            kept_back = model.transform(learned.where("part = 0")).withColumn("raw", vector_to_array("probability")[1])
            steps = IsotonicRegression(featuresCol="raw", labelCol="toxic", weightCol="weight", predictionCol="score").fit(
                kept_back.select("raw", "toxic", "weight")
            )
            scored = steps.transform(scored.select("id", "held_out", "raw"))
        else:
            scored = scored.withColumnRenamed("raw", "score")
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score"))
    return scored.select(F.col("id").alias(doc_id), "held_out", score.alias("score"), (score >= threshold).cast("int").alias("predicted"))
