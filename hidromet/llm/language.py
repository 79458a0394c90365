"""Predict a text's language: first its family, then the language within the family.

Texts become hashed counts of three neighbouring bytes.  One linear support
vector machine per family tells it from the rest; within a family one machine
per pair of languages votes.  The machines learn from a bounded sample of
labelled texts; each text to predict is read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hidromet.llm.arrays import LOWER, text_slices

FEATURES = 2048
SAMPLE_PER_LANGUAGE = 1000
SLICE_BYTES = 2 << 20
UNKNOWN = "und"

# Families of widespread languages; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indic": ("hi", "bn", "ur", "mr", "ne", "gu", "pa"),
}
FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members}


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of unit length per text: square roots of its hashed counts of three bytes."""
    n = len(offsets) - 1
    out = np.zeros((n, FEATURES), np.float32)
    low = LOWER[data].astype(np.uint32)
    if len(low) > 2:
        code = (low[:-2] | low[1:-1] << np.uint32(8) | low[2:] << np.uint32(16)) * np.uint32(2654435761)
        bucket = (code >> np.uint32(32 - FEATURES.bit_length() + 1)).astype(np.int64)
        for i in range(n):
            out[i] = np.bincount(bucket[offsets[i] : max(offsets[i], offsets[i + 1] - 2)], minlength=FEATURES)
    np.sqrt(out, out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def train_machine(x: np.ndarray, positive: np.ndarray, rounds: int = 150, cost: float = 50.0) -> np.ndarray:
    """Weights and bias of a linear machine: squared hinge loss, both sides weighted alike."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = before = np.zeros(x.shape[1], np.float32)
    step = 1 / (1 + 4 * cost)
    for k in range(rounds):
        ahead = w + (k / (k + 3)) * (w - before)
        slack = np.maximum(0, 1 - y * (x @ ahead))
        before, w = w, ahead - step * (ahead - 2 * cost * (x.T @ (weight * y * slack)))
    return w


class LanguageModel:
    def __init__(self, x: np.ndarray, languages: list[str]) -> None:
        names = np.array(languages)
        family = np.array([FAMILY_OF.get(n, n) for n in languages])
        self.families = sorted(set(family.tolist()))
        self.members = {f: sorted(set(names[family == f].tolist())) for f in self.families}
        self.family_machines = [train_machine(x, family == f) for f in self.families] if len(self.families) > 1 else []
        self.pairs = {}
        for members in self.members.values():
            for a, b in combinations(members, 2):
                rows = (names == a) | (names == b)
                self.pairs[a, b] = train_machine(x[rows], names[rows] == a)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language and a score from 0 to 1: the family's share times the mean share of pairs won."""
        x = np.hstack([x, np.ones((len(x), 1), np.float32)])
        share = np.ones((len(x), len(self.families)))
        if self.family_machines:
            margin = 2 * (x @ np.array(self.family_machines).T).astype(float)
            share = np.exp(margin - margin.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
        best = share.argmax(axis=1)
        names, scores = np.full(len(x), UNKNOWN, object), share.max(axis=1)
        for i, f in enumerate(self.families):
            members, rows = self.members[f], np.flatnonzero(best == i)
            if len(members) > 1 and len(rows):
                won = np.zeros((len(rows), len(members)))
                for a, b in combinations(range(len(members)), 2):
                    p = 1 / (1 + np.exp(-4 * (x[rows] @ self.pairs[members[a], members[b]]).astype(float)))
                    won[:, a] += p
                    won[:, b] += 1 - p
                names[rows] = np.array(members, object)[won.argmax(axis=1)]
                scores[rows] *= won.max(axis=1) / (len(members) - 1)
            else:
                names[rows] = members[0]
        return names, scores


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
            rows = [r.tobytes() for r in features(data, offsets).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([batch.column("lang").slice(first, len(rows)), pa.array(rows, pa.binary())], ["lang", "x"])


def fit(labelled: DataFrame, text: str, language: str, sample: int = SAMPLE_PER_LANGUAGE, seed: int = 5) -> LanguageModel | None:
    """Learn every labelled language, from about ``sample`` texts of each."""
    rows = labelled.select(F.col(f"`{language}`").cast("string").alias("lang"), F.col(f"`{text}`").cast("string").alias("text"))
    rows = rows.where("lang is not null and text is not null")
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    large = {k: sample / n for k, n in sorted(counts.items()) if n > sample}
    chance = F.create_map(*(F.lit(v) for item in large.items() for v in item))[F.col("lang")] if large else F.lit(None)
    got = rows.where(F.rand(seed) < F.coalesce(chance, F.lit(1.0))).mapInArrow(_features, "lang string, x binary").collect()
    got = [r for r in got if any(r.x)]
    return LanguageModel(np.array([np.frombuffer(r.x, np.float16) for r in got], np.float32), [r.lang for r in got]) if got else None


def _predict(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    learned = model.value
    for batch in batches:
        for first, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
            n = len(offsets) - 1
            names, scores = learned.predict(features(data, offsets)) if learned else (np.full(n, UNKNOWN, object), np.zeros(n))
            texts = batch.column("text").slice(first, n)
            blank = np.array([not (t.is_valid and any(map(str.isalpha, t.as_py()))) for t in texts], bool)
            names[blank], scores[blank] = UNKNOWN, 0.0
            columns = [batch.column("id").slice(first, n), batch.column("held_out").slice(first, n), pa.array(names, pa.string()), pa.array(np.clip(scores, 0, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "held_out", "lang_pred", "score"])


def predict_languages(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", language: str = "lang", **options) -> DataFrame:
    """Per document, its predicted language and a score; those where ``held_out`` is true teach nothing.

    A text that is null or has no letters is ``und`` with score 0, and so is
    every text if no labelled one was given.  A null ``held_out`` counts as
    false in the result, but its document isn't learned from.  Repeated rows are
    predicted each, equal texts alike, and an empty table gives no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs.where(~held_out), text, language, **options))
    columns = docs.select(F.col(f"`{doc_id}`").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = columns.schema["id"].dataType.simpleString()
    out = columns.mapInArrow(partial(_predict, model=model), f"id {kind}, held_out boolean, lang_pred string, score double")
    return out.withColumnRenamed("id", doc_id)
