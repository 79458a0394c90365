"""The corpus operators applied to a folder of tables, with the settings meant for production.

Each function takes a session and the folder that holds ``documents.parquet``
and the other tables, reads a table whole, and returns one row per document
unless it says otherwise.  Files of public tokenizers come from the folder
``tokenizers``, by default the one named by the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hidromet.llm import centroids, chunks, contamination, infill, language, neardup, packing, perplexity, quality, shards, suffixes, tokencount, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(folder: str | None, file: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie inside passages of ten words from the benchmark."""
    return contamination.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens; a row per piece."""
    pieces = packing.pack_sequences(_table(spark, folder, "documents"), _tokenizer(tokenizers, "word_bpe_49k.json"))
    return pieces.drop("ids")


def unigram_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How many pieces a unigram tokenizer makes of each document."""
    pieces = tokencount.scored_pieces(_tokenizer(tokenizers, "piece_bpe_32k.model"))
    return tokencount.count_tokens(_table(spark, folder, "documents"), pieces)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether the rules keep it."""
    return quality.quality_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def _held_out(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    return language.predict_languages(_table(spark, folder, "documents"), _held_out(4))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without passages that another document holds already."""
    rows = chunks.remove_repeats(_table(spark, folder, "documents"))
    return rows.select("document.doc_id", "document.text", "removed_words")


def balanced_shards(spark: SparkSession, folder: str, count: int = 24) -> DataFrame:
    """The shard of each document and its place there, for shards of near equal bytes."""
    rows = shards.assign_shards(_table(spark, folder, "documents"), count, ["n_chars", "lang", "source"])
    return rows.select("*", F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of each document: runs of five words, at least 0.8 alike."""
    return neardup.near_duplicates(_table(spark, folder, "documents")).drop("text_key", "class_key")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document, learned from six sevenths of them."""
    return perplexity.score_texts(_table(spark, folder, "documents"), _held_out(7))


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the strings of 400 bytes that start elsewhere too.

    ``n_bytes`` is the size before.  Where a cut leaves part of a character, ``text`` has U+FFFD;
    the digest is that of the bytes themselves.
    """
    rows = suffixes.cut_repeated_strings(_table(spark, folder, "documents"))
    return rows.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        (F.size("bounds") / 2).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, learned from three quarters of the labelled ones."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"), _held_out(4))


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of the example and of the text rebuilt from it."""
    return infill.restore_texts(infill.fill_in_middle(_table(spark, folder, "documents"))).drop("output", "restored")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding of 64 finite components, with its distance from the centroid."""
    members, clusters = centroids.cluster_vectors(_table(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    return members.join(F.broadcast(clusters.select("cluster", "cluster_inertia", "inertia", digest)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
