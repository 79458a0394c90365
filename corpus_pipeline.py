"""From raw documents to training sequences, stage by stage.

``STAGES`` names the stages in order.  Each takes the session, the documents so
far and the folder of tables, and returns a DataFrame; all but the last return
documents with the same columns.  ``run`` applies them to the folder's
``documents``, writing each stage's result to the shared folder for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hidromet.llm import chunks, contamination, neardup, packing, quality
from hidromet.session import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return neardup.one_per_class(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds, and count the characters left."""
    shorter = chunks.remove_repeats(docs).select("document.*")
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return contamination.without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and cut into sequences of 2048 tokens, a row per piece of a document."""
    return packing.pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", drop_contaminated_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the folder's documents and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        path = scratch_path(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
