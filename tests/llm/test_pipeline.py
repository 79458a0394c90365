"""The stages in a row: what each removes, and that clean documents reach the end."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_on_a_folder_of_tables(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        assert docs.columns == columns
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[-1] > 0.7 * left[0]
    assert docs.groupBy("text").count().where("count > 1 and text != ''").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert packed.agg(F.max("offset") < 2048).first()[0]
