"""The pipeline on a small export: each stage keeps the columns, and what it decides takes effect."""

import corpus_pipeline


def test_stages_follow_each_other(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    mixed = corpus_pipeline.run(spark, sf001)
    assert mixed.columns == [*docs.columns, "epoch"]
    assert 0 < mixed.select("doc_id").distinct().count() < docs.count()
    assert mixed.where(r"text rlike '[a-z0-9]@mail[0-9]'").count() == 0
