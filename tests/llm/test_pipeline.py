"""The pipeline's stages keep documents' other columns, whatever they are called."""

from pyspark.sql import functions as F

import corpus_pipeline
from missive.llm.work import store

NAMES = ("score", "number", "digest", "slot", "place", "_row", "_bytes", "node", "odd.name")


def test_other_columns_go_through_all_stages(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in NAMES})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = store(stage(spark, docs, small), name)
        assert kept.columns == docs.columns
        docs = kept
    assert docs.count() > 100
    same = [F.col(f"`{name}`") == F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in NAMES]
    assert docs.where(~F.forall(F.array(*same), lambda equal: equal)).isEmpty()
