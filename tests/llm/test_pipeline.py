import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clinigrid.sources.tables import read_table


def test_stages_keep_columns_and_drop_what_they_should(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, base, "documents")
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, base).persist()
        if name != "sharding":
            assert docs.columns == before.columns
        if name not in ("source mixing", "sharding"):
            assert 0.7 * before.count() < docs.count() <= before.count()
            assert docs.join(before, "doc_id", "left_anti").isEmpty()
    assert docs.select("shard").distinct().count() == 40
    assert corpus_pipeline.run(spark, base).count() == docs.count()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_documents(spark, data_dir, name, stage):
    base = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, base, "documents").limit(20)
    odd = docs.unionByName(docs).select(*[F.when(F.rand(k) > 0.2, F.col(c)).alias(c) for k, c in enumerate(docs.columns)], F.lit(1).alias("copies"))
    odd = spark.createDataFrame(odd.collect(), odd.schema)
    assert set(odd.columns) <= set(stage(spark, odd, base).columns)
    assert stage(spark, odd, base).count() >= 0
    assert stage(spark, odd.limit(0), base).count() == 0
