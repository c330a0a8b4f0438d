"""From raw documents to training shards.

Every stage is a function of ``(spark, docs, base_dir)``. :func:`run` applies them in order
and writes each result to the session's shared folder, so that a later stage never
recomputes an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinigrid.llm import decontamination, mixing, sharding, simhash, toxicity
from clinigrid.llm.words import read_texts
from clinigrid.session import checkpointed, run_folder
from clinigrid.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that a model of the ``labels`` table finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, read_texts(spark, base_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of every group with nearly equal SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat and drop documents until the sources have their weights."""
    sized = checkpointed(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    return mixing.mixed(docs, mixing.mixing_plan(sized, F.col("size")))


def sharded(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Assign every document to one of 40 shards of nearly equal size, with its place there."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    return sharding.into_shards(docs, F.col("text"), F.col("doc_id"), size, shards=40)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; the result has ``shard`` and ``slot`` as well."""
    docs, folder = read_texts(spark, base_dir), run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
