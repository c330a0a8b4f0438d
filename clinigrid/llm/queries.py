"""The corpus operations applied to a folder of Parquet tables, one function per query.

Every function takes ``(spark, base_dir)`` and returns a DataFrame with one row per
document (or vector, or finding), keyed by the integer ids of the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinigrid.llm import (
    decontamination, language, lines, mixing, sharding, simhash, substrings, toxicity, vectors,
)
from clinigrid.llm import personal_data as personal
from clinigrid.llm.words import read_texts
from clinigrid.session import checkpointed
from clinigrid.sources.tables import read_table


def _fold(parts: int):
    """Stable split of documents by id into ``parts`` folds."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    found = simhash.near_duplicates(read_texts(spark, base_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the share of the item that is covered."""
    return decontamination.benchmark_leaks(read_texts(spark, base_dir), read_table(spark, base_dir, "benchmark"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forty shards of nearly equal bytes; copies of a text lie together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_texts(spark, base_dir).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64("text").alias("copy"))
    placed = sharding.into_shards(checkpointed(docs), F.col("copy"), F.col("doc_id"), F.col("size"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out of training."""
    docs, held_out = read_texts(spark, base_dir), _fold(3) == 1
    model = toxicity.train_toxicity(docs, read_table(spark, base_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix of sources weighted 5, 2, 1 in turn takes."""
    sized = checkpointed(read_texts(spark, base_dir).select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    taken = mixing.with_copies(sized, mixing.mixing_plan(sized, F.col("size")))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out of training."""
    docs, held_out = read_texts(spark, base_dir), _fold(4) == 2
    model = language.train_language_model(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.language(model, F.col("text")).alias("_found")).select(
        "doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), "_found.score")


def vector_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and near-duplicate class of every embedding among those of its label."""
    found = vectors.near_vectors(read_table(spark, base_dir, "embeddings"))
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"), "kept")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_texts(spark, base_dir).select("doc_id", "text")
    found = personal.find_personal_data(docs, personal.train_trees(docs))
    ranks = F.transform("strict", lambda s: s["rank"])
    counts = [F.size(F.array_remove(ranks, rank)) for rank in range(len(personal.KINDS))]
    counts = [(F.size(ranks) - n).cast("long").alias(f"n_{kind}") for n, kind in zip(counts, personal.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal.written(F.col("strict")), 256).alias("base_sha256"),
                        personal.written(F.col("spans")).alias("spans"))


def recurring_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the long passages that another one keeps, and without the lines
    whose template recurs across documents; ``lines_dropped`` counts the latter."""
    docs = read_texts(spark, base_dir).select("doc_id", "text")
    return lines.drop_recurring_lines(docs, passages=True)


def without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document an earlier one has in runs of 50, and a hash of the others."""
    def summary(text: Column) -> Column:
        words = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))
        return F.struct(mixing.word_count(text).alias("n"), F.sha2(words, 256).alias("sha256"))

    docs = read_texts(spark, base_dir).select("doc_id", "text", mixing.word_count(F.col("text")).alias("n_words"))
    return substrings.drop_repeats(docs, summary).select(
        "doc_id", "n_words", (F.col("n_words") - F.col("text.n")).alias("n_removed"), F.col("text.sha256").alias("kept_sha256"))
