"""Credentials left in texts: candidates by form, false positives removed by a random forest.

Candidates are all values assigned to a name like ``password`` or ``api_key``, and any long run
of key-like characters with a digit. The forest learns from
labelled findings how true ones differ: by their length, how often neighbouring characters
change kind, how much of them dictionary words cover, where the text comes from, and the
words before and after.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinigrid.llm.spans import matches
from clinigrid.llm.words import ship_by_value
from clinigrid.operators.classifier import without_summary

KEY = "[A-Za-z0-9+/_-]"
# Up to two signs = may end a run; others part a name from its value.
RUN = rf"(?<!{KEY})(?=[A-Za-z+/_-]*+[0-9])(?:{KEY}{{16,}}+={{0,2}}+|{KEY}{{15}}=|{KEY}{{14}}==)(?!=|{KEY})"
NAME = r"(?i:secret|token|passw|passphrase|pwd|api.?key|auth|credential|private|bearer|access)[A-Za-z0-9_.-]{0,30}"
SIGN = r"[\x22']?[\x20\t]{0,3}(?:[=:]|:=|==|=>)[\x20\t]{0,3}"
SCHEME = r"(?i:bearer|basic|token)\x20"
# The short look-behinds come first, as they rule out most places.
ASSIGNED = (rf"(?<=[=:>\x20\t\x22'])(?<=[=:>][\x20\t]{{0,3}}(?:{SCHEME})?[\x22']?)(?<={NAME}{SIGN}(?:{SCHEME})?[\x22']?)(?!{SCHEME})(?:"
            r"(?<=\x22)(?:\\.|[^\x22\\\n])++(?=\x22)|(?<=')(?:\\.|[^'\\\n])++(?=')|"
            r"[^\s\x22'=:>](?:\S*[^\s\x22',;.)\]}])?)")
CANDIDATE = f"{ASSIGNED}|{RUN}"
KINDS = (str.islower, str.isupper, str.isdigit)
GIVES_AWAY = re.compile(r"(?i)(secret|token|passw|pwd|api.?key|auth|credential|private|bearer|access)")
HARMLESS = re.compile(r"(?i)(sha\d*|md5|commit|checksum|digest|revision|uuid|request|order|isbn|example|sample|placeholder|hash)")
TRIAL_PATH = re.compile(r"(?i)(test|example|fixture|mock|sample|doc)")


def describe(value: str, path: str, before: str, after: str, words: frozenset[str]) -> list[float]:
    """Features of a finding; ``words`` are lower-case dictionary words of four letters or more."""
    kinds = [next((k for k, is_kind in enumerate(KINDS) if is_kind(c)), 3) for c in value]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:])) / max(1, len(value) - 1)
    spread = -sum(n / len(value) * math.log2(n / len(value)) for n in map(value.count, set(value)))
    low, at, covered = value.lower(), 0, 0
    while at < len(low):  # the longest word from each place on
        n = next((n for n in range(min(12, len(low) - at), 3, -1) if low[at:at + n] in words), 0)
        covered, at = covered + n, at + max(n, 1)
    return [float(x) for x in (
        len(value), changes, spread, covered / len(value), kinds.count(2) / len(value), value.count("-"),
        bool(TRIAL_PATH.search(path)), bool(GIVES_AWAY.search(before)), bool(HARMLESS.search(before)),
        before.rstrip()[-1:] in ("=", ":", '"', "'"), after[:1] in ('"', "'"), bool(GIVES_AWAY.search(after)))]


def _features(words: frozenset[str]) -> Column:
    @F.arrow_udf("array<double>")
    def of(value: pa.Array, path: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        rows = zip(*(pc.fill_null(x, "").to_pylist() for x in (value, path, before, after)))
        return pa.array([describe(*row, words) if row[0] else [0.0] * 12 for row in rows], pa.list_(pa.float64()))

    return array_to_vector(of("value", "path", "before", "after")).alias("features")


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Candidates in whole texts: ``id_col``, ``path``, ``start``, ``end``, ``value``, ``before``, ``after``."""
    found = F.explode(matches(F.col(text_col), CANDIDATE, CANDIDATE))
    return docs.select(F.col(id_col), F.col(path_col).cast("string").alias("path"), found.alias("m")).select(
        id_col, "path", "m.start", "m.end", F.col("m.span").alias("value"), "m.before", "m.after")


def dictionary(docs: DataFrame, size: int = 5_000, text_col: str = "text") -> frozenset[str]:
    """The ``size`` words of four to twelve letters that occur in the most texts."""
    words = docs.select(F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower(text_col), F.lit(r"\b\p{L}{4,12}\b"), F.lit(0)))).alias("word"))
    return frozenset(r["word"] for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).collect())


def train_filter(findings: DataFrame, words: frozenset[str], trees: int = 20, depth: int = 6) -> RandomForestClassificationModel:
    """Learn from labelled findings: ``value``, ``path``, ``before``, ``after`` and ``label``
    (1: a credential, 0: a false positive; others are ignored)."""
    rows = findings.filter(F.col("label").isin(0, 1)).select(F.col("label").cast("double").alias("label"), _features(words))
    return without_summary(RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(rows))


def scan(docs: DataFrame, model: RandomForestClassificationModel, words: frozenset[str], threshold: float = 0.5,
         id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """All candidates with the forest's ``score`` (0 to 1) and whether it calls them ``secret``.

    Null and empty texts have none; a null path counts as empty.
    """
    found = find_candidates(docs, id_col, text_col, path_col)
    scored = model.transform(found.select("*", _features(words)))
    return scored.select(*found.columns, vector_to_array("probability")[1].alias("score")).withColumn(
        "secret", F.col("score") >= threshold)


ship_by_value(__name__)
