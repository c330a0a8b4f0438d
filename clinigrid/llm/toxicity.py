"""Toxicity scores from a sparse linear model over hashed word n-grams.

The model is a logistic regression fitted with FTRL-Proximal (McMahan et al., "Ad Click
Prediction: a View from the Trenches", KDD 2013): every coordinate has its own learning
rate, and an L1 penalty leaves most weights at exactly zero. Features are the presence
of words, word pairs and pairs that skip one word. The non-zero weights are a few
thousand numbers at most, sent to the tasks that score every text where it is read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinigrid.llm.words import BASE, chunks, hashed_words, mix, ship_by_value

BITS = 22
PAIR, SKIP = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


def features(words: np.ndarray) -> np.ndarray:
    """Hashed words, pairs and skip pairs of one text, or of texts laid end to end."""
    found = [words, words[:-1] * BASE + words[1:] * PAIR, words[:-2] * BASE + words[2:] * SKIP]
    return [(mix(x) >> np.uint64(64 - BITS)).astype(np.int64) for x in found]


@dataclass(frozen=True)
class ToxicityModel:
    """``indices`` (sorted) and ``weights`` of the features with non-zero weights."""

    bias: float
    indices: np.ndarray
    weights: np.ndarray

    @cached_property
    def table(self) -> np.ndarray:
        """The weights of all features."""
        found = np.zeros(1 << BITS, np.float32)
        found[self.indices] = self.weights
        return found

    def score(self, texts: pa.Array) -> np.ndarray:
        """Chance of the toxic class for every text; a null or empty text gets the bias alone."""
        known, out = self.table, []
        for part in chunks(texts):
            words, bounds = hashed_words(part)
            owner = np.repeat(np.arange(len(part)), np.diff(bounds))
            keys = []
            for gap, found in enumerate(features(words)):
                at = np.flatnonzero(known[found])
                at = at[owner[at] == owner[at + gap]]  # no pair spans two texts
                keys.append(owner[at] << BITS | found[at])
            keys = np.unique(np.concatenate(keys))  # presence, not counts
            total = np.bincount(keys >> BITS, known[keys & ((1 << BITS) - 1)], len(part))
            out.append(1 / (1 + np.exp(-np.clip(total + self.bias, -50, 50))))
        return np.concatenate(out) if out else np.zeros(0)


def fit_ftrl(texts: pa.Array, labels: np.ndarray, alpha: float = 2.0, beta: float = 1.0, l1: float = 8.0,
             l2: float = 0.01, epochs: int = 8, min_texts: int = 4) -> ToxicityModel:
    """Fit the model on labelled texts, in the order given, ``epochs`` times over.

    A feature gets a coordinate only if ``min_texts`` of the texts have it.
    """
    rows, seen = [], np.zeros(1 << BITS, np.int32)
    for part in chunks(texts):
        words, bounds = hashed_words(part)
        for a, b in zip(bounds[:-1], bounds[1:]):
            rows.append(np.unique(np.concatenate(features(words[a:b]))).astype(np.int32))
            seen[rows[-1]] += 1
    common = np.flatnonzero(seen >= min_texts)
    place = np.zeros(1 << BITS, np.int32)
    place[common] = np.arange(1, len(common) + 1)
    rows = [np.append(0, place[r][place[r] > 0]) for r in rows]  # coordinate 0 is the bias
    penalty = np.append(0.0, np.full(len(common), l1))
    z, n = np.zeros(len(penalty)), np.zeros(len(penalty))

    def weights(i: np.ndarray) -> np.ndarray:
        w = (np.sign(z[i]) * penalty[i] - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2)
        return np.where(np.abs(z[i]) <= penalty[i], 0.0, w)

    for _ in range(epochs):
        for i, label in zip(rows, labels):
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -50, 50))) - label
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    w = weights(np.arange(len(penalty)))
    kept = np.flatnonzero(w[1:])
    return ToxicityModel(float(w[0]), common[kept], w[1:][kept].astype(np.float32))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int,
                    id_col: str = "doc_id", text_col: str = "text") -> tuple[pa.Table, dict[int, float]]:
    """At most ``rows_per_class`` texts of either class, chosen by a hash of the id, and the
    share of each class that they are. Only the chosen ids are sent to the scan of the texts."""
    marked = labels.select(F.col(id_col).alias("_id"), F.col(label).cast("int").alias("_label")).filter(
        F.col("_label").isin(0, 1) & F.col("_id").isNotNull()).withColumn("_h", F.xxhash64("_id", F.lit("sample")))
    counts = {r["_label"]: r["count"] for r in marked.groupBy("_label").count().collect()}
    chosen = [marked.filter(F.col("_label") == c).orderBy("_h", "_id").limit(rows_per_class) for c in (0, 1)]
    sample = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(
        F.broadcast(chosen[0].unionByName(chosen[1])), "_id").select("_h", "_id", "_text", "_label").toArrow()
    shares = {c: min(1.0, rows_per_class / counts[c]) if c in counts else 0.0 for c in (0, 1)}
    return sample.sort_by([("_h", "ascending"), ("_id", "ascending")]), shares


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows_per_class: int = 4_000,
                   id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from labelled documents.

    ``labels(id_col, label)`` marks documents with 1 (toxic) or 0; other values and nulls
    are ignored. At most ``rows_per_class`` rows of either class are used, and the bias is
    corrected for the shares drawn. With one class only, the model always answers it.
    """
    sample, share = labelled_sample(docs, labels, label, rows_per_class, id_col, text_col)
    y = sample["_label"].to_numpy()
    if not len(y) or y.min() == y.max():
        bias = 0.0 if not len(y) else (5.0 if y[0] else -5.0)
        return ToxicityModel(bias, np.zeros(0, np.int64), np.zeros(0, np.float32))
    model = fit_ftrl(sample["_text"].combine_chunks(), y)
    return ToxicityModel(model.bias - float(np.log(share[1] / share[0])), model.indices, model.weights)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The model's chance (0 to 1) that a text is toxic, over the whole text.

    Null, empty and wordless texts get the chance of a text without any known feature.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The documents that score below ``threshold``, with their columns unchanged."""
    return docs.filter(toxicity_score(model, F.col(text_col)) < threshold)


ship_by_value(__name__)
