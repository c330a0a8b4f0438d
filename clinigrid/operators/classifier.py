"""Maintenance type from report text: a distributed text classifier on Spark ML.

Rows whose MC / MP marks say corrective or preventive are the labelled examples. Words are
hashed into fixed-size count vectors, so no vocabulary reaches the driver. With few examples
a regularised logistic regression on words does better, with many a naive Bayes model that
also sees word pairs; the one that predicts held-back training sheets better is fitted on
all training rows and scores every row.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinigrid.operators.sheets import CORRECTIVE, PREVENTIVE
from clinigrid.session import checkpointed

NUM_FEATURES = 1 << 18


def maintenance_label(tipo: Column) -> Column:
    """The type as a training label, or null when the row is not typed."""
    return F.when(tipo.isin(CORRECTIVE, PREVENTIVE), tipo)


def _with_features(rows: DataFrame) -> DataFrame:
    """Replace ``_text`` by hashed counts of its words (``_words``) and of words and word pairs (``_pairs``)."""
    for step in (
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        NGram(n=2, inputCol="_tokens", outputCol="_bigrams"),
        SQLTransformer(statement="SELECT *, concat(_tokens, _bigrams) AS _terms FROM __THIS__"),
        HashingTF(inputCol="_tokens", outputCol="_words", numFeatures=NUM_FEATURES),
        HashingTF(inputCol="_terms", outputCol="_pairs", numFeatures=NUM_FEATURES),
    ):
        rows = step.transform(rows)
    return rows.drop("_text", "_tokens", "_bigrams", "_terms")


def _candidates() -> list[Estimator]:
    return [NaiveBayes(featuresCol="_pairs", labelCol="_y", smoothing=0.3),
            LogisticRegression(featuresCol="_words", labelCol="_y", regParam=0.1, maxIter=30)]


def without_summary(model):
    """Drop a fitted model's training summary. It refers to the session, which cannot be sent
    to executors once the session has observed metrics of a query."""
    java = model._java_obj
    if hasattr(model, "hasSummary") and model.hasSummary:
        java.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return model


def _fit(candidate: Estimator, rows: DataFrame) -> Model:
    return without_summary(candidate.fit(rows))


def _best_model(train: DataFrame) -> Model:
    """The candidate with the best two-fold accuracy over whole sheets, fitted on all of ``train``."""
    fold = F.pmod(F.xxhash64("workbook", "sheet_idx"), F.lit(2))
    halves = [train.filter(fold == k) for k in (0, 1)]
    candidates = _candidates()
    if any(half.select("_y").distinct().count() < 2 for half in halves):
        return _fit(candidates[1], train)

    def right(trial: tuple[Estimator, int]) -> int:
        candidate, k = trial
        return _fit(candidate, halves[1 - k]).transform(halves[k]).filter("prediction = _y").count()

    # The four trials are many small jobs each; side by side they share the cluster.
    with ThreadPoolExecutor(max_workers=4) as pool:
        found = list(pool.map(right, [(candidate, k) for candidate in candidates for k in (0, 1)]))
    return _fit(candidates[0] if found[0] + found[1] >= found[2] + found[3] else candidates[1], train)


def maintenance_type_classifier(log: DataFrame, train_filter: Column) -> DataFrame:
    """Predict corrective vs preventive for every maintenance row from its report text.

    ``train_filter`` selects the rows allowed for training (only labelled ones among
    them are used). Returns workbook, sheet_idx, row_idx, label, predicted and score,
    the estimated chance of corrective maintenance.
    """
    rows = checkpointed(_with_features(log.select(
        "workbook", "sheet_idx", "row_idx",
        maintenance_label(F.col("TIPO")).alias("label"),
        F.coalesce(F.col("REPORTE"), F.lit("")).alias("_text"),
        train_filter.alias("_train"),
    )))  # fitting reads the rows several times; count their words once
    train = rows.filter(F.col("_train") & F.col("label").isNotNull()).withColumn(
        "_y", (F.col("label") == CORRECTIVE).cast("double"))
    classes = {r[0] for r in train.select("_y").distinct().collect()}
    if len(classes) < 2:
        # a single class (or none) to learn from: its prior is the only estimate
        prior = classes.pop() if classes else 0.5
        scored = rows.withColumn("score", F.lit(float(prior)))
    else:
        model = _best_model(train)
        scored = model.transform(rows).withColumn("score", vector_to_array("probability")[1])
    return scored.select(
        "workbook", "sheet_idx", "row_idx", "label",
        F.when(F.col("score") >= 0.5, CORRECTIVE).otherwise(PREVENTIVE).alias("predicted"),
        F.col("score").cast("double"),
    )
