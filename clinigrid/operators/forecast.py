"""Which devices will need a work order next year, from how often each log mentions them."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinigrid.session import checkpointed

ORDERS = "ot2025"


def _history(yearly: DataFrame, logs: list[str], year: int) -> DataFrame:
    """Devices with a work order before ``year``: events per log until then, and whether an order follows in it."""
    past = F.col("year") < year
    counts = [F.log1p(F.coalesce(F.sum(F.when(past & (F.col("source") == s), F.col("n"))), F.lit(0))).alias(f"n_{s}")
              for s in logs]
    ordered = F.coalesce(F.bool_or((F.col("source") == ORDERS) & (F.col("year") == year)), F.lit(False))
    return yearly.groupBy("SERIE").agg(*counts, ordered.alias("ordered")).filter(F.col(f"n_{ORDERS}") > 0)


def _chance(train: DataFrame, features: list[str]) -> Column:
    """Logistic regression as a column expression; without both outcomes to learn from, more events mean more."""
    if train.select("ordered").distinct().count() < 2:
        total = sum((F.col(c) for c in features), F.lit(0.0))
        return total / (total + 1)
    rows = VectorAssembler(inputCols=features, outputCol="_x").transform(train.withColumn("_y", F.col("ordered").cast("double")))
    model = LogisticRegression(featuresCol="_x", labelCol="_y", regParam=0.01).fit(rows)
    terms = [F.col(c) * float(w) for c, w in zip(features, model.coefficients)]
    return 1 / (1 + F.exp(-sum(terms, F.lit(float(model.intercept)))))


def work_order_forecast(timeline: DataFrame, year: int) -> DataFrame:
    """Estimated chance that a device needs a work order in ``year``.

    One row per serial with an order before ``year``: SERIE, ordered (whether one came) and
    score. The model learns from the year before, seen from its own past, so no score uses an
    event of ``year`` or later. ``timeline`` holds the event logs.
    """
    yearly = checkpointed(
        timeline.filter((F.col("SERIE") != "NAN") & (F.year("FECHA") <= year))
        .groupBy("SERIE", "source", F.year("FECHA").alias("year")).agg(F.count(F.lit(1)).alias("n")))
    logs = sorted(r["source"] for r in yearly.filter(F.col("year") < year).select("source").distinct().collect())
    if ORDERS not in logs:
        return yearly.limit(0).select("SERIE", F.lit(False).alias("ordered"), F.lit(0.0).alias("score"))
    chance = _chance(_history(yearly, logs, year - 1), [f"n_{s}" for s in logs])
    return _history(yearly, logs, year).select("SERIE", "ordered", chance.alias("score"))
