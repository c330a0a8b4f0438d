import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from clinigrid.llm.toxicity import drop_toxic, toxicity_score, train_toxicity


def labelled(docs_of, sentences, n=400):
    # Invented: "grumf" makes a text toxic, and so does "ka" followed by "lo", but neither alone.
    texts = [sentences(k, 60) + {0: " grumf", 1: " ka lo", 2: " lo ka"}.get(k % 8, "") + " " + sentences(-k, 20) for k in range(n)]
    docs = docs_of(texts)
    return docs, docs.select("doc_id", (F.col("doc_id") % 8 < 2).cast("int").alias("toxic"))


def test_held_out_accuracy(docs_of, sentences):
    docs, labels = labelled(docs_of, sentences)
    model = train_toxicity(docs, labels.filter("doc_id % 3 != 1"))
    scored = docs.filter("doc_id % 3 = 1").select("doc_id", toxicity_score(model, F.col("text")).alias("s")).collect()
    right = [(r["s"] >= 0.7) == (r["doc_id"] % 8 < 2) for r in scored]
    assert np.mean(right) >= 0.97
    assert len(model.indices) < 200  # sparse


def test_odd_rows(docs_of, sentences):
    docs, labels = labelled(docs_of, sentences)
    model = train_toxicity(docs, labels.unionByName(labels.selectExpr("doc_id", "null toxic")))
    long = sentences(1, 200_000)
    odd = docs_of([None, "", "!?", long, long + " grumf", "grumf", "grumf"])
    scores = [r[0] for r in odd.orderBy("doc_id").select(toxicity_score(model, F.col("text"))).collect()]
    assert scores[0] == scores[1] == scores[2] < 0.7 and scores[5] == scores[6]
    assert scores[4] > scores[3]
    kept = drop_toxic(odd.filter("doc_id < 4"), model)
    assert kept.columns == odd.columns and kept.count() == 4
    assert drop_toxic(odd.limit(0), model).count() == 0


def test_one_class_or_none(docs_of):
    docs = docs_of(["a", "b"])
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    assert train_toxicity(docs, labels).score(pa.array(["a"]))[0] < 0.1
    assert train_toxicity(docs, labels.limit(0)).score(pa.array(["a"]))[0] == 0.5
