import pytest
from pyspark.sql import functions as F

from clinigrid.llm.mixing import mixed, mixing_plan, share_out, with_copies, word_count


def test_word_count(docs_of):
    found = docs_of([None, "", " a b\tc\n", "x" * 100_000]).orderBy("doc_id").select(word_count(F.col("text"))).collect()
    assert [r[0] for r in found] == [0, 0, 2, 1]


def test_excess_goes_to_the_others():
    assert share_out([10, 100, 100], [5, 2, 1], 300, 2) == pytest.approx([20, 560 / 3, 280 / 3])
    assert share_out([10, 10], [1, 1], 30, 2) == [15, 15]
    assert share_out([0, 10], [5, 2], 15, 2) == [0, 15]
    assert share_out([], [], 0, 2) == []


def test_taken_words_meet_the_targets(docs_of):
    n = 600
    sources = [None if k % 7 == 0 else "abc"[min(k % 5, 2)] for k in range(n)]
    docs = docs_of(["w " * (k * k % 97) for k in range(n)], sources).withColumn("target", F.lit("clash")).withColumn(
        "_rate", F.lit("mine"))
    plan = mixing_plan(docs, word_count(F.col("text")))
    rows = with_copies(docs, plan).withColumn("size", word_count(F.col("text"))).collect()
    assert len(rows) == n and {r["copies"] for r in rows} <= {0, 1, 2} and {r["_rate"] for r in rows} == {"mine"}
    total = sum(r["size"] for r in rows)
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(1.5 * total)
    for source in set(sources):
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], rel=0.02)
    out = mixed(docs, plan)
    assert out.columns == docs.columns
    counts = {r["doc_id"]: r["count"] for r in out.drop("count").groupBy("doc_id").count().collect()}
    assert counts == {r["doc_id"]: r["copies"] for r in rows if r["copies"]}


def test_empty_table_and_empty_texts(docs_of):
    docs = docs_of([None, ""])
    plan = mixing_plan(docs, word_count(F.col("text")))
    assert {r["copies"] for r in with_copies(docs, plan).collect()} == {0}
    assert mixed(docs.limit(0), mixing_plan(docs.limit(0), F.lit(1))).count() == 0
