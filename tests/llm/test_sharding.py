import random
from collections import defaultdict

from pyspark.sql import functions as F

from clinigrid.llm.sharding import into_shards


def check(docs, shards, ids="doc_id"):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    placed = into_shards(docs, F.col("text"), F.col(ids), size, shards=shards)
    assert placed.columns == [*(c for c in docs.columns if c not in ("shard", "slot")), "shard", "slot"]
    rows = [(r["shard"], r["slot"], len((r["text"] or "").encode()) + 16, r["text"]) for r in placed.collect()]
    by = defaultdict(list)
    for shard, slot, n, _ in rows:
        assert 0 <= shard < shards
        by[shard].append((slot, n))
    for found in by.values():
        assert sorted(slot for slot, _ in found) == list(range(len(found)))
    return rows, {shard: sum(n for _, n in found) for shard, found in by.items()}


def test_even_sizes_and_whole_groups(docs_of):
    texts = [f"text {k % 900} " + "é" * (k % 900 * 7 % 211) for k in range(3_000)]
    docs = docs_of(texts).withColumn("shard", F.lit("old")).withColumn("_key", F.lit(1))
    rows, sizes = check(docs, 8)
    assert len(rows) == 3_000 and len(sizes) == 8
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    assert len({(text, shard) for shard, _, _, text in rows}) == 900


def test_a_group_larger_than_a_shard_is_divided(docs_of):
    rows, sizes = check(docs_of(["the same text"] * 2_000 + [None] * 500 + [f"own {k}" for k in range(2_000)]), 6)
    assert len(rows) == 4_500 and max(sizes.values()) < 1.1 * min(sizes.values())


def test_long_repeated_few_and_no_rows(docs_of):
    rows, sizes = check(docs_of(["x" * 500_000, "", None] + [f"t{k}" for k in range(100)]), 4)
    assert len(rows) == 103 and 500_000 < max(sizes.values()) < 502_000  # one text outweighs all others
    same = docs_of(["same"] * 50).withColumn("doc_id", F.lit(1))
    assert len(check(same, 4)[0]) == 50
    assert len(check(docs_of(["a", "b"]), 40)[0]) == 2
    assert check(docs_of(["a"]).limit(0), 4)[0] == []


def test_few_uneven_documents_fill_shards_evenly(docs_of):
    pick = random.Random(2)
    texts = ["w" * int(pick.lognormvariate(7, 1)) for _ in range(1_000)]
    texts += ["copy " * 300] * 25  # larger than a range, but not than a shard
    rows, sizes = check(docs_of(texts), 40)
    assert len(sizes) == 40 and max(sizes.values()) <= 1.05 * min(sizes.values())
    assert len({shard for shard, _, _, text in rows if text.startswith("copy")}) == 1
