import random

import xxhash

from clinigrid.llm.simhash import drop_near_duplicates, near_duplicates, near_fingerprints, simhash


def plain_simhash(text, width=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        {k: " " for k in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    runs = [" ".join(words[k:k + width]) for k in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def test_fingerprints_match_a_plain_version(sentences):
    texts = ["", " \t\n", "One", "ÉCOLE École x Y", "a b a b a b", sentences(1, 500), "long " * 40_000]
    for text in texts:
        assert simhash(text.encode()) == plain_simhash(text)
    assert simhash(None) == 0


def test_pairs_match_brute_force(spark):
    pick = random.Random(3)
    prints = set()
    for _ in range(60):
        base = pick.getrandbits(64)
        prints.add(base)
        for flips in (1, 2, 3, 4):
            value = base
            for bit in pick.sample(range(64), flips):
                value ^= 1 << bit
            prints.add(value)
    for distance in (0, 1, 2, 3):
        expected = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= distance}
        signed = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in prints], "fingerprint long")
        found = {tuple(sorted(v % (1 << 64) for v in r)) for r in near_fingerprints(signed, distance).collect()}
        assert found == expected


def test_classes_and_kept_documents(docs_of, sentences):
    long = sentences(5, 3_000)
    texts = ["a clean text of its own", None, "", long, long + " one", "A clean  text\nof its own", long, sentences(6, 80)]
    docs = docs_of(texts)
    found = {r["doc_id"]: r["component"] for r in near_duplicates(docs).collect()}
    assert found == {0: 0, 1: 1, 2: 1, 3: 3, 4: 3, 5: 0, 6: 3, 7: 7}
    kept = drop_near_duplicates(docs.unionByName(docs))  # every row twice
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 3, 7]


def test_rows_without_id_and_empty_table(docs_of):
    docs = docs_of(["same words here again", "other words there now"]).selectExpr(
        "if(doc_id = 0, null, doc_id) doc_id", "text", "lang", "source", "score", "count")
    assert {(r["doc_id"], r["component"]) for r in near_duplicates(docs).collect()} == {(None, None), (1, 1)}
    assert drop_near_duplicates(docs).count() == 2
    assert drop_near_duplicates(docs.limit(0)).count() == 0
