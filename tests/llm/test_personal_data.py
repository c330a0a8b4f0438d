import re

from pyspark.sql import functions as F

from clinigrid.llm.personal_data import KINDS, BoostedTrees, find_personal_data, redact, train_trees, written

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, span):
    digits = [int(c) for c in span if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in span.split("."))
    if kind == "card":
        doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text):
    found = [(m.start(), KINDS.index(k), k, m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if passes(k, m[0])]
    return ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found))


# All addresses and numbers below are made up for the test.
ODD = [
    None, "", "no data", "a@b.c", "x.a@b.c_d@e.f a@b@c.d @x.y a@b", "é𝄞 ann@mail.example.com é bob@x.org.",
    "10.0.0.255 10.0.0.256 1.2.3.4.5.6.7.8 0001.2.3.4", "4111 1111 1111 1111, 4111111111111112 4111-1111-1111-1111",
    "+1 (415) 555-0100 +12 +1234567890123456 ++1 415 555 0100.", "4111111111111111@1.2.3.4", "7" * 5_000, "a" * 50_000,
    " ".join(f"u{k}@m{k}.org 10.1.{k % 300}.7" for k in range(2_000)), "a@b.c" * 3, "1.2.3.4" * 3,
]


def test_strict_spans_match_a_plain_version(docs_of):
    rows = find_personal_data(docs_of(ODD), BoostedTrees()).orderBy("doc_id").select(
        written(F.col("strict")).alias("strict"), written(F.col("spans")).alias("spans")).collect()
    for row, text in zip(rows, ODD):
        assert row["strict"] == row["spans"] == expected(text), (text or "")[:60]


def test_look_alikes_are_learned(docs_of, sentences):
    # Invented contacts. One in twenty lacks what the strict rule asks for; order numbers are not personal.
    def text(k):
        plus = "" if k % 40 == 0 else "+"
        return f"{sentences(k, 8)} call {plus}1 (415) 555-0{k:03d} now, order {k:03d}-{k * 7919 % 10**9:09d} {sentences(-k, 5)}"

    texts = [text(k) for k in range(800)]
    docs = docs_of(texts)
    model = train_trees(docs)
    rows = find_personal_data(docs, model).orderBy("doc_id").select(
        written(F.col("strict")).alias("strict"), written(F.col("spans")).alias("spans")).collect()
    assert [r["strict"] for r in rows] == [expected(t) for t in texts]
    assert all(set(filter(None, r["strict"].split(","))) <= set(r["spans"].split(",")) for r in rows)
    missed = [r["spans"] for k, r in enumerate(rows) if k % 40 == 0]
    assert sum(s.startswith("phone:") for s in missed) >= 0.9 * len(missed)
    assert sum("," in r["spans"] for r in rows) <= 0.02 * len(rows)  # order numbers stay


def test_common_look_alikes_are_found(docs_of, sentences):
    # Invented contacts. Two thirds are written in a way that the strict rules do not cover.
    def text(k):
        plus, at = ("+", "@") if k % 3 == 0 else ("", " (at) ")
        return (f"{sentences(k, 8)} call {plus}1 (415) 555-0{k:03d} or write {sentences(k, 1)}{at}mail.example.org, "
                f"order {k:03d}-{k * 7919 % 10**9:09d} of 2024-01-{k % 28 + 1:02d} 10:30, 3 @ 4.50 {sentences(-k, 5)}")

    docs = docs_of([text(k) for k in range(600)])
    rows = find_personal_data(docs, train_trees(docs)).orderBy("doc_id").select(written(F.col("spans")).alias("spans")).collect()
    kinds = [sorted(s.split(":")[0] for s in r["spans"].split(",")) for r in rows]
    assert sum(k == ["email", "phone"] for k in kinds) >= 0.95 * len(kinds)


def test_every_text_counts(docs_of):
    # One invented address among many texts without any.
    texts = ["mail ann@example.org" if k == 75 else "no data" for k in range(40_000)]
    assert train_trees(docs_of(texts)).thresholds.keys() == {KINDS.index("email")}


def test_redaction(docs_of):
    docs = docs_of(["mail ann@x.org or +1 415 555 0100!", None, "none"]).withColumn("_spans", F.lit(1))
    out = redact(docs, BoostedTrees())
    assert out.columns == docs.columns
    assert [r["text"] for r in out.orderBy("doc_id").collect()] == ["mail [email] or [phone]!", None, "none"]
    assert train_trees(docs.limit(0)) == BoostedTrees()
    assert redact(docs.limit(0), BoostedTrees()).count() == 0


def test_numbers_side_by_side_are_told_apart(docs_of, sentences):
    # Invented numbers: most stand alone, some run into each other. Order numbers are not personal.
    def card(k):
        body = f"{4539_0000_0000_000 + k * 7_919_123:015d}"
        return next(body + str(c) for c in range(10) if passes("card", body + str(c)))

    def text(k):
        pair = f"{card(k)} {card(k + 5_000)}" if k % 20 == 0 else card(k)
        return f"{sentences(k, 8)} card {pair} {sentences(-k, 3)} +1 (415) 555-{k:04d}{' 190.137.223.204' if k % 20 == 1 else ' now'}, order {k * 104_729:016d}"

    texts = [text(k) for k in range(800)]
    docs = docs_of(texts)
    rows = find_personal_data(docs, train_trees(docs)).orderBy("doc_id").select(written(F.col("strict")).alias("strict"), written(F.col("spans")).alias("spans")).collect()
    for k, (row, whole) in enumerate(zip(rows, texts)):
        assert row["strict"] == expected(whole)
        found = {(s.split(":")[0], whole[int(s.split(":")[1]):int(s.split(":")[2])]) for s in row["spans"].split(",")}
        assert {("card", card(k)), ("phone", f"+1 (415) 555-{k:04d}")} <= found, k
        assert k % 20 or ("card", card(k + 5_000)) in found
