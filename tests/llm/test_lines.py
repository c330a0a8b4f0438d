from pyspark.sql import functions as F

from clinigrid.llm.lines import drop_recurring_lines

NAMES = "Ada Ben Cy Dee Eve Fay Gus Hal Ida Jon Kim Lou".split()


def test_templates_with_fields_are_dropped(docs_of, sentences):
    texts = [f"{sentences(k, 12)}\nPage {k} of 900\n---\nCopyright of this whole page belongs to {NAMES[k]} and their dear friends\n"
             f"{sentences(-k - 1, 9)}" for k in range(12)]
    docs = docs_of(texts).withColumn("_copy", F.lit("mine"))
    rows = drop_recurring_lines(docs, min_texts=10).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [f"{sentences(k, 12)}\n---\n{sentences(-k - 1, 9)}" for k in range(12)]
    assert {r["lines_dropped"] for r in rows} == {2} and {r["_copy"] for r in rows} == {"mine"}
    assert drop_recurring_lines(docs, min_texts=13).agg(F.sum("lines_dropped")).first()[0] == 0


def test_copies_count_once_and_odd_rows(docs_of, sentences):
    passage = sentences(1, 70)
    texts = [sentences(2, 20)] * 30 + [None, "", "\n\n", "..."] + [f"{passage}\nown {sentences(k, 5)}" for k in range(10, 22)]
    texts.append("\n".join(sentences(k, 6) for k in range(100, 5_000)) + "\n" + passage)
    docs = docs_of(texts)
    rows = drop_recurring_lines(docs, min_texts=10).orderBy("doc_id").collect()
    assert [r["text"] for r in rows[:34]] == texts[:34]
    assert all(passage not in r["text"] for r in rows[34:]) and {r["lines_dropped"] for r in rows[34:]} == {1}
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_lines_that_lose_a_passage_neither_count_nor_go(docs_of, sentences):
    passage, notice = sentences(1, 60), "All rights to this page are reserved"
    texts = [f"{notice}\n{sentences(k, 8)}\n{passage} Page {k}" for k in range(10, 22)] + [None, "", "..."]
    rows = drop_recurring_lines(docs_of(texts), passages=True).orderBy("doc_id").collect()
    assert [r["text"] for r in rows[12:]] == texts[12:] and [r["lines_dropped"] for r in rows] == [1] * 12 + [0] * 3
    assert sum(passage in r["text"] for r in rows[:12]) == 1 and not any(notice in r["text"] for r in rows[:12])
    assert all(r["text"].startswith(sentences(k, 8)) for k, r in zip(range(10, 22), rows))
    assert drop_recurring_lines(docs_of(texts).limit(0), passages=True).count() == 0
