import re

import pytest

from clinigrid.llm.substrings import drop_repeats


def brute_force(docs):
    """Kept words by id, comparing every run of 50 words with those of all smaller ids."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs}
    seen, kept = set(), {}
    for i in sorted(words):
        own = [" ".join(words[i][k:k + 50]) for k in range(len(words[i]) - 49)]
        gone = {k + j for k, run in enumerate(own) if run in seen for j in range(50)}
        kept[i] = [w for k, w in enumerate(words[i]) if k not in gone]
        seen |= set(own)
    return kept


@pytest.mark.parametrize("group_rows", [200_000, 40])
def test_matches_brute_force(spark, docs_of, sentences, group_rows):
    passage, notice, long = sentences(1, 50), sentences(2, 60), sentences(3, 700)
    texts = [
        f"{sentences(10, 30)}\n{passage}\t{sentences(11, 30)}",
        f"{passage} {passage}",  # once more within one text, and after an earlier one
        f"{sentences(12, 5)} {passage.upper()}", passage[:-1], passage, f"x{passage}",
        long, long, f"{long} ", long[300:], f"{sentences(13, 3)} {long[40:2000]} {long[1500:]}",
        *[f"{sentences(20 + k, 8)} {notice} {sentences(40 + k, 8)}" for k in range(15)],
        "la " * 120, "la " * 90, "la " * 49, "", None, " \n", "«º» ñandú " * 30, " ".join(passage.split()),
        f"«º» {'«º» ñandú ' * 26}",
    ]
    found = drop_repeats(docs_of(texts), group_rows=group_rows).collect()
    expected = brute_force(enumerate(texts))
    assert len(found) == len(texts)
    for row in found:
        assert re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "") == expected[row["doc_id"]], row["doc_id"]
        if len(expected[row["doc_id"]]) == len(re.findall(r"[^\x20\x09-\x0D]+", texts[row["doc_id"]] or "")):
            assert row["text"] == texts[row["doc_id"]]
    assert all(row["source"] == "web" and row["count"] == "x" for row in found)


def test_documents_without_id_and_repeated_rows(spark, sentences):
    passage, other = sentences(1, 60), sentences(2, 60)
    rows = [(None, passage, 1), (None, passage, 1), (5, passage, 1), (5, passage, 1), (6, passage, 1), (7, other, 1), (7, f"a {other}", 1)]
    found = drop_repeats(spark.createDataFrame(rows, "doc_id long, text string, first int")).collect()
    assert sorted((r["doc_id"] or 0, len(r["text"].split())) for r in found if r["doc_id"] != 7) == [(0, 60), (0, 60), (5, 60), (5, 60), (6, 0)]
    assert sorted(len(r["text"].split()) for r in found if r["doc_id"] == 7) in ([0, 61], [1, 60])


def test_empty_table(spark, docs_of):
    assert not drop_repeats(docs_of([])).collect()
