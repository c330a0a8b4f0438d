import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from clinigrid.llm.language import automaton, fit_language_model, language, train_language_model

SYLLABLES = {"aa": "ka lo mi su ne".split(), "bb": "sch ert ung ein lich".split(), "cc": "él ñi lo ción ra".split()}


def prose(lang, seed, n=60):
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 3))) for _ in range(n)).capitalize()


def plain_phrases(text, sample):
    """Greedy parse into the longest substrings of the sample, by searching it."""
    count, at = 0, 0
    while at < len(text):
        n = 1
        while at + n < len(text) and text[at:at + n + 1] in sample:
            n += 1
        count, at = count + 1, at + n
    return count


def test_parse_matches_plain_search():
    pick = random.Random(2)
    for _ in range(60):
        sample = bytes(pick.choices(range(1, 4), k=pick.randint(1, 60)))
        text = bytes(pick.choices(range(1, 5), k=pick.randint(1, 80)))
        table, state, count = automaton(list(sample), 5), 0, 1
        for k, c in enumerate(text):
            step = int(table[state, c])
            state, count = step >> 1, count + ((step & 1) if k else 0)
        assert count == plain_phrases(text, sample)


def test_held_out_accuracy_and_odd_rows(docs_of):
    langs = [("aa", "bb", "cc")[k % 3] for k in range(300)]
    docs = docs_of([prose(lang, k) for k, lang in enumerate(langs)], langs=langs)
    docs = docs.unionByName(docs_of([None, "x", None], langs=[None, None, "aa"]))
    model = train_language_model(docs.filter("doc_id % 4 != 2"), texts_per_language=30, sample_chars=4_000)
    found = docs.filter("doc_id % 4 = 2 and lang is not null and text is not null").select(
        "lang", language(model, F.col("text")).alias("f")).collect()
    assert np.mean([r["lang"] == r["f"]["lang"] for r in found]) == 1
    assert all(0 <= r["f"]["score"] <= 1 for r in found)
    odd = docs_of([None, "", "12 + 3!", prose("bb", 1, 100_000), "Ω"]).orderBy("doc_id").select(
        language(model, F.col("text")).alias("f")).collect()
    assert [r["f"]["lang"] for r in odd[:4]] == ["und", "und", "und", "bb"] and odd[4]["f"]["lang"] != "und"
    assert docs.limit(0).select(language(model, F.col("text"))).count() == 0


def test_nothing_or_one_language_to_learn_from(docs_of):
    nothing = train_language_model(docs_of(["a b"], langs=[None]))
    assert nothing.predict(pa.array(["abc"]))[0] == ["und"]
    names, scores = fit_language_model({"aa": ["ka lo mi"]}).predict(pa.array(["ka", "zz"]))
    assert names == ["aa", "aa"] and list(scores) == [1, 1]


def test_scripts_with_many_letters():
    # Words of two letters each; only the letters tell the languages apart.
    def text(first, seed, n=3_000):
        pick = random.Random(seed)
        return " ".join(chr(first + 2 * pick.randrange(400)) + chr(first + 2 * pick.randrange(400)) for _ in range(n))

    starts = {"aa": 0x4E00, "bb": 0x4E01, "cc": 0xAC00, "dd": 0xAC01}
    model = fit_language_model({name: [text(first, 1)] for name, first in starts.items()})
    assert model.predict(pa.array([text(first, 2, 20) for first in starts.values()]))[0] == list(starts)
