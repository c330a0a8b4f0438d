from clinigrid.llm.passages import drop_repeated_passages
from clinigrid.llm.queries import recurring_lines


def test_one_text_keeps_a_shared_passage(docs_of, sentences):
    passage, short = sentences(1, 60), sentences(2, 49)
    own = [sentences(k, 30) for k in range(10, 17)]
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]}.\n{passage.upper()}!\n{own[3]}", f"{own[4]}\n{short}", f"{short}\n{own[5]}",
             None, "", f"{own[6]} é"]
    out = [r["text"] for r in drop_repeated_passages(docs_of(texts)).orderBy("doc_id").collect()]
    assert out[2:7] == texts[2:7]
    assert sorted(passage in (t or "").lower() for t in out[:2]) == [False, True]
    assert out[0] in (texts[0], f"{own[0]} {own[1]}") and out[1] in (texts[1], f"{own[2]}.\n{own[3]}")
    assert drop_repeated_passages(docs_of(texts).limit(0)).count() == 0


def test_every_repeated_run_is_found(docs_of, sentences):
    # Texts made of overlapping pieces of one source, compared with a plain search.
    source = sentences(3, 400).split()
    texts = [" ".join(source[a:a + 90] + [f"end{a}"]) for a in range(0, 300, 17)] * 2
    out = [r["text"].split() for r in drop_repeated_passages(docs_of(texts)).orderBy("doc_id").collect()]
    seen = [" ".join(t[k:k + 50]) for t in set(map(tuple, out)) for k in range(len(t) - 49)]
    assert len(seen) == len(set(seen))
    assert set(source[:379]) <= {w for t in out for w in t}


def test_near_copies_keep_one_text(spark, docs_of, sentences, scratch):
    text = [sentences(k, 70) for k in range(3)]
    docs_of(["\n".join([*text, f"own {sentences(k, 8)}"]) for k in range(20, 32)]).write.parquet(f"{scratch}/documents.parquet")
    left = [r["text"] for r in recurring_lines(spark, scratch).collect()]
    assert [sum(line in t for t in left) for line in text] == [1, 1, 1]
