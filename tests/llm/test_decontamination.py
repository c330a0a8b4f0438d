import random
import tracemalloc

import numpy as np
import regex as re

from clinigrid.llm.decontamination import benchmark_leaks, drop_contaminated, tile


def plain_tiles(text, item, least):
    """Greedy string tiling by trying every pair of places, longest match first."""
    used_text, used_item, tiles = set(), set(), []
    while True:
        best = (least - 1, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while (i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n]
                       and i + n not in used_text and j + n not in used_item):
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        if best[0] < least:
            return tiles
        n, i, j = best
        used_text.update(range(i, i + n)), used_item.update(range(j, j + n))
        tiles.append(best)


def test_tiles_match_a_plain_version():
    pick = random.Random(1)
    for _ in range(150):
        text = [pick.randint(0, 4) for _ in range(pick.randint(0, 40))]
        item = [pick.randint(0, 4) for _ in range(pick.randint(3, 15))]
        found = tile(np.array(text, np.uint64), np.array(item, np.uint64))
        assert found == plain_tiles(text, item, 3)


def test_leaks(spark, docs_of, sentences):
    item, other = sentences(1, 30).split(), sentences(2, 30)
    moved = item[18:] + ["so"] + item[:18]
    text = [sentences(10, 50), sentences(11, 50)]
    texts = [
        f"{text[0]} {' '.join(item)} {text[1]}",
        f"{text[0]}\n{' '.join(moved).upper()}! {text[1]}",  # rearranged, other case and signs
        f"{text[0]} {' '.join(item[:15])} {text[1]}",  # half of it
        text[0], None, "", sentences(12, 100_000) + " " + other, "two words", f"{' '.join(item)} {other}",
    ]
    docs = docs_of(texts)
    benchmark = spark.createDataFrame(
        [(7, " ".join(item)), (8, other), (9, None), (10, ""), (11, "two words"), (7, " ".join(item))], "item_id long, text string")
    expected = {(0, 7), (1, 7), (6, 8), (7, 11), (8, 7), (8, 8)}
    for block in (8_000_000, 100):  # in one block and in several
        rows = benchmark_leaks(docs, benchmark, block_chars=block).collect()
        assert {(r["doc_id"], r["item_id"]) for r in rows} == expected
        assert all(r["coverage"] >= 0.8 for r in rows)
        clean = drop_contaminated(docs, benchmark, block_chars=block)
        assert clean.columns == docs.columns
        assert sorted(r["doc_id"] for r in clean.collect()) == [2, 3, 4, 5]
    assert benchmark_leaks(docs.limit(0), benchmark).count() == 0
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def plain_words(text):
    """Words of any script: runs of letters, marks and digits; each character of a script without spaces."""
    return re.findall(r"\p{Han}|(?:(?!\p{Han})[\p{L}\p{M}\p{N}])+", (text or "").lower())


def test_every_pair_that_tiles_cover_is_found(spark, docs_of, sentences):
    pick = random.Random(8)
    items = [sentences(k, n) for k, n in enumerate((40, 12, 7, 3, 2))] + ["la la le la la la le la", "这是一个关于数据清洗的测试问题请选择正确答案", "«uno» dos"]

    def pieces(text, size, drop=0.0):
        words = text.split()
        parts = [" ".join(words[k:k + size]) for k in range(0, len(words), size)]
        pick.shuffle(parts)
        return " … ".join(p if pick.random() >= drop else "otra cosa" for p in parts)

    texts = [pieces(item, size, drop) for item in items for size in (2, 3, 4, 5) for drop in (0, 0.2)]
    texts += [" ".join(w if k % 5 else "x" for k, w in enumerate(items[0].split())), "“" + "” “".join(items[1].split()) + "”",
              items[1].replace(" ", "\u00a0"), f"前言{items[6]}。后记", f"{items[6][9:]}，{items[6][:9]}", "la " * 300, "uno, dos"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (round(r["coverage"], 9), r["tiles"]) for r in benchmark_leaks(docs_of(texts), benchmark).collect()}
    expected = {}
    for d, text in enumerate(texts):
        for k, item in enumerate(items):
            words = plain_words(item)
            tiles = plain_tiles(plain_words(text), words, min(3, len(words)))
            share = sum(n for n, _, _ in tiles) / len(words)
            if share >= 0.8:
                expected[d, k] = round(share, 9), len(tiles)
    assert found == expected and len(expected) > 40


def test_repetitive_texts_need_little_memory():
    text, item = np.full(200_000, 7, np.uint64), np.full(500, 7, np.uint64)
    tracemalloc.start()
    assert tile(text, item) == [(500, 0, 0)]
    assert tracemalloc.get_traced_memory()[1] < 300 << 20
    tracemalloc.stop()
