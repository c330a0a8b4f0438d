"""Documents that contain benchmark items, found by greedy string tiling.

A document and an item become candidates when the runs of three words that they share could cover
enough of the item: tiles are no shorter, so no leak is missed. Running Karp-Rabin matching (Wise, "YAP3", SIGCSE 1996) then marks their longest common run of
words, the next longest among the words not yet marked, and so on. The share of the item's
words that the tiles cover does not depend on their order, so passages that were
rearranged are caught as well.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinigrid.llm.words import chunks, hashed_words, per_text, runs, ship_by_value, spaced
from clinigrid.session import checkpointed

MIN_TILE = 3
COVERAGE = 0.8
FILTER_BITS = 22
PAIRS = 1 << 20  # equal pairs of places that are looked at together; bounds the memory of repetitive texts


def common_runs(text: np.ndarray, item: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Maximal common runs of at least ``width`` words: (length, place in text, place in item)."""
    a, b = runs(text, width), runs(item, width)
    order = np.argsort(b, kind="stable")
    low, high = np.searchsorted(b[order], a, "left"), np.searchsorted(b[order], a, "right")
    ends, start, found = np.cumsum(high - low), 0, []
    while start < len(a) and ends[-1] > (before := ends[start - 1] if start else 0):
        stop = max(start + 1, int(np.searchsorted(ends, before + PAIRS, "right")))
        count = (high - low)[start:stop]
        i = np.repeat(np.arange(start, stop), count)
        j = order[np.arange(len(i)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low[start:stop], count)]
        found.append(_joined(i, j - i, np.ones(len(i), np.int64)))
        start = stop
    if not found:
        return []
    i, shift, n = _joined(*map(np.concatenate, zip(*found)))
    return list(zip((n + width - 1).tolist(), i.tolist(), (i + shift).tolist()))


def _joined(i: np.ndarray, shift: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of ``n`` places from ``i`` on, joined where one follows another with the same shift."""
    by = np.lexsort((i, shift))
    i, shift, n = i[by], shift[by], n[by]
    new = np.flatnonzero(np.append(True, (i[1:] != i[:-1] + n[:-1]) | (np.diff(shift) != 0))[:len(i)])
    return i[new], shift[new], np.add.reduceat(n, new) if len(new) else n


def tile(text: np.ndarray, item: np.ndarray, min_tile: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Non-overlapping tiles (length, place in text, place in item), longest first.

    Ties go to the earliest place in the text, then in the item.
    """
    width = min(min_tile, len(item))
    used_text, used_item = np.zeros(len(text), bool), np.zeros(len(item), bool)
    queue = [(-n, i, j) for n, i, j in common_runs(text, item, width)] if width else []
    heapq.heapify(queue)
    tiles = []
    while queue and not used_item.all():
        n, i, j = heapq.heappop(queue)
        free = np.flatnonzero(~(used_text[i:i - n] | used_item[j:j - n]))
        if len(free) == -n:
            used_text[i:i - n] = used_item[j:j - n] = True
            tiles.append((-n, i, j))
        else:  # what longer tiles left of it
            for part in np.split(free, np.flatnonzero(np.diff(free) != 1) + 1):
                if len(part) >= width:
                    heapq.heappush(queue, (-len(part), i + int(part[0]), j + int(part[0])))
    return tiles


class BenchmarkBlock:
    """Some benchmark items and an index of their shortest possible tiles."""

    def __init__(self, ids: pa.Array, texts: pa.Array, min_tile: int = MIN_TILE):
        self.ids, self.items = ids, per_text(spaced(texts), np.copy)
        self.sizes = np.array([len(x) for x in self.items], np.int64)
        self.seeds = {}
        for width in {min(min_tile, len(x)) for x in self.items} - {0}:  # shorter items: all their words
            own = [(runs(x, width), k) for k, x in enumerate(self.items) if min(min_tile, len(x)) == width]
            keys = np.concatenate([r for r, _ in own])
            owner = np.concatenate([np.full(len(r), k) for r, k in own])
            place = np.concatenate([np.arange(len(r)) for r, _ in own])
            order = np.argsort(keys, kind="stable")
            likely = np.zeros(1 << FILTER_BITS, bool)
            likely[keys >> np.uint64(64 - FILTER_BITS)] = True
            self.seeds[width] = keys[order], owner[order], place[order], likely

    def candidates(self, words: np.ndarray, bounds: np.ndarray, coverage: float) -> Iterator[tuple[int, int]]:
        """(text, item) pairs in which shared tiles of the least width cover enough of the item, overlaps allowed."""
        for width, (keys, owner, place, likely) in self.seeds.items():
            mine = runs(words, width)
            at = np.flatnonzero(likely[mine >> np.uint64(64 - FILTER_BITS)])
            text = np.searchsorted(bounds, at, "right") - 1
            inside = at + width <= bounds[text + 1]
            at, text = at[inside], text[inside]
            low, high = np.searchsorted(keys, mine[at], "left"), np.searchsorted(keys, mine[at], "right")
            text, low, high = np.unique(np.stack((text, low, high), 1)[high > low], axis=0).T
            ends, start = np.cumsum(high - low), 0
            while start < len(text):  # a few texts at a time, since common words are in many items
                stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PAIRS, "right"))
                stop = int(np.searchsorted(text, text[max(start, stop - 1)], "right"))
                count = (high - low)[start:stop]
                entry = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low[start:stop], count)
                pair = np.repeat(text[start:stop], count) * len(self.items) + owner[entry]
                by = np.lexsort((place[entry], pair))
                pair, spot = pair[by], place[entry][by]
                new = np.append(True, np.diff(pair) != 0)
                covered = np.full(len(pair), width)
                covered[1:][~new[1:]] = np.minimum(np.diff(spot)[~new[1:]], width)
                share = np.add.reduceat(covered, np.flatnonzero(new))
                t, k = np.divmod(pair[new], len(self.items))
                enough = share >= coverage * self.sizes[k]
                yield from zip(t[enough].tolist(), k[enough].tolist())
                start = stop

    def leaks(self, texts: pa.Array, coverage: float, min_tile: int) -> list[list[dict]]:
        """For every text the items of which at least ``coverage`` of the words are covered."""
        out = []
        for part in chunks(texts):
            words, bounds = hashed_words(spaced(part))
            found = [[] for _ in range(len(part))]
            for t, k in sorted(self.candidates(words, bounds, coverage)):
                tiles = tile(words[bounds[t]:bounds[t + 1]], self.items[k], min_tile)
                share = sum(n for n, _, _ in tiles) / len(self.items[k])
                if share >= coverage:
                    found[t].append({"item": self.ids[k].as_py(), "coverage": share, "tiles": len(tiles)})
            out += found
        return out


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, most: int, min_tile: int) -> Iterator[BenchmarkBlock]:
    """The benchmark in blocks of at most ``most`` characters, or of one longer item."""
    rows, size = [], 0
    for row in benchmark.select(id_col, text_col).filter(F.col(text_col).isNotNull()).toLocalIterator():
        if rows and size + len(row[1]) > most:
            yield BenchmarkBlock(pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows]), min_tile)
            rows, size = [], 0
        rows.append(row)
        size += len(row[1])
    if rows:
        yield BenchmarkBlock(pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows]), min_tile)


def _leaks(block: BenchmarkBlock, text: Column, id_type: str, coverage: float, min_tile: int) -> Column:
    kind = f"array<struct<item:{id_type},coverage:double,tiles:int>>"

    @F.arrow_udf(kind)
    def of(texts: pa.Array) -> pa.Array:
        ids = pa.int64() if not len(block.ids) else block.ids.type
        return pa.array(block.leaks(texts, coverage, min_tile), pa.list_(pa.struct(
            [("item", ids), ("coverage", pa.float64()), ("tiles", pa.int32())])))

    return of(text)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, min_tile: int = MIN_TILE,
                    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                    item_text_col: str = "text", block_chars: int = 8_000_000) -> DataFrame:
    """One row per document and benchmark item found in it: ``id_col``, ``item_col``,
    ``coverage`` (share of the item's words) and ``tiles`` (how many pieces it came in).

    The benchmark is sent to the tasks in blocks of ``block_chars``, whatever its size; each
    block takes one pass over the documents, without a shuffle. Null and wordless texts
    match nothing.
    """
    id_type = benchmark.schema[item_col].dataType.simpleString()
    found = docs.select(id_col, F.lit(None).cast(id_type).alias(item_col), F.lit(0.0).alias("coverage"),
                        F.lit(0).alias("tiles")).limit(0)
    for n, block in enumerate(_blocks(benchmark, item_col, item_text_col, block_chars, min_tile)):
        leaks = docs.select(F.col(id_col), F.explode(_leaks(
            block, F.col(text_col), id_type, coverage, min_tile)).alias("_leak")).select(
            id_col, F.col("_leak.item").alias(item_col), "_leak.coverage", "_leak.tiles")
        found = checkpointed(found.unionByName(leaks)) if n else leaks
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, min_tile: int = MIN_TILE,
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                      block_chars: int = 8_000_000) -> DataFrame:
    """The documents that contain no benchmark item, with their columns unchanged."""
    id_type = benchmark.schema[item_col].dataType.simpleString()
    for n, block in enumerate(_blocks(benchmark, item_col, item_text_col, block_chars, min_tile)):
        docs = (checkpointed(docs) if n else docs).filter(
            F.size(_leaks(block, F.col(text_col), id_type, coverage, min_tile)) == 0)
    return docs


ship_by_value(__name__)
