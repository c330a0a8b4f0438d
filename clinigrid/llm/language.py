"""Language of a text by cross-parsing against samples of each language.

A text is parsed greedily into the longest phrases that occur in a language's sample (Ziv
and Merhav, "A Measure of Relative Entropy between Individual Sequences", 1993): the fewer
phrases, the closer the language. A suffix automaton accepts exactly the substrings of its
sample, so one table look-up per letter extends a phrase or starts the next. All texts of a
batch advance in step through the automata of all languages. The tables are sparse, so scripts
with thousands of letters need no more room than others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinigrid.llm.words import chunks, ship_by_value

BLOCK = 1024  # a long text is parsed in blocks of so many symbols, side by side
BATCH_BYTES = 4 << 20  # texts parsed in step
UNDETERMINED = "und"


class Transitions:
    """A sparse table of ``steps[state][symbol]``, with ``other[symbol]`` where a state has none.

    The rows lie over each other in one array, shifted so that their entries do not collide
    (Tarjan and Yao, "Storing a Sparse Table", 1979); each entry names its state.
    """

    def __init__(self, steps: list[dict[int, int]], other: np.ndarray):
        size, used = len(other), bytearray(2 * len(other))
        self.other, self.shift = other, np.zeros(len(steps), np.int64)
        for state in sorted(range(len(steps)), key=lambda s: -len(steps[s])):
            row = steps[state]
            if not row:
                continue
            low, at = min(row), size - 1
            for _ in range(20):
                at = used.find(0, at + 1)
                if at < 0 or at - low + size > len(used) or not any(used[at - low + c] for c in row):
                    break
            else:
                at = -1
            if at < 0 or at - low + size > len(used):
                at = len(used)
                used.extend(bytes(size))
            self.shift[state] = at - low
            for c in row:
                used[at - low + c] = 1
        self.entries = np.full(len(used) + size, -1, np.int64)
        for state, row in enumerate(steps):
            for c, to in row.items():
                self.entries[self.shift[state] + c] = state << 32 | to

    def __getitem__(self, at: tuple) -> np.ndarray:
        """The steps from states (first) with symbols (second)."""
        state, symbol = at
        found = self.entries[self.shift[state] + symbol]
        return np.where(found >> 32 == state, found & 0xFFFFFFFF, self.other[symbol])


def automaton(symbols: list[int], size: int) -> Transitions:
    """Parsing table of a sample: ``table[state, symbol]`` is twice the next state, plus 1 if
    the phrase ends before the symbol and a new one starts with it. State 0 begins a text; a
    symbol that the sample lacks is a phrase of its own and leads to the last state."""
    links, lengths, steps, last = [-1], [0], [{}], 0
    for c in symbols:
        new = len(steps)
        links.append(0), lengths.append(lengths[last] + 1), steps.append({})
        p = last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = links[p]
        if p >= 0:
            q = steps[p][c]
            if lengths[p] + 1 != lengths[q]:  # the longer strings of q part from the shorter
                copy = len(steps)
                links.append(links[q]), lengths.append(lengths[p] + 1), steps.append(dict(steps[q]))
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = links[p]
                links[q] = q = copy
            links[new] = q
        last = new
    other = np.full(size, 2 * len(steps) + 1, np.int64)
    for c, state in steps[0].items():
        other[c] = 2 * state + 1
    return Transitions([{c: 2 * to for c, to in found.items()} for found in steps] + [{}], other)


@dataclass(frozen=True)
class LanguageModel:
    """``symbols`` maps code points to symbols (0: no letter); ``tables`` holds the automata
    of the languages; ``cost`` is the price of a phrase."""

    languages: list[str]
    symbols: np.ndarray
    tables: list[Transitions]
    cost: np.ndarray

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of lower-cased texts laid end to end, and where each begins; runs of
        anything but letters count as one separator."""
        texts = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
        codes = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
        bounds = np.concatenate(([0], np.cumsum(pc.utf8_length(texts).to_numpy())))
        found = self.symbols[codes]
        keep = np.append(True, (found[1:] > 0) | (found[:-1] > 0))[:len(found)]
        return found[keep], np.concatenate(([0], np.cumsum(keep)))[bounds]

    def phrases(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cost of the phrases of every text (row) in every language, and whether it has a letter."""
        found, bounds = self.encode(texts)
        blocks = -(-np.diff(bounds) // BLOCK)
        owner = np.repeat(np.arange(len(texts)), blocks)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        first = bounds[owner] + nth * BLOCK
        length = np.minimum(bounds[owner + 1] - first, BLOCK)
        by = np.argsort(-length, kind="stable")  # so that the blocks still open come first
        owner, first, length = owner[by], first[by], length[by]
        state = np.zeros((len(self.tables), len(owner)), np.int64)
        count = np.ones(state.shape, np.int32)
        still = np.searchsorted(-length, -np.arange(length.max(initial=0)), "left")
        for t, n in enumerate(still):
            symbol = found[first[:n] + t]
            for k, table in enumerate(self.tables):
                step = table[state[k, :n], symbol]
                count[k, :n] += step & 1
                state[k, :n] = step >> 1
        total = np.stack([np.bincount(owner, c, len(texts)) for c in count], 1) * self.cost
        letters = np.concatenate(([0], np.cumsum(found > 0)))[bounds]
        return total, np.diff(letters) > 0

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language of every text, and how much cheaper it is than the next best (0 to 1)."""
        names, scores = [], []
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        for part in chunks(texts, BATCH_BYTES):
            total, lettered = self.phrases(part)
            order = np.sort(total, 1)
            margin = 1 - order[:, 0] / np.maximum(order[:, 1], 1e-9) if total.shape[1] > 1 else np.ones(len(part))
            names += [self.languages[k] if ok else UNDETERMINED for k, ok in zip(total.argmin(1), lettered)]
            scores.append(np.where(lettered, margin, 0.0))
        return names, np.concatenate(scores) if scores else np.zeros(0)


def fit_language_model(samples: dict[str, list[str]], sample_chars: int = 30_000) -> LanguageModel:
    """Learn from texts per language: an equal share of each text, about ``sample_chars`` in all."""
    pieces = {}
    for name in sorted(samples):
        texts, share = samples[name], -(-sample_chars // max(1, len(samples[name])))
        middles = [t[max(0, (len(t) - share) // 2):][:share] for t in texts]
        pieces[name] = " ".join(middles).lower()
    letters = sorted({c for text in pieces.values() for c in text if c.isalpha()})
    symbols = np.array([chr(c).isalpha() for c in range(0x110000)], np.int32) * np.int32(len(letters) + 1)
    for k, c in enumerate(letters):
        symbols[ord(c)] = k + 1  # the symbol after these stands for letters that no sample has
    size, tables, cost, names = len(letters) + 2, [], [], []
    for name, text in pieces.items():
        found = symbols[np.array([ord(c) for c in text], np.int64)] if text else np.zeros(0, np.int32)
        found = found[np.append(True, (found[1:] > 0) | (found[:-1] > 0))[:len(found)]]
        if not found.any():
            continue
        tables.append(automaton(found.tolist(), size))
        cost.append(np.log2(len(found) + 1)), names.append(name)
    return LanguageModel(names, symbols, tables, np.array(cost))


def train_language_model(docs: DataFrame, texts_per_language: int = 100, sample_chars: int = 30_000,
                         id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from about ``texts_per_language`` texts of every non-null ``lang_col``, chosen by a
    hash of the id; the number of languages must be moderate."""
    marked = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id")).filter(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in marked.groupBy("lang").count().collect()}
    if not counts:
        return fit_language_model({})
    chance = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, texts_per_language / n)])
    luck = F.shiftrightunsigned(F.xxhash64("id", F.lit("sample")), 11) / float(1 << 53)
    samples: dict[str, list[str]] = {}
    for r in sorted(marked.filter(luck < chance[F.col("lang")]).select(
            "lang", "text").collect(), key=lambda r: r["text"]):
        samples.setdefault(r["lang"], []).append(r["text"])
    return fit_language_model(samples, sample_chars)


def language(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for whole texts.

    ``und`` with score 0 where the text is null or has no letter. Ties go to the first
    language by name, with score 0.
    """
    @F.arrow_udf("lang string, score double")
    def of(texts: pa.Array) -> pa.Array:
        names, scores = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return of(text)


ship_by_value(__name__)
