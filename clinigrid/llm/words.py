"""Words of a column of texts as 64-bit hashes, computed on whole Arrow batches.

A word is a run of letters and digits (every non-ASCII character counts as a letter) of
the lower-cased text. Its hash is the Karp-Rabin polynomial of its bytes modulo 2^64,
taken from running sums over the batch, so no Python object is made per word.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from clinigrid.sources.tables import read_table

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2^64
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
CHUNK_BYTES = 1 << 20  # texts hashed together; bounds the memory of the running sums

WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
VISIBLE_BYTE = np.ones(256, bool)  # all but ASCII white space
VISIBLE_BYTE[[32, *range(9, 14)]] = False


def ship_by_value(module: str) -> None:
    """Send a module's functions to Python workers by value, so that executors need no
    installed copy of this library."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module])


def read_texts(spark: SparkSession, base_dir: str, name: str = "documents", rows: int = 1_000) -> DataFrame:
    """Read a table whose texts go to Python workers.

    Spark fills an Arrow batch by rows, not bytes, so the session's batch size is lowered to
    ``rows`` unless it is lower: texts may be long, and a task holds a whole batch.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)
    return read_table(spark, base_dir, name)


def unused(df: DataFrame, name: str) -> str:
    """``name``, led by as many underscores as it takes to differ from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of a hash over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``most`` bytes; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def hashed_words(texts: pa.Array, fields: bool = False, unchanged: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: text ``i`` has the words ``hashes[bounds[i]:bounds[i + 1]]``.

    A null text has no words. With ``fields``, all words with a digit get the same hash. With
    ``unchanged``, words are whatever stands between ASCII white space, in their own case.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    texts = texts if unchanged else pc.utf8_lower(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    word = (VISIBLE_BYTE if unchanged else WORD_BYTE)[data]
    edge = np.zeros(size + 1, bool)  # where one text ends and the next begins
    edge[offsets] = True
    starts = np.flatnonzero(word & (edge[:-1] | ~np.concatenate(([False], word[:-1]))))
    ends = np.flatnonzero(word & (edge[1:] | ~np.concatenate((word[1:], [False])))) + 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, size), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(INVERSE, size)[starts])
    if fields:
        digits = np.concatenate(([0], np.cumsum((data >= 48) & (data < 58))))
        hashes[digits[ends] > digits[starts]] = BASE
    return hashes, np.searchsorted(starts, offsets)


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rolling hash of every ``width`` consecutive words; empty when there are fewer."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * BASE + hashes[k:k + n]
    return mix(out)


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[:len(values) - width + span], values[width - span:])


# Scripts written without spaces between words.
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"


def spaced(texts: pa.Array) -> pa.Array:
    """Texts in which :func:`hashed_words` finds the words of any script.

    Signs outside ASCII, such as curly quotes and no-break spaces, become spaces, and every character of a
    script without spaces stands alone.
    """
    odd = pc.fill_null(pc.match_substring_regex(texts, rf"[^\x00-\x7F\p{{L}}\p{{M}}\p{{N}}]|{UNSPACED}"), False)
    if not pc.any(odd).as_py():
        return texts
    changed = pc.replace_substring_regex(texts.filter(odd), r"[^\x00-\x7F\p{L}\p{M}\p{N}]+", " ")
    return pc.replace_with_mask(texts, odd, pc.replace_substring_regex(changed, f"({UNSPACED})", r" \1 "))


def per_text(texts: pa.Array, value: Callable[[np.ndarray], object]) -> list:
    """``value(word hashes)`` of every text."""
    out = []
    for part in chunks(texts):
        hashes, bounds = hashed_words(part)
        out += [value(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return out


ship_by_value(__name__)
