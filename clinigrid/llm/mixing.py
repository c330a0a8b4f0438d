"""Mix sources to target weights by repeating and dropping whole documents.

Sizes are summed per source, targets follow from the weights, and target over size is the
source's repetition rate. A document is taken floor(rate) times, plus once more with a
probability equal to the fraction. That draw is a hash of the document's id, so reruns and
recomputed tasks agree. Of a few seeds, every source uses the one whose total comes nearest
its target; this matters for sources with few documents or some very large ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinigrid.llm.words import unused

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: Sequence[float], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Targets in proportion to ``weights`` that sum to ``total``, none above ``most`` times
    its source's size; what is cut off goes to the others by weight."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        left = total - sum(t for k, t in enumerate(targets) if k not in open_)
        scale = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if scale * weights[k] > most * sizes[k]}
        for k in full or open_:
            targets[k] = most * sizes[k] if full else scale * weights[k]
        open_ = open_ - full if full else set()
    return targets


def _copies(rate: Column, id_: Column, seed: Column | int) -> Column:
    draw = F.shiftrightunsigned(F.xxhash64(id_, F.lit(seed) if isinstance(seed, int) else seed), 11) / float(1 << 53)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def mixing_plan(docs: DataFrame, size: Column, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seeds: int = 32, source_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``, ``rate`` and ``seed``.

    Sources in code-point order, null last, take ``weights`` in turn. Their targets share
    ``share`` times the size of all documents, and none exceeds ``most`` times its source's
    size. Only one row per source reaches the driver.
    """
    sized = docs.select(F.col(source_col).alias("source"), F.col(id_col).alias("_id"), size.alias("_size"))
    found = sorted(((r[0], r[1] or 0) for r in sized.groupBy("source").agg(F.sum("_size")).collect()),
                   key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [n for _, n in found]
    targets = share_out(sizes, [weights[k % len(weights)] for k in range(len(found))], share * sum(sizes), most)
    rates = [min(most, t / n) if n else 0.0 for n, t in zip(sizes, targets)]
    # From an Arrow table Spark knows the size, so it joins without shuffling the documents.
    table = pa.table({"source": pa.array([s for s, _ in found], pa.string()), "source_size": pa.array(sizes, pa.int64()),
                      "target": pa.array(targets, pa.float64()), "rate": pa.array(rates, pa.float64())})
    plan = docs.sparkSession.createDataFrame(table)
    off = [F.abs(F.sum(F.col("_size") * _copies(F.col("rate"), F.col("_id"), k)) - F.first("target")) for k in range(seeds)]
    tried = sized.join(plan.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).groupBy(
        "source").agg(F.array(*off).alias("off")).select("source", (
            F.array_position("off", F.array_min("off")) - 1).cast("int").alias("seed")).collect()
    seed = {r["source"]: r["seed"] for r in tried}
    return docs.sparkSession.createDataFrame(
        table.append_column("seed", pa.array([seed.get(s, 0) for s, _ in found], pa.int32())))


def _taken(docs: DataFrame, plan: DataFrame, source_col: str, id_col: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with the plan's columns and ``copies``, and the names that these got."""
    name = {c: unused(docs, f"_{c}") for c in (*plan.columns, "copies")}
    joined = docs.join(plan.toDF(*[name[c] for c in plan.columns]), F.col(source_col).eqNullSafe(F.col(name["source"])))
    return joined.withColumn(name["copies"], _copies(F.col(name["rate"]), F.col(id_col), F.col(name["seed"]))), name


def with_copies(docs: DataFrame, plan: DataFrame, source_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, how often the mix takes a document.

    Columns of ``docs`` with these names are replaced.
    """
    taken, name = _taken(docs, plan, source_col, id_col)
    new = ("source_size", "target", "copies")
    return taken.select(*[c for c in docs.columns if c not in new], *[F.col(name[c]).alias(c) for c in new])


def mixed(docs: DataFrame, plan: DataFrame, source_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """The mix itself: every document as often as it is taken, with its columns unchanged.

    Rows that repeat an id are taken equally often, and so are rows of one source without an id.
    """
    taken, name = _taken(docs, plan, source_col, id_col)
    again = F.explode(F.array_repeat(F.lit(0), F.col(name["copies"]).cast("int")))
    return taken.select(*docs.columns, again.alias(name["rate"])).select(*docs.columns)
