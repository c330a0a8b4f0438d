"""Near-duplicate vectors by cosine similarity, compared within cells of a spherical k-means.

A vector lives in the cell of its nearest centre. It also visits every later cell that could
hold a vector within the similarity threshold: the angle to the plane that separates two
cells bounds the angle to anything behind it. So each close pair meets in exactly one cell
and none is lost; data without clusters only means more visits. Cells are compared in blocks
of bounded size, as matrix products.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinigrid.llm.words import ship_by_value
from clinigrid.operators.components import connected_components
from clinigrid.session import checkpointed

THRESHOLD = 0.93


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Lists of one length as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Unit centres of at most ``k`` cells; starts from rows evenly spaced in the given order."""
    centres = np.unique(rows[np.linspace(0, len(rows) - 1, k).astype(int)], axis=0)
    for _ in range(rounds):
        home = (rows @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, rows)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centres)
    return np.unique(centres, axis=0)


def cells_of(rows: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of every row, and for every row and cell whether it visits that cell."""
    near = rows @ centres.T
    home = near.argmax(1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    lead = near[np.arange(len(rows)), home][:, None] - near
    visits = lead <= apart[home] * math.sqrt(1 - threshold ** 2) + 1e-9
    return home, visits & (np.arange(len(centres)) > home[:, None])


def linked(first: np.ndarray, second: np.ndarray | None, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs with a cosine of at least ``threshold``: both ways within one block, or
    from ``first`` to ``second`` and back, the latter numbered after the former."""
    if second is None:
        close = first @ first.T >= threshold
        close &= close.T
        np.fill_diagonal(close, False)
        return np.nonzero(close)
    a, b = np.nonzero(first @ second.T >= threshold)
    return np.concatenate([a, b + len(first)]), np.concatenate([b + len(first), a])


def smallest_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest number that each of ``n`` nodes reaches over the edges ``a`` to ``b``, given both ways."""
    order = np.argsort(a, kind="stable")
    a, b = a[order], b[order]
    nodes, first = np.unique(a, return_index=True)
    label = np.arange(n)
    while len(a):
        new = label.copy()
        new[nodes] = np.minimum(label[nodes], np.minimum.reduceat(label[b], first))
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label


def _compare(block: pa.Table, threshold: float) -> pa.Table:
    """Links of one pair of blocks: per vector how many, and one linked vector that stands for all."""
    block = block.sort_by([("part", "ascending"), ("rep", "ascending")])
    rows, parts = unit_rows(block["embedding"].combine_chunks()), block["part"].to_numpy()
    low, high = block["low"][0].as_py(), block["high"][0].as_py()
    cut = int(np.searchsorted(parts, low, "right"))
    if low == high:
        a, b = linked(rows, None, threshold)
    elif 0 < cut < len(rows):
        a, b = linked(rows[:cut], rows[cut:], threshold)
    else:
        a = b = np.zeros(0, np.int64)
    links = np.bincount(a, block["copies"].to_numpy()[b], len(rows)).astype(np.int64)
    rep, found = block["rep"].to_numpy(), np.unique(a)
    root = smallest_reachable(a, b, len(rows))
    return pa.table({"rep": rep[found], "links": links[found], "root": rep[root[found]]})


def _fit_cells(nodes: DataFrame, cell_rows: int, sample_rows: int) -> dict[tuple, np.ndarray]:
    """Centres for every group of comparable vectors, from a sample of about ``sample_rows``."""
    counts = {(r["label"], r["dim"]): r["count"] for r in nodes.groupBy("label", "dim").count().collect()}
    share = min(1.0, sample_rows / max(1, sum(counts.values())))
    luck = F.shiftrightunsigned(F.xxhash64("rep", F.lit("sample")), 11) / float(1 << 53)
    large = [k for k, n in counts.items() if n > cell_rows]
    if not large:
        return {}
    sample = nodes.filter(luck < share).filter(F.struct("label", "dim").isin(
        [F.struct(F.lit(a), F.lit(b)) for a, b in large])).select("label", "dim", "rep", "embedding").toArrow().sort_by("rep")
    found = {}
    for label, dim in large:
        own = sample.filter((pc.field("label") == label) & (pc.field("dim") == dim))
        k = min(-(-counts[label, dim] // cell_rows), len(own) // 20)
        if k > 1:
            found[label, dim] = spherical_kmeans(unit_rows(own["embedding"].combine_chunks()), k)
    return found


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD, cell_rows: int = 1_000, block_rows: int = 2_000,
                 sample_rows: int = 100_000, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """One row per vector: ``id_col``, ``n_links``, ``component`` and ``kept``.

    Vectors link when their labels are equal and their cosine is at least ``threshold``
    (above 0). ``n_links`` counts the others that a vector links to, ``component`` is the
    smallest id reachable through links, and the vector with that id is ``kept``. A vector
    that is null, empty, zero or has null or non-finite parts, or whose label is null, links
    with nothing. Vectors of different lengths do not link. Ids are whole numbers; a row
    that repeats an id counts as another vector.
    """
    good = F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(
        "embedding", lambda x: x != 0)
    keyed = vectors.select(F.col(id_col), F.col(label_col).alias("label"), F.col(vector_col).alias("embedding")).withColumn(
        "copy", F.when(F.coalesce(good, F.lit(False)), F.struct(
            F.xxhash64("label", "embedding"), F.xxhash64("embedding", "label", F.lit(1)))))
    # Copies of a vector meet in one node, so a group of any size is compared once.
    nodes = checkpointed(keyed.filter(F.col("copy").isNotNull()).groupBy("copy").agg(
        F.min(id_col).alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")).filter(F.col("rep").isNotNull()).withColumn("dim", F.size("embedding")))
    centres = _fit_cells(nodes, cell_rows, sample_rows)

    @F.arrow_udf("array<struct<cell:int,visits:boolean>>")
    def places(label: pa.Array, dim: pa.Array, rows: pa.Array) -> pa.Array:
        out = [[{"cell": 0, "visits": False}]] * len(rows)
        for key in set(zip(label.to_pylist(), dim.to_pylist())) & set(centres):
            own = np.flatnonzero([k == key for k in zip(label.to_pylist(), dim.to_pylist())])
            home, visits = cells_of(unit_rows(rows.take(pa.array(own))), centres[key], threshold)
            for i, h, others in zip(own, home.tolist(), visits):
                out[i] = [{"cell": h, "visits": False}] + [{"cell": c, "visits": True} for c in np.flatnonzero(others).tolist()]
        return pa.array(out, pa.list_(pa.struct([("cell", pa.int32()), ("visits", pa.bool_())])))

    placed = checkpointed(nodes.select("rep", "label", "dim", F.explode(places("label", "dim", "embedding")).alias("_p")).select(
        "rep", "label", "dim", "_p.cell", "_p.visits"))
    sizes = placed.groupBy("label", "dim", "cell").agg(
        F.ceil(F.count_if(~F.col("visits")) / block_rows).alias("homes"),
        F.ceil(F.count_if("visits") / block_rows).alias("guests"))
    # Parts 0 to homes - 1 of a cell live there, the rest visit; two visiting parts never meet.
    part = F.when(F.col("visits"), F.col("homes") + F.pmod(F.xxhash64("rep"), "guests")).otherwise(
        F.pmod(F.xxhash64("rep"), "homes"))
    last = F.when(F.col("visits"), F.col("homes")).otherwise(F.col("homes") + F.col("guests"))
    meets = placed.join(sizes, ["label", "dim", "cell"]).filter("homes > 0").withColumn("part", part).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), last - 1)))
    blocks = meets.join(nodes.select("rep", "copies", "embedding"), "rep").select(
        "label", "dim", "cell", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        "part", "rep", "copies", "embedding")
    id_type = vectors.schema[id_col].dataType.simpleString()
    found = checkpointed(blocks.groupBy("label", "dim", "cell", "low", "high").applyInArrow(
        lambda block: _compare(block, threshold), f"rep {id_type}, links long, root {id_type}"))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    component = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    result = nodes.select("copy", "rep", "copies").join(links, "rep", "left").join(
        component.withColumnRenamed("node", "rep"), "rep", "left").select(
        "copy", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"),
        F.coalesce("component", "rep").alias("_component"))
    return keyed.select(id_col, "copy").join(result, "copy", "left").select(
        id_col, F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("_component", id_col).alias("component")).withColumn("kept", F.col("component") == F.col(id_col))


ship_by_value(__name__)
