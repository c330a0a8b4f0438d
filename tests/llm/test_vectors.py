import numpy as np
import pytest

from clinigrid.llm.vectors import near_vectors, smallest_reachable


def brute_force(rows, threshold=0.93):
    """Expected (links, component) by id, comparing all pairs."""
    good = [(i, v, label) for i, v, label in rows if v and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: [] for i, _, _ in rows}
    for i, v, a in good:
        for j, w, b in good:
            if i != j and a == b and len(v) == len(w) and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= threshold:
                links[i].append(j)
    component = {i: i for i in links}
    for _ in rows:
        component = {i: min([component[i], *(component[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), component[i]) for i in links}


@pytest.mark.parametrize("cell_rows, block_rows", [(1_000, 2_000), (40, 2_000), (40, 15)])
def test_matches_brute_force(spark, cell_rows, block_rows):
    pick = np.random.default_rng(4)
    rows = []
    for k in range(30):  # loose clusters, so that links cross cells
        centre = pick.normal(size=8)
        rows += [((centre + pick.normal(size=8) * 0.33).tolist(), k % 2) for _ in range(14)]
    rows += [rows[0]] * 40 + [([2 * x for x in rows[1][0]], 1)]
    rows += [(None, 1), ([], 1), ([0.0] * 8, 1), ([None] + [1.0] * 7, 1), ([float("nan")] + [1.0] * 7, 1),
             ([float("inf")] + [1.0] * 7, 1), (rows[0][0], None), (rows[0][0][:7], 0)]
    rows = [(i, v, label) for i, (v, label) in enumerate(rows)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = near_vectors(vectors, cell_rows=cell_rows, block_rows=block_rows).collect()
    assert len(found) == len(rows)
    assert {r["vec_id"]: (r["n_links"], r["component"]) for r in found} == brute_force(rows)
    assert all(r["kept"] == (r["component"] == r["vec_id"]) for r in found)


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_smallest_reachable_follows_long_chains():
    a = np.arange(99)
    assert not smallest_reachable(np.append(a, a + 1), np.append(a + 1, a), 100).any()
