import numpy as np
import pytest
from pyspark.sql import functions as F

from clinigrid.llm.hard_negatives import hard_negatives, packed_scores

SCHEMA = "vec_id long, embedding array<double>, label int, parts string, anchor string"


def brute_force(rows, anchor, scale=256):
    good = [(i, np.floor(np.array(v) * scale).astype(int), label) for i, v, label, *_ in rows
            if i is not None and v and label is not None and None not in v and np.isfinite(v).all()]
    out = set()
    for i, v, label in good:
        if not anchor(i):
            continue
        ranked = sorted((-int(v @ w), j, other) for j, w, other in good if len(v) == len(w))
        for ps, p, _ in [r for r in ranked if r[2] == label and r[1] != i][:5]:
            fit = [r for r in ranked if r[2] != label and 30 * -ps <= 100 * -r[0] <= 90 * -ps][:10]
            out |= {(i, p, k, r[1], -ps, -r[0]) for k, r in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("block_rows", [10_000, 50])
def test_matches_brute_force(spark, block_rows):
    pick = np.random.default_rng(1)
    centres = pick.normal(size=(6, 12))
    rows = [(k, (centres[k % 6] + pick.normal(size=12)).tolist(), int(k % 4), "x", "y") for k in range(300)]
    rows += [(300 + k, rows[k][1], int(k % 3), "x", "y") for k in range(40)]  # ties
    rows += [(400, None, 1, "", ""), (410, [], 1, "", ""), (420, [None] * 12, 1, "", ""), (430, [float("nan")] * 12, 1, "", ""),
             (440, [float("inf")] * 12, 1, "", ""), (450, rows[0][1], None, "", ""), (None, rows[0][1], 0, "", ""),
             (460, rows[0][1][:5], 0, "", ""), (470, [0.0] * 12, 0, "", "")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0,
                           block_rows=block_rows).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute_force(rows, lambda i: i % 10 == 0)


def test_empty_table(spark):
    assert not hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).collect()


@pytest.mark.parametrize("largest", [1, 300, (1 << 24) - 1])
def test_packed_scores_are_exact(largest):
    pick = np.random.default_rng(2)
    anchors, rows = pick.integers(-largest, largest + 1, (7, 64)), pick.integers(-largest, largest + 1, (31, 64))
    anchors[0], rows[0] = -largest, largest
    assert (packed_scores(anchors, rows) == anchors @ rows.T).all()
    assert (packed_scores(abs(anchors), abs(rows)) == abs(anchors) @ abs(rows).T).all()
