"""Hard negatives against comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from comorbid.llm import negatives
from comorbid.llm.negatives import cover_tree, mine_negatives

DDL = "vector array<double>, id bigint, label int, score string"


def _plain(rows, k=5):
    rows = {i: (np.pad(v, (0, 8 - len(v))), label) for v, i, label, _ in rows
            if v is not None and i is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for a in rows:
        if a % 10 == 0:
            scores = sorted((-int(rows[a][0] @ v), i, label == rows[a][1]) for i, (v, label) in rows.items() if i != a)
            for p, positive, _ in [s for s in scores if s[2]][:k]:
                fits = [(n, i) for n, i, same in scores if not same and 80 * -p <= 100 * -n <= 100 * -p][:k]
                out |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Two tight groups, scattered vectors, many ties, and rows that cannot take part."""
    rng = np.random.default_rng(3)
    points = np.vstack([rng.normal([40, 0, 0, 9, 0, 0, 0, 0], 2, (250, 8)), rng.normal([0, 30, 0, 0, 0, 0, 0, 5], 1, (250, 8)), rng.normal(0, 20, (200, 8))]).round()
    rows = [(v.tolist(), i, int(rng.integers(4)), "mine") for i, v in enumerate(points)]
    rows += [([3.0] * 8, i, i % 3, None) for i in range(1000, 1040)] + [([0.0] * 8, 1100, 1, None), ([5.0, 9.0], 1110, 1, None), ([], 1120, 1, None)]
    odd = [(None, 2000, 1, None), ([1.0, None], 2010, 1, None), ([float("nan")] * 8, 2020, 1, None), ([float("inf")] * 8, 2030, 1, None),
           ([90.0] * 8, 2040, None, None), ([90.0] * 8, None, 1, None)]
    return rows + odd + rows[:20]


@pytest.mark.parametrize("tree_bytes, block", [(1 << 22, 1024), (8 * 8 * 90, 7)])
def test_negatives_are_exact(spark, rows, monkeypatch, tree_bytes, block):
    monkeypatch.setattr(negatives, "TREE_BYTES", tree_bytes)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    table = spark.createDataFrame(rows, DDL)
    found = [tuple(r) for r in mine_negatives(table, F.col("id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == _plain(rows)
    assert mine_negatives(table.where("false"), F.col("id") % 10 == 0).count() == 0


def test_tree_covers_and_separates(rows):
    points = np.array([v for v, i, _, _ in rows[:700]])
    order, nodes = cover_tree(points)
    assert sorted(order) == list(range(700)) and len(nodes) > 5
    sphere = negatives._sphere(points[order])[0]
    for first, last, centre, child, end, wide in nodes:
        below = sphere[int(first):int(last)]
        assert first <= centre < last and (np.arccos(np.clip(below @ sphere[int(centre)], -1, 1)) <= wide + 1e-9).all()
        assert child == end or (nodes[int(child)][0], nodes[int(end) - 1][1]) == (first, last)
