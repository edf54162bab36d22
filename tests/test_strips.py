"""Best matches found strip by strip, against all pairs in numpy."""

import numpy as np
import pytest

from quarry.operators.overlap import most_overlapping
from quarry.operators.products import best_new_items


@pytest.mark.parametrize("per_strip", [7, 1000])
def test_most_overlapping_sets(spark, per_strip):
    # made-up sets for the test: some members are in nearly all sets, and many similarities are equal
    rng = np.random.default_rng(3)
    sets = {int(i) << 35: set(np.flatnonzero(rng.random(60) < rng.choice([0.1, 0.5, 0.9])).tolist()) for i in range(80)}
    rows = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "id long, members array<int>")
    expected = []
    for i, a in sets.items():
        near = sorted((-len(a & b) / len(a | b), j, len(a & b)) for j, b in sets.items() if i != j and len(a & b) >= 3)
        expected += [(i, j, -s, n) for s, j, n in near[:4]]
    assert sorted(map(tuple, most_overlapping(rows, 4, 3, per_strip).collect())) == sorted(expected)
    assert most_overlapping(rows.limit(0), 4, 3).collect() == []


@pytest.mark.parametrize("per_strip", [7, 1000])
def test_best_new_items(spark, per_strip):
    # made-up vectors of small whole numbers for the test, so that scores are exact and often equal
    rng = np.random.default_rng(4)
    users, items = rng.integers(-3, 4, (50, 3)), rng.integers(-3, 4, (90, 3))
    known = [np.flatnonzero(rng.random(90) < (0.97 if u == 5 else 0.3)).tolist() for u in range(50)]
    left = spark.createDataFrame([(u, [float(x) for x in v], known[u]) for u, v in enumerate(users)], "id long, vector array<float>, numbers array<int>")
    right = spark.createDataFrame([(1000 - i, [float(x) for x in v], i) for i, v in enumerate(items)], "id long, vector array<float>, number long")
    expected = []
    for u, scores in enumerate((users @ items.T).tolist()):
        new = sorted((-s, 1000 - i) for i, s in enumerate(scores) if i not in known[u])
        expected += [(u, i, float(-s)) for s, i in new[:6]]
    assert sorted(map(tuple, best_new_items(left, right, 6, per_strip).collect())) == sorted(expected)
