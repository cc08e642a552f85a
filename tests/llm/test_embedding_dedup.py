"""Near copies among embeddings against brute force.  All vectors are made up for these tests."""

import numpy as np
import pytest

from cardlake.llm.embedding_dedup import near_vectors

SCHEMA = "vec_id long, label int, embedding array<float>, n string, size string, copies string"


def frame(spark, rows):
    """Vectors with extra columns whose names the operator uses inside."""
    return spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    """Two labels with groups of near copies, exact copies, multiples, chains and unusable vectors."""
    rng = np.random.default_rng(4)
    points = [(label, rng.standard_normal(24)) for label in (1, 2) for _ in range(150)]
    for label, spread, size in ((1, 0.02, 300), (1, 0.12, 200), (2, 0.08, 60)):
        centre = rng.standard_normal(24)
        points += [(label, centre + spread * rng.standard_normal(24)) for _ in range(size)]
    step = rng.standard_normal((2, 24))
    points += [(2, step[0] + k / 12 * step[1]) for k in range(40)]  # neighbours are linked, the ends are not
    points += [points[0]] * 30 + [(1, 3 * points[0][1]), (2, points[0][1]), (None, points[0][1]), (1, -points[0][1])]
    points += [(1, np.ones(5)), (1, 2 * np.ones(5)), (1, np.zeros(24)), (1, np.zeros(0)), (1, None), (1, np.full(24, np.nan)),
               (1, np.array([np.inf, *np.ones(23)])), (1, np.array([1e-30, *np.zeros(23)])), (1, np.array([5.0, *np.zeros(23)]))]
    order = rng.permutation(len(points))
    rows = [(int(i), label, None if v is None else [float(x) for x in np.float32(v)]) for i, (label, v) in zip(order, points)]
    return rows + [(len(rows), 1, [None, *[1.0] * 23])]


def by_hand(rows, cosine):
    usable = {i: (label, np.array(v)) for i, label, v in rows
              if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    links = {i: [] for i, _, _ in rows}
    for label, size in {(label, len(v)) for label, v in usable.values()}:
        ids = [i for i, (other, v) in usable.items() if other == label and len(v) == size]
        unit = np.array([usable[i][1] / np.linalg.norm(usable[i][1]) for i in ids])
        for i, row in zip(ids, unit @ unit.T >= cosine):
            links[i] = [ids[k] for k in np.flatnonzero(row) if ids[k] != i]
    component = {}
    for start in sorted(links):
        todo = [start] if start not in component else []
        while todo:
            node = todo.pop()
            if node not in component:
                component[node] = start
                todo += links[node]
    return {(i, len(links[i]), component[i], component[i] == i) for i in links}


@pytest.mark.parametrize("range_rows, blocks", [(32768, 4), (32, 4), (64, 7)])
def test_near_vectors_equal_brute_force(spark, vectors, range_rows, blocks):
    found = near_vectors(frame(spark, vectors), 0.98, blocks, range_rows).collect()
    assert len(found) == len(vectors)
    assert {tuple(r) for r in found} == by_hand(vectors, 0.98)


def test_no_vectors(spark):
    assert near_vectors(frame(spark, [])).count() == 0
