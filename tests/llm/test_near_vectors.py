"""Near-duplicate vectors against all pairs."""

import numpy as np

from carecast.llm import near_vectors
from carecast.llm.near_vectors import near_duplicate_vectors

SCHEMA = "vec_id long, label int, embedding array<float>"


def all_pairs(rows, similarity=0.93):
    """{vec_id: (links, component)} from every pair of vectors with one label and length."""
    links = {i: set() for i, _, _ in rows}
    for label, length in {(label, len(v)) for _, label, v in rows}:
        own = [(i, np.array(v, np.float32).astype(float)) for i, at, v in rows if at == label and len(v) == length]
        x = np.stack([v / np.linalg.norm(v) for _, v in own])
        for a, b in zip(*np.nonzero(x @ x.T >= similarity)):
            if a != b:
                links[own[a][0]].add(own[b][0])
    component = {i: i for i in links}
    changed = True
    while changed:
        changed = False
        for i, near in links.items():
            low = min([component[i], *(component[j] for j in near)])
            changed |= low < component[i]
            component[i] = low
    return {i: (len(near), component[i]) for i, near in links.items()}


def near(rng, v, cosine):
    """A vector at the given cosine from ``v``."""
    side = rng.normal(size=len(v))
    side -= side @ v / (v @ v) * v
    return cosine * v / np.linalg.norm(v) + np.sqrt(1 - cosine**2) * side / np.linalg.norm(side)


def found(spark, rows):
    table = spark.createDataFrame([(i, label, None if v is None else [float(x) for x in v]) for i, label, v in rows], SCHEMA)
    got = near_duplicate_vectors(table.repartition(4)).collect()
    assert len(got) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in got)
    return {r.vec_id: (r.n_links, r.component_id) for r in got}


def test_a_group_of_copies_longer_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 32)
    rng = np.random.default_rng(3)
    centre, rows = rng.normal(size=24), []
    rows += [(i, 1, near(rng, centre, 0.97)) for i in range(100, 200)]  # some of these pairs link, some do not
    rows += [(i, 1, centre) for i in range(200, 240)]  # exact copies
    rows += [(i, 2, centre) for i in range(240, 243)]  # the same vector under another label
    rows += [(i, i % 3, rng.normal(size=24)) for i in range(300, 500)]
    rows += [(600, 1, [1.0, 2.0]), (601, 1, [2.0, 4.0]), (602, 1, [2.0, -4.0])]  # another length
    assert found(spark, rows) == all_pairs(rows)


def test_links_at_the_limit_are_found(spark):
    rng, rows = np.random.default_rng(7), []
    for i in range(0, 3000, 2):
        v = rng.normal(size=64)
        rows += [(i, i % 4, v), (i + 1, i % 4, near(rng, v, rng.choice([0.925, 0.935, 0.95])))]
    got, expected = found(spark, rows), all_pairs(rows)
    assert all(got[i][0] <= n for i, (n, _) in expected.items())  # none below the limit
    assert sum(n for n, _ in got.values()) >= 0.99 * sum(n for n, _ in expected.values())


def test_vectors_that_link_with_nothing(spark):
    odd = [None, [], [0.0, 0.0], [float("nan"), 1.0], [float("inf"), 1.0]]
    rows = [(i, 1, v) for i, v in enumerate(odd * 2)] + [(20, None, [1.0, 1.0]), (21, None, [1.0, 1.0]), (22, 1, [1.0, 1.0])]
    assert found(spark, rows) == {i: (0, i) for i, _, _ in rows}
    with_null = spark.createDataFrame([(1, 1, [1.0, None]), (2, 1, [1.0, None]), (None, 1, [1.0, 1.0])], SCHEMA)
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(with_null).collect()} == {
        (1, 0, 1, True), (2, 0, 2, True), (None, 0, None, True)
    }
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
