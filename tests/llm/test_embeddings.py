"""Embedding links and components against all pairs in double precision."""

import numpy as np

from tiffin.llm import embeddings
from tiffin.llm.components import connected_components
from tiffin.llm.embeddings import link_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, n_links int"


def components(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def expected(rows, threshold=0.93):
    good = {i: (label, np.array(v, np.float32).astype(float)) for i, v, label in rows
            if i is not None and label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    edges = []
    for a, (la, va) in good.items():
        for b, (lb, vb) in good.items():
            if a < b and la == lb and len(va) == len(vb) and va @ vb / np.sqrt((va @ va) * (vb @ vb)) >= threshold:
                edges.append((a, b))
    ids = {i for i, _, _ in rows}
    links = {i: sum(i in edge for edge in edges) for i in ids}
    parts = components([i for i in ids if i is not None], edges)
    return sorted((i if i is not None else -1, links[i], parts.get(i)) for i in ids)


def test_links_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * 0.22).astype(np.float32).tolist(), i % 3) for i in range(240)]
    rows += [(300 + i, rows[5][1], 2) for i in range(40)] + [(400, [x * 1e20 for x in rows[5][1]], 2)]
    rows += [(500, None, 1), (501, [], 1), (502, [0.0] * 16, 1), (503, [None] + [1.0] * 15, 1),
             (504, [float("nan")] * 16, 1), (505, [float("inf")] * 16, 1), (506, rows[0][1], None), (507, [1.0, 2.0], 1),
             (508, [2.0, 4.0], 1), (None, rows[5][1], 2), (-7, rows[6][1], 0)]
    df = spark.createDataFrame([(*row, 9) for row in rows + rows[:4]], SCHEMA)
    want = expected(rows)
    assert len({part for _, n, part in want if n}) > 5
    for size in (embeddings.TILE_ROWS, 20):
        monkeypatch.setattr(embeddings, "TILE_ROWS", size)
        got = link_embeddings(df).collect()
        assert sorted((r.vec_id if r.vec_id is not None else -1, r.n_links, r.component_id) for r in got) == want
    assert link_embeddings(df.limit(0)).count() == 0


def test_components_of_chains_stars_and_cycles(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200)]
    edges += [(300, 300), (None, 4), (160, 159), (150, 400), (400, 401)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    nodes = {n for a, b in edges if a is not None and a != b for n in (a, b)}
    assert {r.node: r.component for r in got} == components(nodes, [e for e in edges if None not in e and e[0] != e[1]])
    assert len(got) == len(nodes)
