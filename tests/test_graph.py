"""Closure graph computations against brute-force Python on made-up jobs,
including a cycle, a chain and links with no edges."""

from __future__ import annotations

import random
from collections import defaultdict, deque

from stellate.operators import graph
from stellate.session import cut_plan

# (link id, job id)
LINKS = [(1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (6, 2), (7, 2), (8, 2), (9, 2), (10, 3), (11, None)]
# (parent, child, depth): job 1 is a diamond plus a tail, job 2 has a cycle
# 6 -> 7 -> 8 -> 6 feeding 9; one edge crosses jobs and one row is two hops.
CLOSURE = [
    (1, 2, 1), (1, 3, 1), (2, 4, 1), (3, 4, 1), (4, 5, 1),
    (6, 7, 1), (7, 8, 1), (8, 6, 1), (8, 9, 1),
    (5, 6, 1), (1, 4, 2), (1, 1, 0), (6, 6, 0),
]


def frames(spark):
    links = spark.createDataFrame(LINKS, "id bigint, id_dag bigint")
    closure = spark.createDataFrame(CLOSURE, "parent bigint, child bigint, depth bigint")
    return links, closure


def brute_edges():
    job = dict(LINKS)
    return {(p, c) for p, c, d in CLOSURE if d == 1 and job.get(p) is not None and job.get(p) == job.get(c)}


def brute_reach(link_ids=None, edge_set=None):
    """Breadth-first shortest distances from every link, in plain Python."""
    link_ids = dict(LINKS) if link_ids is None else link_ids
    edge_set = brute_edges() if edge_set is None else edge_set
    succ = defaultdict(set)
    for p, c in edge_set:
        succ[p].add(c)
    out = {}
    for s in link_ids:
        dist, todo = {}, deque([(s, 0)])
        seen = {s}
        while todo:
            v, d = todo.popleft()
            for w in succ[v]:
                if (s, w) not in dist:
                    dist[(s, w)] = d + 1
                if w not in seen:
                    seen.add(w)
                    todo.append((w, d + 1))
        out.update(dist)
    return out


def test_reachable_pairs(spark):
    links, closure = frames(spark)
    edges = graph.direct_edges(closure, links)
    assert {(r.parent, r.child) for r in edges.collect()} == brute_edges()
    got = {(r.parent, r.child): r.depth for r in graph.reachable_pairs(edges).collect()}
    assert got == brute_reach()


def test_reachable_pairs_long_chain(spark):
    # A made-up job whose longest shortest path (over 32 edges) takes several
    # doubling rounds: a chain with a few shortcuts, a branch that rejoins,
    # and a back edge closing a cycle over part of the chain.
    n = 60
    edge_set = {(i, i + 1) for i in range(1, n)}
    edge_set |= {(3, 9), (12, 13), (20, 31), (35, 22)}
    edge_set |= {(5, 101), (101, 102), (102, 103), (103, 17)}
    edge_set |= {(n, 201), (201, 202), (202, 203), (203, 204), (204, 205)}
    nodes = sorted({v for e in edge_set for v in e})
    edges = spark.createDataFrame([(7, p, c) for p, c in sorted(edge_set)], "id_dag bigint, parent bigint, child bigint")
    got = {(r.parent, r.child): r.depth for r in graph.reachable_pairs(edges).collect()}
    want = brute_reach({v: 7 for v in nodes}, edge_set)
    assert max(want.values()) > 32
    assert got == want


def test_run_levels(spark):
    links, closure = frames(spark)
    edges = graph.direct_edges(closure, links)
    out = {r.link_id: (r.level, r.predecessors, r.in_cycle) for r in graph.run_levels(links, edges).collect()}
    assert out[1] == (0, 0, False)
    assert out[4] == (2, 2, False)
    assert out[5] == (3, 1, False)
    assert out[6] == (None, 1, True) and out[8] == (None, 1, True)
    assert out[9] == (None, 1, False)
    assert out[10] == (0, 0, False)
    assert 11 not in out


def test_connected_parts(spark):
    links, closure = frames(spark)
    edges = graph.direct_edges(closure, links)
    out = {r.link_id: (r.part_id, r.part_size) for r in graph.connected_parts(links, edges).collect()}
    assert {k: out[k] for k in (1, 2, 3, 4, 5)} == {k: (1, 5) for k in (1, 2, 3, 4, 5)}
    assert {k: out[k] for k in (6, 7, 8, 9)} == {k: (6, 4) for k in (6, 7, 8, 9)}
    assert out[10] == (10, 1)


def test_connected_parts_long_chains(spark):
    # Made-up jobs: a 50-link path whose ids are shuffled along the path (so
    # the lowest id sits in the middle), a second path sharing no link, and a
    # link with no edges.
    order = [(i * 37) % 50 + 1 for i in range(50)]
    edge_set = {(order[i], order[i + 1]) for i in range(49)}
    edge_set |= {(100 + i, 101 + i) for i in range(20)}
    link_rows = [(v, 1) for v in range(1, 51)] + [(v, 2) for v in range(100, 121)] + [(300, 3)]
    links = spark.createDataFrame(link_rows, "id bigint, id_dag bigint")
    edges = spark.createDataFrame([(1, p, c) for p, c in sorted(edge_set)], "id_dag bigint, parent bigint, child bigint")
    got = {r.link_id: (r.part_id, r.part_size) for r in graph.connected_parts(links, edges).collect()}
    # Plain-Python union-find as the brute-force answer.
    up = {v: v for v, _ in link_rows}

    def root(v):
        while up[v] != v:
            v = up[v]
        return v

    for p, c in edge_set:
        a, b = root(p), root(c)
        up[max(a, b)] = min(a, b)
    size = defaultdict(int)
    for v in up:
        size[root(v)] += 1
    assert got == {v: (root(v), size[root(v)]) for v in up}


def test_run_levels_long_chain(spark):
    # Made-up job: a 45-link chain with shortcuts and a side branch (so the
    # longest path, not the shortest, sets a level), plus a cycle hanging off
    # link 30 whose links and followers get no level.
    edge_set = {(i, i + 1) for i in range(1, 45)}
    edge_set |= {(2, 20), (5, 60), (60, 61), (61, 62), (62, 8)}
    edge_set |= {(30, 70), (70, 71), (71, 70), (71, 72)}
    link_ids = sorted({v for e in edge_set for v in e} | {99})
    links = spark.createDataFrame([(v, 4) for v in link_ids], "id bigint, id_dag bigint")
    edges = spark.createDataFrame([(4, p, c) for p, c in sorted(edge_set)], "id_dag bigint, parent bigint, child bigint")
    out = {r.link_id: (r.level, r.predecessors, r.in_cycle) for r in graph.run_levels(links, edges).collect()}
    # Plain-Python levels: repeat relaxing until nothing changes.
    preds = defaultdict(set)
    for p, c in edge_set:
        preds[c].add(p)
    after_cycle = {70, 71, 72}
    level = {v: 0 for v in link_ids if not preds[v]}
    while True:
        ready = {v: 1 + max(level[p] for p in preds[v]) for v in link_ids
                 if v not in level and v not in after_cycle and preds[v] and all(p in level for p in preds[v])}
        if not ready:
            break
        level.update(ready)
    want = {v: (level.get(v), len(preds[v]), v in (70, 71)) for v in link_ids}
    assert want[45] == (45, 1, False)
    assert out == want


def random_edges(seed: int, n: int, count: int) -> set:
    rng = random.Random(seed)
    return {(rng.randrange(n), rng.randrange(n)) for _ in range(count)}


def edge_frame(spark, edge_set):
    return spark.createDataFrame([(1, p, c) for p, c in sorted(edge_set)], "id_dag bigint, parent bigint, child bigint")


def test_cyclic_groups(spark):
    """Random edges, and a chain of circles that share no link."""
    chain = {(i, i + 1) for i in range(30)} | {(i + 1, i) for i in range(0, 30, 3)} | {(25, 21)}
    for edge_set in (random_edges(1, 40, 45), random_edges(2, 60, 75), chain, {(1, 2), (2, 3), (4, 4)}):
        reach = brute_reach({v: 1 for e in edge_set for v in e}, edge_set)
        want = {a: min(b for a2, b in reach if a2 == a and (b, a) in reach) for a, b in reach if a != b and (b, a) in reach}
        found = graph.cyclic_groups(edge_frame(spark, edge_set)).collect()
        assert {r.link_id: r.first_link for r in found} == want and len(found) == len(want)


def test_rewired_pairs_equal_a_new_closure(spark):
    for seed in (3, 4):
        before = random_edges(seed, 40, 60) | {(i, i + 1) for i in range(40, 60)}
        after = {e for e in before if hash(e) % 5} | random_edges(seed + 10, 60, 6)
        links = {v: 1 for v in range(61)}
        old, new = brute_reach(links, before), brute_reach(links, after)
        frame = edge_frame(spark, before)
        found = graph.rewired_pairs(cut_plan(graph.reachable_pairs(frame)), frame, edge_frame(spark, after)).collect()
        want = {(a, b): (old.get((a, b)), new.get((a, b))) for a, b in {*old, *new} if old.get((a, b)) != new.get((a, b))}
        assert {(r.parent, r.child): (r.depth_before, r.depth_after) for r in found} == want and len(found) == len(want)


def test_rounds_broadcast_nothing(spark, monkeypatch):
    """A table broadcast in every round would go through the driver as often as there are rounds."""
    plans = []

    def noted(df, *name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut_plan(df, *name)

    monkeypatch.setattr(graph, "cut_plan", noted)
    edges = spark.createDataFrame([(1, 1, 2), (1, 2, 3), (1, 3, 1), (1, 3, 4), (1, 5, 1)], "id_dag bigint, parent bigint, child bigint")
    groups = graph.cyclic_groups(edges)
    assert {(r.link_id, r.first_link) for r in groups.collect()} == {(1, 1), (2, 1), (3, 1)}
    reached = graph.reached_from(groups.select("link_id", groups.first_link.alias("source")), edges)
    assert {(r.source, r.link_id) for r in reached.collect()} == {(1, 1), (1, 2), (1, 3), (1, 4)}
    assert any("Join" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)
