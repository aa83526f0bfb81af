"""Operators against plain-Python brute force on small generated inputs."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.operators import ml as M


def random_edges(seed: int, n: int, m: int, hub: bool = True):
    rng = random.Random(seed)
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]
    if hub:  # one vertex on a third of the rows, plus repeats and self-loops
        edges += [(0, rng.randrange(n)) for _ in range(m // 3)] + edges[:5] + [(3, 3)]
    return edges


def brute_components(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}


def brute_triangles(edges, vertices):
    adj = defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return {v: sum(1 for u, w in itertools.combinations(sorted(adj[v]), 2) if w in adj[u]) for v in vertices}


def brute_bfs(edges, source, cap):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    dist, q = {source: 0}, deque([source])
    while q:
        v = q.popleft()
        if dist[v] == cap:
            continue
        for w in adj[v]:
            if w not in dist:
                dist[w] = dist[v] + 1
                q.append(w)
    return dist


def brute_paths(wedges, source, hops):
    best = {source: 0.0}
    for _ in range(hops):
        nxt = dict(best)
        for a, b, w in wedges:
            if a in best and a != b and best[a] + w < nxt.get(b, float("inf")):
                nxt[b] = best[a] + w
        best = nxt
    return best


def brute_pagerank_fixed(edges, rounds):
    out = defaultdict(int)
    for a, _ in edges:
        out[a] += 1
    ranks = {a: 1.0 for a, _ in edges}
    for _ in range(rounds):
        got = defaultdict(float)
        for a, b in edges:
            if a in ranks:
                got[b] += ranks[a] / out[a]
        ranks = {v: 0.15 + 0.85 * s for v, s in got.items()}
    return ranks


@pytest.mark.parametrize("seed", [1, 2])
def test_graph_operators_match_brute_force(spark, seed):
    rows = random_edges(seed, 40, 50)
    edges = spark.createDataFrame(rows, "src long, dst long").repartition(3)
    vertex_ids = sorted({v for e in rows for v in e} | {99})
    vertices = spark.createDataFrame([(v,) for v in vertex_ids], "id long")

    assert dict(G.connected_components(edges, vertices).collect()) == brute_components(rows, vertex_ids)
    assert dict(G.triangle_counts(edges, vertices).collect()) == brute_triangles(rows, vertex_ids)

    hops = dict(G.bfs_hops(edges, vertices, 0, 3).collect())
    want = brute_bfs(rows, 0, 3)
    assert {k: v for k, v in hops.items() if v is not None} == want

    wrows = [(a, b, float((a * 31 + b * 17) % 100)) for a, b in rows]
    wedges = spark.createDataFrame(wrows, "src long, dst long, weight double")
    costs = dict(G.shortest_paths(wedges, vertices, 0, 4).collect())
    want = brute_paths(wrows, 0, 4)
    assert {k: v for k, v in costs.items() if v is not None} == pytest.approx(want)

    ranks = dict(G.pagerank_fixed(edges, 5).collect())
    want = brute_pagerank_fixed(rows, 5)
    assert ranks.keys() == want.keys()
    assert ranks == pytest.approx(want)


def test_results_do_not_depend_on_partitioning(spark):
    rows = random_edges(5, 30, 40)
    a = spark.createDataFrame(rows, "src long, dst long").repartition(1)
    b = spark.createDataFrame(rows, "src long, dst long").repartition(7)
    verts = G.vertices_from_edges(a)
    assert sorted(G.connected_components(a, verts).collect()) == sorted(G.connected_components(b, verts).collect())
    assert dict(G.pagerank_converged(a).collect()) == pytest.approx(dict(G.pagerank_converged(b).collect()))


@pytest.mark.parametrize("seed", [3, 4])
def test_exact_auc_matches_pair_count(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice([0.1, 0.2, 0.5, 0.9, rng.random()]), rng.random() < 0.4) for _ in range(300)]
    df = spark.createDataFrame(rows, "score double, positive boolean")
    got = M.exact_auc(df, "score", "positive", partitions=5).first()
    pos = [s for s, p in rows if p]
    neg = [s for s, p in rows if not p]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert (got.n_pos, got.n_neg) == (len(pos), len(neg))
    assert got.auc == pytest.approx(wins / (len(pos) * len(neg)))


def test_auc_is_null_without_both_classes(spark):
    df = spark.createDataFrame([(0.3, True), (0.4, True)], "score double, positive boolean")
    assert M.exact_auc(df, "score", "positive").first().auc is None


def test_keyed_split_is_stable_and_balanced(spark):
    df = spark.range(20000).withColumnRenamed("id", "record_id")
    one = M.keyed_split(df.repartition(1), "record_id", [0.7, 0.3], 46, ["train", "test"])
    many = M.keyed_split(df.repartition(9), "record_id", [0.7, 0.3], 46, ["train", "test"])
    assert sorted(one.collect()) == sorted(many.collect())
    share = one.where("part = 'train'").count() / 20000
    assert abs(share - 0.7) < 0.01 + 3 / 20000 ** 0.5
    folds = M.keyed_folds(df, "record_id", 5, 7).groupBy("fold").count().collect()
    assert sorted(r.fold for r in folds) == [0, 1, 2, 3, 4]


def brute_top_sliding(rows, k, length):
    """Top k keys of every window [s, s + length) by hits desc, key asc, from (key, second) rows."""
    from collections import Counter
    seconds = sorted({t for _, t in rows})
    starts = sorted({s for t in seconds for s in range(t - length + 1, t + 1)})
    by_second = defaultdict(Counter)
    for key, t in rows:
        by_second[t][key] += 1
    out = []
    for s in starts:
        hits = Counter()
        for t in range(s, s + length):
            hits.update(by_second.get(t, {}))
        ranked = sorted(hits.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        out += [(s, i + 1, key, n) for i, (key, n) in enumerate(ranked)]
    return sorted(out)


@pytest.mark.parametrize("dense", [True, False])
def test_top_sliding_keys_match_brute_force(spark, dense):
    import datetime as dt
    from tessera.operators.logs import top_sliding_keys
    rng = random.Random(11 if dense else 12)
    rows = []
    if dense:
        # Made-up heavy-tailed traffic: a few busy keys every second, many keys seen once.
        for t in range(0, 400):
            for h in range(6):
                rows += [(f"/hot{h}", t)] * rng.randrange(0, 4 - h // 2)
            rows.append((f"/once{t}", t))
    else:
        # Sparse traffic: at most one key per second, many ties.
        rows = [(f"/u{rng.randrange(30)}", t) for t in range(0, 900, 7)]
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(key, base + dt.timedelta(seconds=t, microseconds=500)) for key, t in rows],
                               "url string, arrived_at timestamp")
    got = top_sliding_keys(df, "arrived_at", "url", k=3, length=60, span=20).collect()
    epoch = int(base.timestamp())
    want = brute_top_sliding([(key, epoch + t) for key, t in rows], 3, 60)
    assert sorted((int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()) if r.window_start.tzinfo is None
                   else int(r.window_start.timestamp()), r.rank, r.url, r.hits) for r in got) == want


def test_components_on_long_paths_and_stars(spark):
    rng = random.Random(9)
    chain = list(range(100, 160))
    rng.shuffle(chain)
    rows = list(zip(chain, chain[1:]))
    rows += [(7, v) for v in range(200, 240)]
    rows += [(300 + 2 * i, 301 + 2 * i) for i in range(10)]
    edges = spark.createDataFrame(rows, "src long, dst long").repartition(4)
    vertex_ids = sorted({v for e in rows for v in e} | {999})
    vertices = spark.createDataFrame([(v,) for v in vertex_ids], "id long")
    assert dict(G.connected_components(edges, vertices).collect()) == brute_components(rows, vertex_ids)


@pytest.mark.parametrize("few", [0, 3, 100])
def test_similar_items_are_exact_wherever_users_are_cut(spark, few):
    """Brute force over made-up likes: items of very unequal popularity, users with few and with many likes."""
    import random

    from tessera.operators.similar import most_similar

    draw = random.Random(2)
    likes = {(user, min(int(draw.paretovariate(0.7)), 40)) for user in range(120) for _ in range(draw.choice((2, 4, 40)))}
    fans = {}
    for user, item in likes:
        fans.setdefault(item, set()).add(user)
    want = []
    for item, own in fans.items():
        alike = sorted((-len(own & theirs) / len(own | theirs), -len(own & theirs), other)
                       for other, theirs in fans.items() if other != item and own & theirs)
        want += [(item, rank, other, -common) for rank, (_, common, other) in enumerate(alike[:4], 1)]
    rows = [*likes, *list(likes)[:9], (None, 1), (5, None)]
    table = spark.createDataFrame(rows, "user_id long, item_id long")
    got = most_similar(table, 4, few)
    assert sorted((r.item_id, r["rank"], r.similar_id, r.common) for r in got.collect()) == sorted(want)
    assert most_similar(table.limit(0)).count() == 0


def test_a_user_with_many_likes_holds_up_no_task(spark):
    from tessera.operators.similar import PAIRED_AT_ONCE, _pairs

    n = 6 * PAIRED_AT_ONCE
    likes = spark.range(n).selectExpr("1L AS user_id", "id AS item_id", f"{n}L AS likes", "1L AS fans", "0D AS floor")
    sizes = [r["count"] for r in _pairs(likes).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == n * (n - 1) // 2
    assert max(sizes) < 0.7 * sum(sizes)
