"""Graph analytics on edge and vertex DataFrames.

A graph is two frames: ``vertices(id, ...)`` and ``edges(src, dst, ...)``. Iterative
algorithms are loops of joins and aggregates over edge rows (never neighbour arrays, so a hub
vertex is spread over many rows and tasks). Each round's state is written to the shared
checkpoint folder, which keeps plans small and survives lost executors. The edges are laid out
by source once (see ``tessera.operators.links``), so rounds don't move them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.common import reliable_checkpoint
from tessera.operators.links import Links, in_buckets

# Hard limit on rounds of algorithms that run to convergence; hitting it is an error.
MAX_ROUNDS = 200
# Links of the accounts that one group counts common follows for, and the two-step paths that it holds at a time.
BLOCK_LINKS = 100_000
PATHS_AT_ONCE = 500_000


def _checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and cut its lineage."""
    return reliable_checkpoint(df)


def _is_empty(df: DataFrame) -> bool:
    return df.isEmpty()


# ---------------------------------------------------------------------------------------------
# Construction and views
# ---------------------------------------------------------------------------------------------

def vertices_from_edges(edges: DataFrame) -> DataFrame:
    """Distinct endpoints of ``edges`` as ``id``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def endpoint_degrees(edges: DataFrame) -> DataFrame:
    """(id, degree): edge rows in which each endpoint appears; a self-loop counts twice."""
    return (edges.select(F.explode(F.array("src", "dst")).alias("id"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("degree")))


def build_graph_vertices(vertices: DataFrame, edges: DataFrame, defaults: dict) -> DataFrame:
    """Vertices plus one default row per edge endpoint missing from them.

    ``vertices`` has ``id`` and attribute columns; ``defaults`` maps each attribute to the
    value a missing vertex gets. Adds ``is_default``.
    """
    missing = vertices_from_edges(edges).join(vertices.select("id"), "id", "left_anti")
    attrs = [c for c in vertices.columns if c != "id"]
    filled = missing.select("id", *[F.lit(defaults.get(c)).cast(vertices.schema[c].dataType).alias(c)
                                    for c in attrs], F.lit(True).alias("is_default"))
    return vertices.withColumn("is_default", F.lit(False)).unionByName(filled)


def triplets(vertices: DataFrame, edges: DataFrame, attrs: list[str]) -> DataFrame:
    """Each edge with ``src_<attr>`` and ``dst_<attr>`` columns from both endpoints."""
    v = vertices.select("id", *attrs)
    src = v.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    dst = v.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return edges.join(src, "src", "left").join(dst, "dst", "left")


def subgraph(vertices: DataFrame, edges: DataFrame, attrs: list[str], keep_edge) -> DataFrame:
    """Edges whose triplet satisfies ``keep_edge``; every vertex stays in the graph.

    ``keep_edge`` is a Column over the edge columns and ``src_<attr>`` / ``dst_<attr>``.
    Returns the kept edges with their original columns.
    """
    return triplets(vertices, edges, attrs).where(keep_edge).select(*edges.columns)


def in_degrees(edges: DataFrame) -> DataFrame:
    """(id, in_degree) for every vertex with at least one incoming edge row."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def adjacency_lists(edges: DataFrame, key: str = "src", value: str = "dst") -> DataFrame:
    """One sorted neighbour array per ``key`` (repeats kept) and its length."""
    return edges.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias("neighbors")).select(
        key, "neighbors", F.size("neighbors").cast("bigint").alias("n_neighbors"))


def simple_undirected(edges: DataFrame) -> DataFrame:
    """Each unordered pair of distinct linked vertices once, as (src < dst)."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
            .distinct())


# ---------------------------------------------------------------------------------------------
# Traversals
# ---------------------------------------------------------------------------------------------

def bfs_hops(edges: DataFrame, vertices: DataFrame, source: int, max_hops: int = 11) -> DataFrame:
    """Directed hop distance from ``source``, null beyond ``max_hops`` or unreachable.

    Frontier expansion: each round joins only the newest frontier to the edges and keeps
    vertices in no earlier frontier, stopping early when the frontier is empty. Every frontier
    is checkpointed once; the reached set is their union. Returns (id, hops) for every vertex
    of ``vertices`` plus the source.
    """
    spark = edges.sparkSession
    links = Links(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    frontier = _checkpoint(spark.createDataFrame([(int(source), 0)], "id bigint, hops int"))
    levels = [frontier]
    for hop in range(1, max_hops + 1):
        reached = levels[0].select("id")
        for level in levels[1:]:
            reached = reached.unionByName(level.select("id"))
        step = links.send(frontier.select("id")).select(F.col("dst").alias("id")).distinct().join(reached, "id", "left_anti")
        frontier = _checkpoint(step.select("id", F.lit(hop).cast("int").alias("hops")))
        if _is_empty(frontier):
            break
        levels.append(frontier)
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    everyone = vertices.select("id").unionByName(
        spark.createDataFrame([(int(source),)], "id bigint")).distinct()
    return everyone.join(found, "id", "left")


def shortest_paths(edges: DataFrame, vertices: DataFrame, source: int,
                   max_hops: int | None = 4, weight: str = "weight") -> DataFrame:
    """Least total ``weight`` from ``source`` over directed paths of at most ``max_hops`` edges.

    Hop-limited Bellman-Ford: round k relaxes only the edges leaving vertices whose cost fell in
    round k-1, so the result after k rounds is exact for paths of at most k edges. With
    ``max_hops=None`` it runs until no cost falls (weights must be non-negative). Returns
    (id, cost): 0 for the source, null when no path qualifies.
    """
    spark = edges.sparkSession
    links = Links(edges.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.min(weight).alias("w")))
    best = _checkpoint(spark.createDataFrame([(int(source), 0.0)], "id bigint, cost double"))
    changed = best
    for _ in range(max_hops if max_hops is not None else MAX_ROUNDS):
        offers = (links.send(changed.select("id", "cost"))
                  .groupBy(F.col("dst").alias("id")).agg(F.min(F.col("cost") + F.col("w")).alias("offer")))
        improved = _checkpoint(
            offers.join(best, "id", "left")
            .where(F.col("cost").isNull() | (F.col("offer") < F.col("cost")))
            .select("id", F.col("offer").alias("cost")))
        if _is_empty(improved):
            break
        best = _checkpoint(best.join(improved.select("id"), "id", "left_anti").unionByName(improved))
        changed = improved
    else:
        if max_hops is None:
            raise RuntimeError(f"shortest paths did not converge in {MAX_ROUNDS} rounds")
    everyone = vertices.select("id").unionByName(
        spark.createDataFrame([(int(source),)], "id bigint")).distinct()
    return everyone.join(best, "id", "left")


# ---------------------------------------------------------------------------------------------
# Connected components
# ---------------------------------------------------------------------------------------------

def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every neighbour larger than a vertex to the least id of that vertex's neighbourhood."""
    both = pairs.select("src", "dst").unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    # Written first, so that the join can split the edges of a vertex that holds many of them.
    low = _checkpoint(both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m")))
    return (both.where(F.col("dst") > F.col("src")).join(low, "src")
            .select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link a vertex and all its smaller neighbours to the least of them."""
    oriented = pairs.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")) \
        .where(F.col("hi") != F.col("lo"))
    low = oriented.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = oriented.join(low, "hi")
    return (joined.select(F.col("lo").alias("src"), F.col("m").alias("dst"))
            .unionByName(joined.select(F.col("hi").alias("src"), F.col("m").alias("dst")))
            .where(F.col("src") != F.col("dst")).distinct())


def _is_star_forest(pairs: DataFrame) -> bool:
    """True when the (larger, smaller) pairs are stars around their least vertices.

    That is the case exactly when every vertex points to one vertex and no pointed-to vertex
    points anywhere; then each component is one centre and the vertices pointing at it, and
    further rewrites change nothing.
    """
    if not _is_empty(pairs.groupBy("src").count().where(F.col("count") > 1)):
        return False
    centres_pointing = pairs.select(F.col("dst").alias("src")).distinct().join(
        pairs.select("src"), "src", "left_semi")
    return _is_empty(centres_pointing)


def connected_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Label each vertex with the least id in its component, ignoring edge direction.

    Alternates the large-star and small-star rewrites of Kiveris et al. ("Connected Components
    in MapReduce and Beyond", SoCC 2014) until the edges form one star per component centred
    on its least id. Rounds grow with the logarithm of the
    component size, and every step is a join or an aggregate over edge rows, so a hub is
    spread over tasks. Vertices without edges are their own component.
    """
    pairs = _checkpoint(simple_undirected(edges))
    for _ in range(MAX_ROUNDS):
        pairs = _checkpoint(_small_star(_large_star(pairs)))
        if _is_star_forest(pairs):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {MAX_ROUNDS} rounds")
    labels = pairs.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("component"))
    return (vertices.select("id").distinct().join(labels.withColumnRenamed("src", "id"), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


# ---------------------------------------------------------------------------------------------
# Triangles
# ---------------------------------------------------------------------------------------------

def triangle_counts(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Triangles through each vertex of the simple undirected graph of ``edges``.

    Each edge is oriented from the endpoint of lower (degree, id) to the higher one, so every
    vertex has at most about sqrt(2m) out-edges and each triangle is found exactly once, as a
    two-edge path u -> v -> w closed by an edge u -> w. The path join is keyed on the middle
    vertex, whose out-edges are few even when it is a hub; adaptive skew-join splitting
    spreads a hub's many in-edges over tasks. Vertices on no triangle get 0.
    """
    pairs = simple_undirected(edges).persist()
    try:
        deg = endpoint_degrees(pairs).persist()
        ranked = (pairs.join(deg.select(F.col("id").alias("src"), F.col("degree").alias("ds")), "src")
                  .join(deg.select(F.col("id").alias("dst"), F.col("degree").alias("dd")), "dst"))
        forward = (F.col("ds") < F.col("dd")) | ((F.col("ds") == F.col("dd")) & (F.col("src") < F.col("dst")))
        oriented = _checkpoint(ranked.select(
            F.when(forward, F.col("src")).otherwise(F.col("dst")).alias("u"),
            F.when(forward, F.col("dst")).otherwise(F.col("src")).alias("v")))
        paths = oriented.join(oriented.select(F.col("u").alias("v"), F.col("v").alias("w")), "v")
        closing = oriented.select(F.col("u"), F.col("v").alias("w"))
        tri = paths.join(closing, ["u", "w"], "left_semi")
        per_vertex = (tri.select(F.explode(F.array("u", "v", "w")).alias("id"))
                      .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
        result = (vertices.select("id").distinct().join(per_vertex, "id", "left")
                  .select("id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))
        return _checkpoint(result)
    finally:
        pairs.unpersist()


def common_follows(links: DataFrame, k: int, block_links: int = BLOCK_LINKS, paths_at_once: int = PATHS_AT_ONCE) -> DataFrame:
    """The ``k`` accounts not yet followed that most followed accounts follow: person_id, candidate_id, common, rank.

    ``links`` holds distinct (src, dst) rows without self-follows and is read several times. Ties go to the smaller id.

    An account with many followers that follows many itself lies on in-degree times out-degree two-step
    paths, too many to become rows. So accounts are dealt into blocks with about ``block_links`` links. A block
    gets the links of everybody that its accounts follow, once for the whole block, and counts its paths
    in arrays, about ``paths_at_once`` at a time. Only the best ``k`` of each account leave it.
    """
    n = math.ceil(links.count() / block_links) or 1
    own = links.select(F.pmod(F.xxhash64("src"), F.lit(n)).cast("int").alias("block"), "src", "dst")
    onward = own.select(F.col("block").alias("block"), F.col("dst").alias("src")).distinct().join(links, "src").select("block", "src", "dst")
    # As many partitions as blocks: their rows are few for the work in them, so Spark would put them all into a few tasks.
    follows, theirs = (rows.repartition(n, "block").groupBy("block") for rows in (own, onward))
    return follows.cogroup(theirs).applyInPandas(_most_common(k, paths_at_once), "person_id long, candidate_id long, common long, rank int")


def _most_common(k: int, paths_at_once: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A function that ranks candidates for the accounts in ``follows``, given the links of those that they follow."""
    def most_common(follows: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        follows, theirs = follows.sort_values("src"), theirs.sort_values("src")
        people, person = np.unique(follows["src"], return_inverse=True)
        # Ids become their places in ascending order, so that an account and a candidate fit into one number.
        ids = np.unique(np.concatenate([theirs["dst"], follows["dst"], people]))
        width, candidate = len(ids), np.searchsorted(ids, theirs["dst"])
        first, end = (np.searchsorted(theirs["src"], follows["dst"], side) for side in ("left", "right"))
        # Nobody is suggested to themselves or to those who follow them already.
        known = np.sort(np.concatenate([person, np.arange(len(people))]) * width + np.searchsorted(ids, np.concatenate([follows["dst"], people])))
        link = np.searchsorted(person, np.arange(len(people) + 1))
        paths = np.concatenate([[0], np.cumsum(end - first)])[link]
        found, lo = [], 0
        while lo < len(people):
            hi = max(lo + 1, np.searchsorted(paths, paths[lo] + paths_at_once, "right") - 1)
            rows = slice(link[lo], link[hi])
            n = end[rows] - first[rows]
            step = np.arange(n.sum()) + np.repeat(first[rows] - np.cumsum(n) + n, n)
            pairs = np.sort(np.repeat(person[rows] * width, n) + candidate[step])
            starts = np.flatnonzero(np.diff(pairs, prepend=-1))
            pairs, common = pairs[starts], np.diff(starts, append=len(pairs))
            theirs_already = known[slice(*np.searchsorted(known, [lo * width, hi * width]))]
            at = np.searchsorted(pairs, theirs_already)
            at = at[np.append(pairs, -1)[at] == theirs_already]
            pairs, common = np.delete(pairs, at), np.delete(common, at)
            who = pairs // width - lo
            # Whoever has k candidates with two common follows or more needs none with one.
            enough = np.bincount(who[common > 1], minlength=hi - lo) >= k
            kept = np.flatnonzero((common > 1) | ~enough[who])
            who, what, common = who[kept], pairs[kept] % width, common[kept]
            # Best first: by account, then by falling count, then by id.
            most = common.max(initial=0)
            order = np.sort((who * (most + 1) + most - common) * width + what)
            common, what = most - order // width % (most + 1), order % width
            rank = np.arange(len(who)) - np.searchsorted(who, np.arange(hi - lo))[who] + 1
            best = rank <= k
            found.append(pd.DataFrame({"person_id": people[lo + who[best]], "candidate_id": ids[what[best]], "common": common[best], "rank": rank[best]}))
            lo = hi
        return pd.concat(found) if found else pd.DataFrame(columns=["person_id", "candidate_id", "common", "rank"], dtype="int64")

    return most_common


# ---------------------------------------------------------------------------------------------
# PageRank
# ---------------------------------------------------------------------------------------------

def _weighted_links(edges: DataFrame) -> DataFrame:
    """(src, dst, share): repeated edge rows merged, share = multiplicity / out-degree of src."""
    mult = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    return mult.join(out, "src").select("src", "dst", (F.col("m") / F.col("out_degree")).alias("share"))


def pagerank_fixed(edges: DataFrame, rounds: int = 10, reset: float = 0.15,
                   damping: float = 0.85) -> DataFrame:
    """``rounds`` rounds of rank = reset + damping * (sum of rank / out-degree received).

    Every source vertex starts at 1.0. A vertex that receives nothing in a round loses its
    rank and stops sending; sinks leak rank and nothing is normalised. Returns (id, rank) for
    the vertices holding a rank after the last round.
    """
    links = Links(_weighted_links(edges))
    ranks = in_buckets(edges.select(F.col("src").alias("id")).distinct().withColumn("rank", F.lit(1.0)), "id")
    for _ in range(rounds):
        received = (links.send(ranks).groupBy(F.col("dst").alias("id"))
                    .agg(F.sum(F.col("rank") * F.col("share")).alias("s")))
        ranks = in_buckets(received.select("id", (F.lit(reset) + F.lit(damping) * F.col("s")).alias("rank")), "id")
    return ranks


def pagerank_round(state: DataFrame, links: Links, tol: float, damping: float) -> DataFrame:
    """The next state (id, rank, delta, has_out): vertices whose delta exceeds ``tol`` send it along their edges."""
    # Hashing the vertices of a bucket spares each round a sort of all edges.
    active = state.where(F.col("has_out") & (F.col("delta") > tol)).select("id", "delta").hint("shuffle_hash")
    received = links.send(active).groupBy(F.col("dst").alias("id")).agg(
        (F.lit(damping) * F.sum(F.col("delta") * F.col("share"))).alias("d"))
    return state.join(received.hint("shuffle_hash"), "id", "left").select(
        "id", (F.col("rank") + F.coalesce("d", F.lit(0.0))).alias("rank"), F.coalesce("d", F.lit(0.0)).alias("delta"), "has_out")


def pagerank_converged(edges: DataFrame, tol: float = 0.001, reset: float = 0.15,
                       damping: float = 0.85, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Delta PageRank over every vertex until no vertex's change exceeds ``tol``.

    Each vertex starts with rank and delta ``reset``. A vertex whose delta exceeds ``tol``
    sends delta / out-degree along each edge row; a receiver's new delta is damping times what
    it received, added to its rank; the rest get delta 0. Ranks are finally scaled to sum to
    the vertex count. Raises if ``max_rounds`` pass without convergence.

    State and edges lie in buckets by vertex, so a round shuffles only the messages. Each round's
    state is written, which bounds both the lineage and the work a lost executor costs. Whether another
    round is needed is read from that state (a vertex with out-edges and a delta above ``tol``).
    """
    links = Links(_weighted_links(edges))
    has_out = edges.select(F.col("src").alias("id")).distinct().withColumn("has_out", F.lit(True))
    state = in_buckets(vertices_from_edges(edges).join(has_out, "id", "left").select(
        "id", F.lit(reset).alias("rank"), F.lit(reset).alias("delta"), F.coalesce("has_out", F.lit(False)).alias("has_out")), "id")
    for _ in range(max_rounds):
        if _is_empty(state.where(F.col("has_out") & (F.col("delta") > tol))):
            break
        state = in_buckets(pagerank_round(state, links, tol, damping), "id")
    else:
        raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
    total, n = state.agg(F.sum("rank"), F.count(F.lit(1))).first()
    return state.select("id", (F.col("rank") * F.lit(float(n) / float(total) if total else 0.0)).alias("rank"))
