"""Jobs over the follower graph: ``people`` are vertices, ``follows`` rows are directed edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.operators import ranking as R
from tessera.operators.common import reliable_checkpoint
from tessera.session import job_folder, prepare
from tessera.sources.sinks import write_pairs_as_text
from tessera.sources.text import read_pairs_text
from tessera.sources.tables import read_table

DEFAULT_VERTEX = {"name": "John Doe", "role": "Missing"}
PATH_SOURCE = 1
PATH_MAX_HOPS = 4
PAGERANK_TOL = 0.001


def follows(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "follows")


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "people")


def edge_weight(src: F.Column, dst: F.Column) -> F.Column:
    """Whole-number weight in 0-99 from the endpoints: (31 src + 17 dst) mod 100."""
    return F.pmod(src * 31 + dst * 17, F.lit(100)).cast("double")


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property-graph vertices: people plus a default vertex per missing follows endpoint."""
    v = people(spark, data_dir).select(F.col("person_id").alias("id"), "name", "role")
    return G.build_graph_vertices(v, follows(spark, data_dir).select("src", "dst"), DEFAULT_VERTEX)


def follower_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """(person_id, name, role, is_default) for every vertex of the property graph."""
    return graph_vertices(spark, data_dir).select(
        F.col("id").alias("person_id"), "name", "role", "is_default")


def follower_vertices_from_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct endpoints of the follows rows, with the edge rows each takes part in."""
    deg = G.endpoint_degrees(follows(spark, data_dir).select("src", "dst"))
    return deg.select(F.col("id").alias("vertex_id"), "degree")


def follower_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each follows row with both endpoints' name and role from the property graph."""
    t = G.triplets(graph_vertices(spark, data_dir), follows(spark, data_dir), ["name", "role"])
    return t.select("src", "dst", "followed_at", "src_name", "src_role", "dst_name", "dst_role")


def follow_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each account the ``k`` accounts that most of those it follows also follow, with their names."""
    known = people(spark, data_dir).select(F.col("person_id").alias("candidate_id"), F.col("name").alias("candidate_name"))
    links = (follows(spark, data_dir).where("src <> dst").select("src", "dst").distinct()
             .join(known, F.col("dst") == F.col("candidate_id"), "left_semi"))
    # Read three times below; a join on the written table can split an account that many follow.
    top = G.common_follows(reliable_checkpoint(links), k)
    return top.join(known, "candidate_id").select("person_id", "rank", "candidate_id", "common", "candidate_name")


def follower_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming follows rows per account that has any."""
    return G.in_degrees(follows(spark, data_dir)).select(F.col("id").alias("vertex_id"), "in_degree")


def follower_adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sorted out-neighbour list per follower (repeats and self-follows kept)."""
    adj = G.adjacency_lists(follows(spark, data_dir).select("src", "dst"))
    return adj.select("src", "neighbors", F.col("n_neighbors").alias("out_degree"))


def follower_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least vertex id of each account's connected component, ignoring direction."""
    edges = follows(spark, data_dir).select("src", "dst")
    comp = G.connected_components(edges, G.vertices_from_edges(edges))
    return comp.select(F.col("id").alias("vertex_id"), "component")


def component_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many follower-graph components there are of each size."""
    sizes = follower_components(spark, data_dir).groupBy("component").agg(
        F.count(F.lit(1)).alias("component_size"))
    return sizes.groupBy("component_size").agg(F.count(F.lit(1)).alias("n_components"))


def filtered_subgraph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components after dropping edges into default (missing) accounts; all vertices stay."""
    vertices = graph_vertices(spark, data_dir)
    edges = follows(spark, data_dir).select("src", "dst")
    kept = G.subgraph(vertices, edges, ["role"],
                      F.col("dst_role").isNull() | (F.col("dst_role") != DEFAULT_VERTEX["role"]))
    comp = G.connected_components(kept, vertices)
    return comp.select(F.col("id").alias("person_id"), "component")


def follower_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through each account of the simple undirected follower graph."""
    edges = follows(spark, data_dir).select("src", "dst")
    tri = G.triangle_counts(edges, G.vertices_from_edges(edges))
    return tri.select(F.col("id").alias("vertex_id"), "triangles")


def follower_weighted_shortest_paths(spark: SparkSession, data_dir: str, source: int = PATH_SOURCE,
                                     max_hops: int = PATH_MAX_HOPS) -> DataFrame:
    """Least weighted cost from ``source`` over paths of at most ``max_hops`` follows edges."""
    edges = follows(spark, data_dir).select(
        "src", "dst", edge_weight(F.col("src"), F.col("dst")).alias("weight"))
    sp = G.shortest_paths(edges, G.vertices_from_edges(edges), source, max_hops)
    return sp.select(F.col("id").alias("vertex_id"), "cost")


def pagerank_converged(spark: SparkSession, data_dir: str, tol: float = PAGERANK_TOL) -> DataFrame:
    """Delta PageRank of every follower-graph vertex, scaled to sum to the vertex count."""
    return G.pagerank_converged(follows(spark, data_dir).select("src", "dst"), tol)


def pagerank_fixed_rounds(spark: SparkSession, data_dir: str, rounds: int = 10,
                          out_dir: str | None = None) -> DataFrame:
    """Fixed-round PageRank of the follows edge list, written as '(id,rank)' text lines.

    The lines go to ``out_dir`` (a fresh folder under the checkpoint root when not given);
    the returned frame is read back from them.
    """
    out_dir = out_dir or job_folder(spark, "pagerank_fixed_rounds")
    ranks = G.pagerank_fixed(follows(spark, data_dir).select("src", "dst"), rounds)
    write_pairs_as_text(ranks, "id", "rank", out_dir)
    return read_pairs_text(spark, out_dir, "id", "rank")


def top_ranked_accounts_named(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` highest converged ranks, numbered from 1, with people names and roles."""
    ranks = pagerank_converged(spark, data_dir)
    top = R.top_k(ranks, k, F.desc("rank"), F.asc("id"))
    who = people(spark, data_dir).select(F.col("person_id").alias("id"), "name", "role")
    labelled = top.join(who.join(F.broadcast(top.select("id")), "id"), "id", "left")
    ranked = R.numbered(labelled, [F.desc("rank"), F.asc("id")], start=1)
    return ranked.select("position", "id", "rank", "name", "role")


_MISSING_IDS_SQL = """
SELECT DISTINCT id FROM (SELECT src AS id FROM follows UNION ALL SELECT dst FROM follows)
WHERE id NOT IN (SELECT person_id FROM people)
"""

FOLLOWER_GRAPH_VERTICES_SQL = f"""
SELECT person_id, name, role, false AS is_default FROM people
UNION ALL
SELECT id, 'John Doe', 'Missing', true FROM ({_MISSING_IDS_SQL})
"""

FOLLOWER_VERTICES_FROM_EDGES_SQL = """
SELECT id AS vertex_id, CAST(count(*) AS BIGINT) AS degree
FROM (SELECT src AS id FROM follows UNION ALL SELECT dst FROM follows) GROUP BY id
"""

FOLLOWER_TRIPLETS_SQL = f"""
SELECT f.src, f.dst, timezone('UTC', f.followed_at) AS followed_at,
       s.name AS src_name, s.role AS src_role, d.name AS dst_name, d.role AS dst_role
FROM follows f
LEFT JOIN ({FOLLOWER_GRAPH_VERTICES_SQL}) s ON s.person_id = f.src
LEFT JOIN ({FOLLOWER_GRAPH_VERTICES_SQL}) d ON d.person_id = f.dst
"""

FOLLOWER_IN_DEGREES_SQL = """
SELECT dst AS vertex_id, CAST(count(*) AS BIGINT) AS in_degree FROM follows GROUP BY dst
"""

FOLLOWER_ADJACENCY_LISTS_SQL = """
SELECT src, list_sort(list(dst)) AS neighbors, CAST(count(*) AS BIGINT) AS out_degree
FROM follows GROUP BY src
"""

_FOLLOWER_VERTICES_SQL = "SELECT src AS id FROM follows UNION SELECT dst FROM follows"

FOLLOWER_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (SELECT src, dst FROM follows UNION SELECT dst, src FROM follows),
reach(id, r) AS (
  SELECT id, id FROM ({_FOLLOWER_VERTICES_SQL})
  UNION
  SELECT reach.id, e.dst FROM reach JOIN e ON e.src = reach.r)
SELECT id AS vertex_id, min(r) AS component FROM reach GROUP BY id
"""

COMPONENT_SIZE_DISTRIBUTION_SQL = f"""
SELECT component_size, CAST(count(*) AS BIGINT) AS n_components FROM (
  SELECT component, CAST(count(*) AS BIGINT) AS component_size
  FROM ({FOLLOWER_COMPONENTS_SQL}) GROUP BY component)
GROUP BY component_size
"""

FILTERED_SUBGRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE v AS ({FOLLOWER_GRAPH_VERTICES_SQL}),
k AS (SELECT f.src, f.dst FROM follows f JOIN v ON v.person_id = f.dst
      WHERE v.role IS NULL OR v.role <> 'Missing'),
e AS (SELECT src, dst FROM k UNION SELECT dst, src FROM k),
reach(id, r) AS (
  SELECT person_id, person_id FROM v
  UNION
  SELECT reach.id, e.dst FROM reach JOIN e ON e.src = reach.r)
SELECT id AS person_id, min(r) AS component FROM reach GROUP BY id
"""

FOLLOWER_TRIANGLE_COUNTS_SQL = f"""
WITH p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM follows WHERE src <> dst),
t AS (SELECT p1.a AS x, p1.b AS y, p2.b AS z
      FROM p p1 JOIN p p2 ON p1.b = p2.a JOIN p p3 ON p3.a = p1.a AND p3.b = p2.b),
c AS (SELECT v, count(*) AS n FROM (SELECT x AS v FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t) GROUP BY v)
SELECT v.id AS vertex_id, CAST(coalesce(c.n, 0) AS BIGINT) AS triangles
FROM ({_FOLLOWER_VERTICES_SQL}) v LEFT JOIN c ON c.v = v.id
"""

# Hop-limited least cost: the best cost per vertex after each of four relaxation rounds.
FOLLOWER_WEIGHTED_SHORTEST_PATHS_SQL = f"""
WITH e AS (SELECT src, dst, min(CAST(((src * 31 + dst * 17) % 100 + 100) % 100 AS DOUBLE)) AS w
           FROM follows WHERE src <> dst GROUP BY ALL),
d0 AS (SELECT CAST(1 AS BIGINT) AS id, 0.0::DOUBLE AS cost),
d1 AS (SELECT id, min(cost) AS cost FROM (SELECT * FROM d0 UNION ALL
       SELECT e.dst, d0.cost + e.w FROM d0 JOIN e ON e.src = d0.id) GROUP BY id),
d2 AS (SELECT id, min(cost) AS cost FROM (SELECT * FROM d1 UNION ALL
       SELECT e.dst, d1.cost + e.w FROM d1 JOIN e ON e.src = d1.id) GROUP BY id),
d3 AS (SELECT id, min(cost) AS cost FROM (SELECT * FROM d2 UNION ALL
       SELECT e.dst, d2.cost + e.w FROM d2 JOIN e ON e.src = d2.id) GROUP BY id),
d4 AS (SELECT id, min(cost) AS cost FROM (SELECT * FROM d3 UNION ALL
       SELECT e.dst, d3.cost + e.w FROM d3 JOIN e ON e.src = d3.id) GROUP BY id)
SELECT v.id AS vertex_id, d4.cost
FROM ({_FOLLOWER_VERTICES_SQL} UNION SELECT 1) v LEFT JOIN d4 USING (id)
"""


def _unrolled(first: str, step: str, rounds: int) -> str:
    """CTEs r0 .. r<rounds>, each round's statement reading the previous one as {prev}."""
    parts = [f"r0 AS ({first})"]
    parts += [f"r{i} AS ({step.format(prev=f'r{i - 1}')})" for i in range(1, rounds + 1)]
    return ",\n".join(parts)


_LINKS_SQL = """
links AS (SELECT m.src, m.dst, m.n / o.out_degree AS share
          FROM (SELECT src, dst, count(*) AS n FROM follows GROUP BY ALL) m
          JOIN (SELECT src, count(*) AS out_degree FROM follows GROUP BY src) o USING (src))
"""

# Ten rounds of rank = 0.15 + 0.85 * received, starting at 1.0 on every source vertex.
PAGERANK_FIXED_ROUNDS_SQL = "WITH " + _LINKS_SQL + ",\n" + _unrolled(
    "SELECT DISTINCT src AS id, 1.0::DOUBLE AS rank FROM follows",
    "SELECT l.dst AS id, 0.15 + 0.85 * sum(p.rank * l.share) AS rank "
    "FROM {prev} p JOIN links l ON l.src = p.id GROUP BY l.dst", 10) + "\nSELECT id, rank FROM r10"

# Delta PageRank unrolled past convergence: once nothing is sent a round changes nothing.
_CONVERGED_ROUNDS = 120
PAGERANK_CONVERGED_SQL = "WITH " + _LINKS_SQL + ",\n" + _unrolled(
    "SELECT id, 0.15::DOUBLE AS rank, 0.15::DOUBLE AS delta FROM "
    "(SELECT src AS id FROM follows UNION SELECT dst FROM follows)",
    "SELECT p.id, p.rank + coalesce(g.d, 0) AS rank, coalesce(g.d, 0) AS delta FROM {prev} p LEFT JOIN "
    "(SELECT l.dst AS id, 0.85 * sum(q.delta * l.share) AS d FROM {prev} q JOIN links l ON l.src = q.id "
    "WHERE q.delta > 0.001 GROUP BY l.dst) g USING (id)", _CONVERGED_ROUNDS) + f"""
SELECT id, rank * (SELECT count(*) FROM r{_CONVERGED_ROUNDS}) / (SELECT sum(rank) FROM r{_CONVERGED_ROUNDS}) AS rank
FROM r{_CONVERGED_ROUNDS}"""

TOP_RANKED_ACCOUNTS_NAMED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY r.rank DESC, r.id) AS INTEGER) AS position, r.id, r.rank, p.name, p.role
FROM (SELECT * FROM ({PAGERANK_CONVERGED_SQL}) ORDER BY rank DESC, id LIMIT 20) r
LEFT JOIN people p ON p.person_id = r.id
"""

FOLLOW_SUGGESTIONS_SQL = """
WITH l AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst AND dst IN (SELECT person_id FROM people)),
c AS (SELECT a.src AS person_id, b.dst AS candidate_id, count(*) AS common
      FROM l a JOIN l b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY common DESC, candidate_id) AS rank
      FROM c WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.src = c.person_id AND l.dst = c.candidate_id))
SELECT r.person_id, CAST(rank AS INTEGER) AS rank, candidate_id, CAST(common AS BIGINT) AS common, name AS candidate_name
FROM r JOIN people p ON p.person_id = candidate_id WHERE rank <= 10
"""
