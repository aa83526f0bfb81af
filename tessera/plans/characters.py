"""Jobs over the character co-appearance graph kept as text lines.

``hero_links`` lines read ``id n1 n2 ...``: a character, then the characters it appears with.
A character may head several lines and neighbours repeat. ``hero_names`` lines read
``id "Name"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import lines as LN
from tessera.operators import graph as G
from tessera.operators import ranking as R
from tessera.operators.common import earliest_by
from tessera.session import prepare
from tessera.sources.tables import read_table

SOURCE_CHARACTER = 859
MAX_HOPS = 11


def adjacency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_no, head, neighbors) per non-empty adjacency line."""
    prepare(spark)
    raw = read_table(spark, data_dir, "hero_links")
    tok = raw.select("line_no", LN.line_tokens(F.col("value")).alias("t"))
    return (tok.where(F.size("t") > 0)
            .select("line_no", LN.adjacency_head(F.col("t")).alias("head"),
                    LN.adjacency_neighbors(F.col("t")).alias("neighbors"))
            .where(F.col("head").isNotNull()))


def character_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One directed (src, dst) row per neighbour entry of every line, repeats kept."""
    adj = adjacency_lines(spark, data_dir)
    return adj.select(F.col("head").alias("src"), F.explode("neighbors").alias("dst"))


def character_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id that heads a line or appears as a neighbour."""
    adj = adjacency_lines(spark, data_dir)
    heads = adj.select(F.col("head").alias("id"))
    neighbours = adj.select(F.explode("neighbors").alias("id"))
    return heads.unionByName(neighbours).distinct()


def character_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_no, hero_id, name) per name line with a quote, an integer id and a non-empty name."""
    prepare(spark)
    raw = read_table(spark, data_dir, "hero_names")
    named = raw.select("line_no", LN.quoted_name_id(F.col("value")).alias("hero_id"),
                       LN.quoted_name(F.col("value")).alias("name"))
    return named.where(F.col("hero_id").isNotNull() & F.col("name").isNotNull())


def first_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per character: that of its parsed name line with the least line_no."""
    return earliest_by(character_names(spark, data_dir), "hero_id", "line_no", ["name"])


def character_connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour entries summed over all lines a character heads (a lone head gives 0)."""
    adj = adjacency_lines(spark, data_dir)
    return adj.groupBy(F.col("head").alias("hero_id")).agg(
        F.sum(F.size("neighbors")).cast("bigint").alias("connections"))


def most_connected_character(spark: SparkSession, data_dir: str) -> DataFrame:
    """The character with most connections (ties to the smaller id) and its first name."""
    counts = character_connection_counts(spark, data_dir)
    top = R.top_k(counts, 1, F.desc("connections"), F.asc("hero_id"))
    return top.join(F.broadcast(first_names(spark, data_dir).join(top.select("hero_id"), "hero_id")),
                    "hero_id", "left").select("hero_id", "connections", "name")


def top_connected_characters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-connected characters numbered from 0, with their first names."""
    counts = character_connection_counts(spark, data_dir)
    top = R.top_k(counts, k, F.desc("connections"), F.asc("hero_id"))
    names = first_names(spark, data_dir).join(F.broadcast(top.select("hero_id")), "hero_id")
    labelled = top.join(names, "hero_id", "left")
    ranked = R.numbered(labelled, [F.desc("connections"), F.asc("hero_id")])
    return ranked.select("position", "hero_id", "connections", "name")


def character_adjacency_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sorted neighbour list per head id, merging all lines it heads (repeats kept)."""
    adj = adjacency_lines(spark, data_dir)
    merged = adj.groupBy(F.col("head").alias("hero_id")).agg(
        F.sort_array(F.flatten(F.collect_list("neighbors"))).alias("neighbors"))
    return merged.select("hero_id", "neighbors", F.size("neighbors").cast("bigint").alias("n_neighbors"))


def character_hop_distances(spark: SparkSession, data_dir: str, source: int = SOURCE_CHARACTER,
                            max_hops: int = MAX_HOPS) -> DataFrame:
    """Directed BFS hops from ``source`` (at most ``max_hops``; null when unreached)."""
    edges = character_edges(spark, data_dir)
    hops = G.bfs_hops(edges, character_vertices(spark, data_dir), source, max_hops)
    return hops.select(F.col("id").alias("hero_id"), "hops")


def nearest_named_characters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest characters to the source, each with every name line it has."""
    hops = character_hop_distances(spark, data_dir)
    named = hops.join(character_names(spark, data_dir).select("hero_id", "name"), "hero_id")
    return R.top_k(named, k, F.asc_nulls_last("hops"), F.asc("hero_id"), F.asc("name")) \
        .select("hero_id", "hops", "name")


def character_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least id of each character's connected group, ignoring edge direction."""
    edges = character_edges(spark, data_dir)
    comp = G.connected_components(edges, character_vertices(spark, data_dir))
    return comp.select(F.col("id").alias("hero_id"), "component")


def character_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through each character of the simple undirected co-appearance graph."""
    edges = character_edges(spark, data_dir)
    tri = G.triangle_counts(edges, character_vertices(spark, data_dir))
    return tri.select(F.col("id").alias("hero_id"), "triangles")


# DuckDB statements. Adjacency tokens: runs of white space split a line, empties dropped.
ADJACENCY_LINES_SQL = r"""
SELECT line_no, TRY_CAST(t[1] AS BIGINT) AS head,
       list_transform(t[2:], lambda x: TRY_CAST(x AS BIGINT)) AS neighbors
FROM (SELECT line_no, list_filter(regexp_split_to_array(value, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS t
      FROM hero_links)
WHERE len(t) > 0
"""

CHARACTER_EDGES_SQL = f"""
SELECT head AS src, unnest(neighbors) AS dst FROM ({ADJACENCY_LINES_SQL})
"""

CHARACTER_NAMES_SQL = r"""
SELECT line_no, hero_id, name FROM (
  SELECT line_no,
         TRY_CAST(regexp_replace(split_part(value, '"', 1), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS BIGINT) AS hero_id,
         split_part(substr(value, strpos(value, '"') + 1), '"', 1) AS name
  FROM hero_names WHERE strpos(value, '"') > 0)
WHERE hero_id IS NOT NULL AND name <> ''
"""

CHARACTER_CONNECTION_COUNTS_SQL = f"""
SELECT head AS hero_id, CAST(sum(len(neighbors)) AS BIGINT) AS connections
FROM ({ADJACENCY_LINES_SQL}) GROUP BY head
"""

FIRST_NAMES_SQL = f"""
SELECT hero_id, arg_min(name, line_no) AS name FROM ({CHARACTER_NAMES_SQL}) GROUP BY hero_id
"""

MOST_CONNECTED_CHARACTER_SQL = f"""
SELECT c.hero_id, c.connections, n.name
FROM (SELECT * FROM ({CHARACTER_CONNECTION_COUNTS_SQL}) ORDER BY connections DESC, hero_id LIMIT 1) c
LEFT JOIN ({FIRST_NAMES_SQL}) n USING (hero_id)
"""

TOP_CONNECTED_CHARACTERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY c.connections DESC, c.hero_id) - 1 AS INTEGER) AS position,
       c.hero_id, c.connections, n.name
FROM (SELECT * FROM ({CHARACTER_CONNECTION_COUNTS_SQL}) ORDER BY connections DESC, hero_id LIMIT 10) c
LEFT JOIN ({FIRST_NAMES_SQL}) n USING (hero_id)
"""

CHARACTER_ADJACENCY_MERGED_SQL = f"""
SELECT head AS hero_id, list_sort(flatten(list(neighbors))) AS neighbors,
       CAST(sum(len(neighbors)) AS BIGINT) AS n_neighbors
FROM ({ADJACENCY_LINES_SQL}) GROUP BY head
"""

CHARACTER_VERTICES_SQL = f"""
SELECT head AS id FROM ({ADJACENCY_LINES_SQL})
UNION SELECT dst FROM ({CHARACTER_EDGES_SQL})
"""

# Breadth-first search as a recursive query: every (vertex, hops) pair reachable in at most
# eleven hops, then the least hops per vertex.
CHARACTER_HOP_DISTANCES_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({CHARACTER_EDGES_SQL})),
walk(id, hops) AS (
  SELECT CAST(859 AS BIGINT), 0
  UNION
  SELECT e.dst, walk.hops + 1 FROM walk JOIN e ON e.src = walk.id WHERE walk.hops < 11),
best AS (SELECT id, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY id),
v AS ({CHARACTER_VERTICES_SQL} UNION SELECT 859)
SELECT v.id AS hero_id, best.hops FROM v LEFT JOIN best USING (id)
"""

NEAREST_NAMED_CHARACTERS_SQL = f"""
SELECT h.hero_id, h.hops, n.name
FROM ({CHARACTER_HOP_DISTANCES_SQL}) h JOIN ({CHARACTER_NAMES_SQL}) n USING (hero_id)
ORDER BY h.hops ASC NULLS LAST, h.hero_id, n.name LIMIT 10
"""

# Components as a recursive query: least reachable id over undirected links.
CHARACTER_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT src, dst FROM ({CHARACTER_EDGES_SQL}) UNION SELECT dst, src FROM ({CHARACTER_EDGES_SQL})),
v AS ({CHARACTER_VERTICES_SQL}),
reach(id, r) AS (
  SELECT id, id FROM v
  UNION
  SELECT reach.id, e.dst FROM reach JOIN e ON e.src = reach.r)
SELECT id AS hero_id, min(r) AS component FROM reach GROUP BY id
"""

CHARACTER_TRIANGLE_COUNTS_SQL = f"""
WITH p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b
           FROM ({CHARACTER_EDGES_SQL}) WHERE src <> dst),
t AS (SELECT p1.a AS x, p1.b AS y, p2.b AS z
      FROM p p1 JOIN p p2 ON p1.b = p2.a JOIN p p3 ON p3.a = p1.a AND p3.b = p2.b),
c AS (SELECT v, count(*) AS n FROM (SELECT x AS v FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t) GROUP BY v)
SELECT v.id AS hero_id, CAST(coalesce(c.n, 0) AS BIGINT) AS triangles
FROM ({CHARACTER_VERTICES_SQL}) v LEFT JOIN c ON c.v = v.id
"""
