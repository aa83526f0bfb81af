"""Edges and state in buckets: rounds that move messages only, and hubs that hold up no task."""

from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.operators.links import Links, in_buckets


@pytest.fixture(scope="module")
def hub_edges(spark):
    """A made-up graph in which vertex 0 has half of all edges."""
    others = spark.range(20_000).select((F.col("id") % 997 + 1).alias("src"), (F.col("id") * 7919 % 5000).alias("dst"))
    return spark.range(20_000).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst")).union(others)


def test_a_hub_is_dealt_over_all_tasks(spark, hub_edges):
    links = Links(hub_edges)
    values = in_buckets(G.vertices_from_edges(hub_edges).withColumn("value", F.lit(1)), "id")
    assert links.hubs.where("src = 0").count() == 1
    sent = links.send(values)
    assert sent.count() == hub_edges.count()
    # The plain edges and those of hubs are read by tasks of their own.
    sizes = Counter(r.part for r in sent.select(F.spark_partition_id().alias("part")).collect())
    assert max(sizes.values()) < 3 * median(sizes.values())


def test_a_pagerank_round_shuffles_messages_only(spark, hub_edges):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        links = Links(hub_edges.withColumn("share", F.lit(0.1)), hub_share=2)
        state = in_buckets(G.vertices_from_edges(hub_edges).select(
            "id", F.lit(0.15).alias("rank"), F.lit(0.15).alias("delta"), F.lit(True).alias("has_out")), "id")
        following = G.pagerank_round(state, links, 0.001, 0.85)
        plan = following._jdf.queryExecution().executedPlan().toString()
        assert [line.split("hashpartitioning(")[1].split("#")[0] for line in plan.splitlines() if "Exchange hashpartitioning" in line] == ["dst"]
        assert "Sort" not in plan
        assert following.count() == state.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize("block_links, paths_at_once", [(10**6, 10**6), (40, 30)])
def test_common_follows_are_counted_in_blocks(spark, block_links, paths_at_once):
    """Blocks and steps of any size give what counting each two-step path gives, also through a celebrity."""
    # Made-up follows: everybody follows 0, who follows every third account back; 7 follows 0 alone, and 99 has no follows.
    links = {(i, 0) for i in range(1, 60)} | {(0, i) for i in range(1, 99, 3)}
    links |= {(i, i * j % 61) for i in range(1, 60) for j in (2, 3, 5, 11) if i != 7 and i != i * j % 61} | {(3, 99)}
    follows = {}
    for src, dst in links:
        follows.setdefault(src, set()).add(dst)
    want = set()
    for person, theirs in follows.items():
        common = Counter(w for v in theirs for w in follows.get(v, ()) if w != person and w not in theirs)
        best = sorted(common.items(), key=lambda found: (-found[1], found[0]))[:4]
        want |= {(person, candidate, n, rank) for rank, (candidate, n) in enumerate(best, 1)}
    table = spark.createDataFrame(sorted(links), "src long, dst long")
    got = G.common_follows(table, 4, block_links, paths_at_once).select("person_id", "candidate_id", "common", "rank").collect()
    assert len(got) == len(want) and {tuple(row) for row in got} == want
    assert G.common_follows(table.limit(0), 4).count() == 0
    # Nobody who is followed follows anyone.
    assert G.common_follows(table.where("dst = 99"), 4).count() == 0
