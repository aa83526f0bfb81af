"""Edges laid out for algorithms that send values along them round after round.

Edges and vertex state are written in buckets, one for each shuffle partition, by the vertex that
sends and the vertex that holds the state. Joining the two then moves neither, so a round shuffles
its messages only. Hubs would fill a bucket with their edges. Theirs are dealt over all tasks
instead, and as there can be few hubs, what they send is copied to every task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.common import reliable_checkpoint
from tessera.session import job_folder

# A vertex that sends along more than one in this many edges is a hub, so there are fewer hubs than that.
HUB_SHARE = 10_000
# Fewer edges than this hold up no task.
HUB_EDGES = 10_000


def in_buckets(df: DataFrame, key: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder in buckets of ``key`` and read it back.

    There are as many buckets as shuffle partitions. Rows that already lie in partitions by ``key`` stay where
    they are. The files go when the session's JVM ends; the table's name goes at once.
    """
    spark = df.sparkSession
    name, folder = f"tessera_{uuid.uuid4().hex}", job_folder(spark, "buckets")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(n, key).option("path", folder).saveAsTable(name)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    written = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay, as their folder was given
    return written


class Links:
    """Edge rows (src, ...) that values are sent along; a source with many of them holds up no task."""

    def __init__(self, edges: DataFrame, hub_share: int = HUB_SHARE, hub_edges: int = HUB_EDGES):
        n = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = reliable_checkpoint(edges)
        sent = reliable_checkpoint(rows.groupBy("src").agg(F.count("*").alias("n")))
        total = sent.agg(F.sum("n")).first()[0] or 0
        self.hubs = reliable_checkpoint(sent.where((F.col("n") * hub_share > total) & (F.col("n") > hub_edges)).select("src"))
        self.of_hubs, others = None, rows
        if not self.hubs.isEmpty():
            of_hubs = F.broadcast(self.hubs)  # fewer than hub_share rows
            self.of_hubs = reliable_checkpoint(rows.join(of_hubs, "src", "left_semi").repartition(n, *edges.columns))
            others = rows.join(of_hubs, "src", "left_anti")
        self.of_others = in_buckets(others.repartition(n, "src"), "src")

    def send(self, values: DataFrame) -> DataFrame:
        """Every edge row with the other columns of ``values`` (id, ...) for its source.

        If ``values`` lies in buckets by id, it isn't moved.
        """
        values = values.withColumnRenamed("id", "src")
        sent = values.join(self.of_others, "src")
        if self.of_hubs is None:
            return sent
        from_hubs = values.join(F.broadcast(self.hubs), "src", "left_semi")
        return sent.unionByName(self.of_hubs.join(F.broadcast(from_hubs), "src"))
