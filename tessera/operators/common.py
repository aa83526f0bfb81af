"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, key: str, position: str, cols: list[str]) -> DataFrame:
    """One row per ``key``: the values of ``cols`` from its row with the greatest ``position``.

    A partial (map-side) aggregate, so a key spread over many rows never meets in one place
    before it is reduced.
    """
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(position)).alias("_latest")
    return df.groupBy(key).agg(picked).select(key, *[F.col(f"_latest.{c}").alias(c) for c in cols])


def earliest_by(df: DataFrame, key: str, position: str, cols: list[str]) -> DataFrame:
    """One row per ``key``: the values of ``cols`` from its row with the least ``position``."""
    picked = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(position)).alias("_first")
    return df.groupBy(key).agg(picked).select(key, *[F.col(f"_first.{c}").alias(c) for c in cols])


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, which cuts its lineage.

    Unlike a local checkpoint, the files survive the loss of the executors that wrote them.
    A join on the result shuffles it anew, so Spark can split a key that holds many of the rows.
    The files go when the session's JVM ends.
    """
    from tessera.session import job_folder
    spark = df.sparkSession
    folder = job_folder(spark, "steps")
    df.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)
