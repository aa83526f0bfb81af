"""Running length statistics of a message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import utf16_length
from tessera.streaming.runner import start


def running_length_stats(texts: DataFrame) -> DataFrame:
    """Count, truncated mean, longest and shortest UTF-16 length of non-null texts so far."""
    lengths = texts.where(F.col("text").isNotNull()).select(utf16_length(F.col("text")).alias("len"))
    agg = lengths.agg(F.count(F.lit(1)).alias("n_posts"), F.sum("len").alias("total"),
                      F.max("len").alias("max_len"), F.min("len").alias("min_len"))
    return agg.select("n_posts", F.expr("total div n_posts").cast("bigint").alias("mean_len"),
                      F.col("max_len").cast("bigint").alias("max_len"),
                      F.col("min_len").cast("bigint").alias("min_len"))


def run_running_length_stats(messages: DataFrame, out_dir: str, checkpoint: str,
                             trigger: dict | None = None):
    """Report the running statistics after every non-empty batch of messages.

    Only the ``text`` field is read. The global aggregate lives in the state store (complete
    mode, one row), and each non-empty batch writes the current row to
    ``<out>/stats/batch=<id>``.
    """
    stats = running_length_stats(messages.select("text"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/stats/batch={batch_id}")

    return start(stats.writeStream.outputMode("complete").foreachBatch(emit), checkpoint, trigger)


def read_latest_stats(spark, out_dir: str) -> DataFrame:
    rows = spark.read.parquet(f"{out_dir}/stats")
    last = rows.agg(F.max("batch").alias("batch"))
    return rows.join(last, "batch").select("n_posts", "mean_len", "max_len", "min_len")
