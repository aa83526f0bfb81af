"""Streaming ingest of access-log lines into a typed log table and a quarantine table.

Each micro-batch parses its lines once and writes parsed rows to
``<out>/log/batch=<id>`` and unparsed lines (line_id, arrived_at, value) to
``<out>/quarantine/batch=<id>``. The checkpoint records which input ranges each batch id
covered, and a replayed batch overwrites its own folders, so every line lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import logs as L
from tessera.plans.access_logs import LOG_COLUMNS
from tessera.streaming.runner import start, write_batch


def run_log_ingest_stream(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Start the ingest over a stream of (line_id, arrived_at, value) lines."""

    def emit(batch: DataFrame, batch_id: int) -> None:
        typed = L.select_parsed_log(batch, ["line_id", "arrived_at", "value"]).persist()
        try:
            write_batch(typed.where("parsed").select("line_id", "arrived_at", *LOG_COLUMNS),
                        f"{out_dir}/log", batch_id)
            write_batch(typed.where(~F.col("parsed")).select("line_id", "arrived_at", "value"),
                        f"{out_dir}/quarantine", batch_id)
        finally:
            typed.unpersist()

    return start(lines.writeStream.foreachBatch(emit), checkpoint, trigger)


def read_log_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested log table (all batches)."""
    return spark.read.parquet(f"{out_dir}/log").drop("batch")
