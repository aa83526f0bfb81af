"""The error alarm as a stream: five-minute outcome counts, running totals and the alarm.

Lines are classified as they arrive and counted per epoch-aligned five-minute arrival
window in the state store (update mode). Every micro-batch merges the windows it changed,
with their new absolute counts, into the previous batch's snapshot of all window counts and
writes the result to ``<out>/snapshot/batch=<id>``: one row per window and outcome, so a
batch reads one small folder however long the stream has run. It then writes the running
totals and alarm of the windows that closed, as later lines came in, to
``<out>/alarms``; late lines write a closed window anew. A replayed batch
rebuilds the same snapshot from the one before it, and totals survive restarts through the
checkpointed state.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import logs as L
from tessera.operators import logs as ops
from tessera.streaming.outputs import BatchRows, Snapshots
from tessera.streaming.runner import start


def _count_schema(by: tuple[str, ...]) -> str:
    return ", ".join(["window_start timestamp", *[f"{column} string" for column in by], "outcome string", "n bigint"])


def outcome_counts(lines: DataFrame, watermark: str | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Streaming counts per five-minute arrival window, values of ``by`` and outcome."""
    parsed = L.log_parsed(F.col("value"))
    status = F.when(parsed, F.regexp_extract("value", L.LOG_PATTERN, 6).cast("int"))
    rows = lines.select("arrived_at", *by, L.status_outcome(parsed, status).alias("outcome"))
    if watermark:
        rows = rows.withWatermark("arrived_at", watermark)
    return ops.tumbling_counts(rows, "arrived_at", *by, "outcome").drop("window_end")


def _snapshots(spark: SparkSession, out_dir: str, by: tuple[str, ...]) -> Snapshots:
    return Snapshots(spark, f"{out_dir}/snapshot", _count_schema(by))


def _summed_before(counts: DataFrame, first: datetime) -> DataFrame:
    """``counts`` with all windows before ``first`` as one, so that totals from there on don't list the whole past."""
    return counts.withColumn("window_start", F.greatest("window_start", F.lit(first - timedelta(seconds=ops.WINDOW_SECONDS))))


def read_alarms(spark: SparkSession, out_dir: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Totals since the start and the alarm for every window so far, idle ones included."""
    return ops.error_alarm(ops.running_outcome_totals(_snapshots(spark, out_dir, by).latest(), by=by))


def run_alarm_stream(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                     watermark: str | None = None, by: tuple[str, ...] = (),
                     after_batch: Callable[[int], None] | None = None):
    """Start the alarm over a stream of (arrived_at, value) lines, for each value of the columns ``by``.

    ``watermark`` (an arrival-time delay) lets the state store drop closed windows; leave it
    unset when arrivals may be replayed out of order. ``after_batch`` is called with the id of
    each batch once its output is written; if it fails, the stream stops and repeats the batch
    when it is restarted.
    """
    spark = lines.sparkSession
    snapshots = _snapshots(spark, out_dir, by)
    totals = "successes bigint, failures bigint, alarm boolean"
    closed = BatchRows(spark, f"{out_dir}/alarms", ", ".join(["window_start timestamp", *[f"{column} string" for column in by], totals]))

    newest = None  # window of the last snapshot

    def emit(batch: DataFrame, batch_id: int) -> None:
        nonlocal newest
        batch = batch.persist()
        try:
            span = batch.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi")).first()
            if span["lo"] is None:
                return
            previous = snapshots.latest(before=batch_id)
            if newest is None:
                newest = previous.agg(F.max("window_start")).first()[0]
            # Counts only grow, so the greater one is the later one.
            merged = previous.unionByName(batch.select(previous.columns)).groupBy("window_start", *by, "outcome").agg(F.max("n").alias("n"))
            counts = snapshots.write(merged, batch_id)
        finally:
            batch.unpersist()
        changed = min(span["lo"], newest or span["lo"])
        newest = max(span["hi"], newest or span["hi"])
        alarms = ops.error_alarm(ops.running_outcome_totals(_summed_before(counts, changed), by=by))
        start_of = F.col("window_start")
        closed.add(alarms.where((start_of >= F.lit(changed)) & (start_of < F.lit(newest))), batch_id)
        if after_batch:
            after_batch(batch_id)

    writer = outcome_counts(lines, watermark, by).writeStream.outputMode("update").foreachBatch(emit)
    return start(writer, checkpoint, trigger)
