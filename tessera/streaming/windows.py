"""Windowed streaming counts: event-time status windows, file word windows, trending URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import logs as L
from tessera.functions.text import whitespace_tokens
from tessera.operators import logs as ops
from tessera.streaming.outputs import BatchRows, Snapshots
from tessera.streaming.runner import start

# ---------------------------------------------------------------------------------------------
# Event-time status counts
# ---------------------------------------------------------------------------------------------


def event_time_outcomes(lines: DataFrame, use_offset: bool = False) -> DataFrame:
    """Parsed lines with a valid event time, as (event_time, outcome 'success'/'failure').

    The event time is the bracketed wall-clock time read as UTC, or with ``use_offset`` the
    true instant after applying the line's zone offset.
    """
    typed = L.select_parsed_log(lines, [])
    if use_offset:
        typed = typed.withColumn("event_time", L.log_event_instant(F.col("time_text")))
    return (typed.where(F.col("parsed") & F.col("event_time").isNotNull())
            .select("event_time", L.parsed_status_outcome(F.col("status")).alias("outcome")))


def sliding_outcome_counts(rows: DataFrame, length: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    w = F.window("event_time", length, slide)
    return (rows.groupBy(w.alias("w"), "outcome").agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "outcome", "n"))


def run_sliding_status_counts(lines: DataFrame, out_dir: str, checkpoint: str,
                              trigger: dict | None = None):
    """Event-time success/failure counts over 5-minute windows sliding every minute.

    Complete mode: every trigger rewrites the whole result table, ordered by window, to
    ``<out>/result``. Late rows always count, so state keeps every window.
    """
    counts = sliding_outcome_counts(event_time_outcomes(lines)).orderBy("window_start", "outcome")

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/result")

    return start(counts.writeStream.outputMode("complete").foreachBatch(emit), checkpoint, trigger)


def run_watermarked_status_counts(lines: DataFrame, out_dir: str, checkpoint: str,
                                  trigger: dict | None = None, delay: str = "10 minutes"):
    """Sliding event-time counts that drop rows later than ``delay`` and emit each window once.

    Append mode: a window is written, final, once the event-time watermark passes its end;
    its state is then dropped, so state stays bounded by the delay. Event times are true
    instants (zone offsets applied), so servers in different zones share one clock; windows
    still open when the input ends are not written.
    """
    rows = event_time_outcomes(lines, use_offset=True).withWatermark("event_time", delay)
    counts = sliding_outcome_counts(rows)
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/result")
    return start(writer, checkpoint, trigger)


# ---------------------------------------------------------------------------------------------
# Words of new files in a folder
# ---------------------------------------------------------------------------------------------


def run_file_word_counts(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                         length: str = "10 minutes", slide: str = "5 minutes"):
    """Counts of white-space separated words (case and punctuation kept) per sliding window.

    ``lines`` holds (arrived_at, value); each word carries its line's arrival time. Complete
    mode rewrites ``<out>/result`` every trigger.
    """
    words = lines.select("arrived_at", F.explode(whitespace_tokens(F.col("value"))).alias("word"))
    w = F.window("arrived_at", length, slide)
    counts = (words.groupBy(w.alias("w"), "word").agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/result")

    return start(counts.writeStream.outputMode("complete").foreachBatch(emit), checkpoint, trigger)


# ---------------------------------------------------------------------------------------------
# Trending URLs over 300 s windows sliding by one second
# ---------------------------------------------------------------------------------------------

SECOND_SCHEMA = "second timestamp, url string, c bigint"
RANKING_SCHEMA = "window_start timestamp, rank int, url string, hits bigint"


def _url_seconds(lines: DataFrame) -> DataFrame:
    parsed = L.log_parsed(F.col("value"))
    request = F.when(parsed, F.regexp_extract("value", L.LOG_PATTERN, 5))
    rows = lines.select("arrived_at", L.request_url(parsed, request).alias("url"))
    w = F.window("arrived_at", "1 second")
    return rows.groupBy(w.alias("w"), "url").agg(F.count(F.lit(1)).alias("c")).select(
        F.col("w.start").alias("second"), "url", "c")


def top_urls_from_seconds(seconds: DataFrame, k: int = 10, length: int = 300) -> DataFrame:
    """Top ``k`` URLs of every ``length``-second window, from per-second URL counts."""
    return ops.top_sliding_keys(seconds, "second", "url", k, length, count_col="c")


def run_trending_urls(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                      k: int = 10, length: int = 300, delay: int = 600):
    """The ``k`` busiest URLs of every ``length``-second arrival window sliding by a second.

    The stream keeps one count per (second, url) in its state store until ``delay`` seconds after
    it, when lines of that second no longer count. Each batch puts the counts it changed into the
    snapshot of the last seconds (``<out>/seconds``), which holds no more than later batches can
    need, and adds the rankings of the windows with a changed second to ``<out>/top``. The latest
    ranking of a window is current. State and files read per batch thus follow the traffic of the
    last ``delay + length`` seconds, however long the stream has run.
    """
    spark = lines.sparkSession
    recent = Snapshots(spark, f"{out_dir}/seconds", SECOND_SCHEMA)
    rankings = BatchRows(spark, f"{out_dir}/top", RANKING_SCHEMA)
    second = F.col("second")

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            span = batch.agg(F.min("second").alias("lo"), F.max("second").alias("hi")).first()
            if span["lo"] is None:
                return
            before = recent.latest(before=batch_id)
            counts = before.join(batch, ["second", "url"], "left_anti").unionByName(batch)
            lo = F.lit(span["lo"]) - F.make_dt_interval(secs=F.lit(length - 1))
            top = top_urls_from_seconds(counts.where(second >= lo), k, length)
            rankings.add(top.where(F.col("window_start").between(lo, F.lit(span["hi"]))), batch_id)
            newest = max(filter(None, [span["hi"], before.agg(F.max("second")).first()[0]]))
            # The oldest second that can still change, and the windows before it that it belongs to.
            needed = F.lit(newest) - F.make_dt_interval(secs=F.lit(delay + length + 1))
            recent.write(counts.where(second >= needed), batch_id)
        finally:
            batch.unpersist()

    changes = _url_seconds(lines.withWatermark("arrived_at", f"{delay} seconds"))
    return start(changes.writeStream.outputMode("update").foreachBatch(emit), checkpoint, trigger)


def read_trending(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest ranking of every window over all written batches."""
    return BatchRows(spark, f"{out_dir}/top", RANKING_SCHEMA).latest("window_start")
