"""Whole streaming jobs over a folder of tables, run to the end of their input.

Each job streams its table in arrival order (the replay source, or the folder's new files),
runs the streaming query under a fresh folder of the checkpoint root until it has taken all
input there is, and returns the final result assembled from what the query wrote. The alarm
and trending jobs run live, with a batch a second; the ``run_*`` functions keep such a query
running until it is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.logs import LOG_PATTERN
from tessera.plans import access_logs as _logs_sql
from tessera.plans import text as _text_sql
from tessera.session import job_folder, prepare
from tessera.sources.streams import replay_table, table_files
from tessera.streaming import alarm, ingest, posts, regression, windows
from tessera.streaming.runner import DRAIN, ONE_SECOND, finish, take_all


# Lines for each core that a live job takes at a time while it works through a backlog: what a core handles in about a second.
BACKLOG_ROWS = 50_000

# Triggers for the files that a job finds at its start, if each trigger rewrites the whole result.
BACKLOG_TRIGGERS = 4


def _backlog_step(spark: SparkSession) -> int:
    """Lines that the cluster takes at a time; a batch has costs of its own, which smaller steps would pay more often."""
    return BACKLOG_ROWS * spark.sparkContext.defaultParallelism


def _lines(spark: SparkSession, data_dir: str, columns=("arrived_at", "value"), rows_per_batch: int | None = None) -> DataFrame:
    return replay_table(spark, data_dir, "access_lines", columns=list(columns), rows_per_batch=rows_per_batch)


def access_alarm_stream(spark: SparkSession, data_dir: str, rows_per_batch: int | None = None) -> DataFrame:
    """Outcome counts per five minutes, running totals and the alarm over the line stream.

    The alarms of the windows that a batch closes are written with that batch.
    """
    prepare(spark)
    out = job_folder(spark, "access_alarm_stream")
    lines = _lines(spark, data_dir, rows_per_batch=rows_per_batch or _backlog_step(spark))
    take_all(alarm.run_alarm_stream(lines, out, f"{out}/checkpoint", ONE_SECOND))
    return alarm.read_alarms(spark, out)


def alarm_by_source(spark: SparkSession, data_dir: str, rows_per_batch: int | None = None) -> DataFrame:
    """The alarm for each edge server, so that one failing server is not hidden by the others."""
    prepare(spark)
    out = job_folder(spark, "alarm_by_source")
    lines = replay_table(spark, data_dir, "edge_lines", columns=["arrived_at", "source", "value"],
                         rows_per_batch=rows_per_batch or _backlog_step(spark))
    take_all(alarm.run_alarm_stream(lines, out, f"{out}/checkpoint", ONE_SECOND, by=("source",)))
    return alarm.read_alarms(spark, out, by=("source",))


def access_log_stream_ingest(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """The typed log table written by the exactly-once streaming ingest."""
    prepare(spark)
    out = job_folder(spark, "access_log_stream_ingest")
    lines = _lines(spark, data_dir, ("line_id", "arrived_at", "value"))
    take_all(ingest.run_log_ingest_stream(lines, out, f"{out}/checkpoint", trigger or DRAIN))
    return ingest.read_log_table(spark, out)


def sliding_status_counts_stream(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """Event-time outcome counts over five-minute windows sliding every minute."""
    prepare(spark)
    out = job_folder(spark, "sliding_status_counts_stream")
    take_all(windows.run_sliding_status_counts(_lines(spark, data_dir), out, f"{out}/checkpoint", trigger or DRAIN))
    return spark.read.parquet(f"{out}/result")


def watermarked_status_counts(spark: SparkSession, data_dir: str, delay: str = "10 minutes",
                              chunks: int = 6) -> DataFrame:
    """Sliding event-time counts emitted once per window after a ``delay`` watermark.

    The log is replayed in ``chunks`` consecutive arrival-time ranges, each run resuming from
    the checkpoint of the previous one, so the watermark advances between runs and closed
    windows are written as the replay goes.
    """
    prepare(spark)
    out = job_folder(spark, "watermarked_status_counts")
    span = replay_span(spark, data_dir, "access_lines")
    *earlier, last = chunk_ends(span, chunks)
    for end in [*earlier, last]:
        lines = replay_table(spark, data_dir, "access_lines", columns=["arrived_at", "value"],
                             end_time_micros=end)
        # A drained run stops before it writes the windows that its own rows close; a live one goes on.
        query = windows.run_watermarked_status_counts(lines, out, f"{out}/checkpoint",
                                                      ONE_SECOND if end == last else DRAIN, delay)
        if end == last:
            finish(query)
    return spark.read.schema("window_start timestamp, window_end timestamp, outcome string, n bigint") \
        .parquet(f"{out}/result")


def replay_span(spark: SparkSession, data_dir: str, name: str, time_col: str = "arrived_at"):
    """(first, last) arrival time of a table in microseconds."""
    from tessera.sources.tables import read_table
    row = read_table(spark, data_dir, name).agg(
        F.min(F.unix_micros(time_col)).alias("lo"), F.max(F.unix_micros(time_col)).alias("hi")).first()
    return row["lo"], row["hi"]


def chunk_ends(span, chunks: int) -> list[int]:
    """Exclusive end times cutting [first, last] into ``chunks`` equal arrival ranges."""
    lo, hi = span
    if lo is None:
        return [0]
    step = (hi + 1 - lo) / chunks
    return [int(lo + step * i) for i in range(1, chunks)] + [hi + 1]


def trending_urls_stream(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """The ten busiest URLs of every 300 s window sliding by one second."""
    prepare(spark)
    out = job_folder(spark, "trending_urls_stream")
    take_all(windows.run_trending_urls(_lines(spark, data_dir), out, f"{out}/checkpoint", trigger or ONE_SECOND))
    return windows.read_trending(spark, out)


def windowed_file_word_counts(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """Word counts in ten-minute windows sliding every five over the prose files of the folder."""
    prepare(spark)
    out = job_folder(spark, "windowed_file_word_counts")
    lines = table_files(spark, data_dir, "prose_lines", backlog_triggers=BACKLOG_TRIGGERS).select("arrived_at", "value")
    take_all(windows.run_file_word_counts(lines, out, f"{out}/checkpoint", trigger or DRAIN))
    return spark.read.parquet(f"{out}/result")


def running_post_length_stats(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """Running count, truncated mean, longest and shortest post length after the last batch."""
    prepare(spark)
    out = job_folder(spark, "running_post_length_stats")
    messages = table_files(spark, data_dir, "posts").select("text")
    take_all(posts.run_running_length_stats(messages, out, f"{out}/checkpoint", trigger or DRAIN))
    return posts.read_latest_stats(spark, out)


def online_regression_stream(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """Scores of the test point stream under the model trained online on the training stream."""
    prepare(spark)
    out = job_folder(spark, "online_regression_stream")
    train = replay_table(spark, data_dir, "labeled_points").where(F.col("stream") == "train")
    test = replay_table(spark, data_dir, "labeled_points").where(F.col("stream") == "test")
    take_all(regression.run_online_regression(train, test, out, f"{out}/checkpoint", trigger or DRAIN))
    return regression.read_predictions(spark, out)


# DuckDB statements of the final results of the jobs above.
ACCESS_ALARM_STREAM_SQL = _logs_sql.ERROR_ALARM_WINDOWS_SQL

ACCESS_LOG_STREAM_INGEST_SQL = f"""
SELECT line_id, arrived_at, host, client, "user", time_text, request, status, bytes,
       referer, agent, event_time
FROM ({_logs_sql.PARSED_ACCESS_LINES_SQL}) WHERE parsed
"""

ALARM_BY_SOURCE_SQL = f"""
WITH c AS (
  SELECT source, make_timestamp(CAST(floor(epoch_us(arrived_at) / 300000000) AS BIGINT) * 300000000) AS window_start,
         coalesce(regexp_matches(value, '{LOG_PATTERN}', 's')
                  AND regexp_extract(value, '{LOG_PATTERN}', 6, 's') BETWEEN '200' AND '299', false) AS ok
  FROM edge_lines),
w AS (SELECT source, window_start, count(*) FILTER (ok) AS s, count(*) FILTER (NOT ok) AS f FROM c GROUP BY ALL),
g AS (SELECT source, unnest(generate_series(min(window_start), (SELECT max(window_start) FROM w), INTERVAL 5 MINUTE)) AS window_start
      FROM w GROUP BY source),
t AS (SELECT window_start, source, CAST(sum(coalesce(s, 0)) OVER o AS BIGINT) AS successes,
             CAST(sum(coalesce(f, 0)) OVER o AS BIGINT) AS failures
      FROM g LEFT JOIN w USING (source, window_start) WINDOW o AS (PARTITION BY source ORDER BY window_start))
SELECT *, failures > 100 AND failures > 0.5 * successes AS alarm FROM t
"""

SLIDING_STATUS_COUNTS_STREAM_SQL = f"""
WITH r AS (
  SELECT event_time, CASE WHEN status BETWEEN 200 AND 300 THEN 'success' ELSE 'failure' END AS outcome
  FROM ({_logs_sql.PARSED_ACCESS_LINES_SQL}) WHERE parsed AND event_time IS NOT NULL),
w AS (SELECT unnest(generate_series(date_trunc('minute', event_time) - INTERVAL 4 MINUTE,
                                    date_trunc('minute', event_time), INTERVAL 1 MINUTE)) AS window_start,
             outcome FROM r)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, outcome, CAST(count(*) AS BIGINT) AS n
FROM w GROUP BY ALL
"""

TRENDING_URLS_STREAM_SQL = _logs_sql.TRENDING_URLS_SQL

WINDOWED_FILE_WORD_COUNTS_SQL = r"""
WITH w AS (
  SELECT make_timestamp(CAST(floor(epoch_us(arrived_at) / 300000000) AS BIGINT) * 300000000) AS slot, word
  FROM (SELECT arrived_at, unnest(regexp_split_to_array(value, '[ 	

]+')) AS word FROM prose_lines)
  WHERE word <> ''),
x AS (SELECT slot AS window_start, word FROM w
      UNION ALL SELECT slot - INTERVAL 5 MINUTE, word FROM w)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, word, CAST(count(*) AS BIGINT) AS n
FROM x GROUP BY ALL
"""

RUNNING_POST_LENGTH_STATS_SQL = f"""
SELECT n_posts, mean_len, max_len, min_len FROM ({_text_sql.POST_LENGTH_SUMMARY_SQL})
"""
