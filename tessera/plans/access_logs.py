"""Batch jobs over the raw access-log lines.

Every job parses the delivered lines with the same anchored pattern
(``tessera.functions.logs``) and counts redelivered copies as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import logs as L
from tessera.operators import logs as ops
from tessera.operators.common import reliable_checkpoint
from tessera.session import job_folder, prepare
from tessera.sources.tables import read_table

LOG_COLUMNS = ["host", "client", "user", "time_text", "request", "status", "bytes",
               "referer", "agent", "event_time"]


def read_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered lines."""
    prepare(spark)
    return read_table(spark, data_dir, "access_lines")


def typed_access_log(lines: DataFrame) -> DataFrame:
    """Every delivered line with ``parsed`` and the typed fields (null when unparsed)."""
    return L.select_parsed_log(lines, ["line_id", "arrived_at"])


def write_access_log(lines: DataFrame, log_path: str, quarantine_path: str) -> None:
    """Write parsed lines to the log table and unparsed ones to the quarantine table.

    Two passes over the raw lines instead of one cached parse: the log pass parses, and the
    quarantine pass needs only the whole-line match, so nothing the size of the input is held
    in memory or spilled.
    """
    typed = L.select_parsed_log(lines, ["line_id", "arrived_at"])
    typed.where("parsed").select("line_id", "arrived_at", *LOG_COLUMNS).write.mode("overwrite").parquet(log_path)
    (lines.where(~L.log_parsed(F.col("value"))).select("line_id", "arrived_at", "value")
     .write.mode("overwrite").parquet(quarantine_path))


def access_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest access lines into a typed log table and a quarantine of unparsed lines.

    Writes ``<out_dir>/log`` and ``<out_dir>/quarantine`` (a fresh folder under the
    checkpoint root when not given) and returns the two read back as one table: one row per
    delivered line with ``parsed`` and the typed fields, null for quarantined lines.
    """
    out_dir = out_dir or job_folder(spark, "access_log_ingest")
    write_access_log(read_access_lines(spark, data_dir), f"{out_dir}/log", f"{out_dir}/quarantine")
    log = spark.read.parquet(f"{out_dir}/log").select(
        "line_id", "arrived_at", F.lit(True).alias("parsed"), *LOG_COLUMNS)
    quarantine = spark.read.parquet(f"{out_dir}/quarantine").select(
        "line_id", "arrived_at", F.lit(False).alias("parsed"),
        *[F.lit(None).cast(log.schema[c].dataType).alias(c) for c in LOG_COLUMNS])
    return log.unionByName(quarantine)


def outcomes(lines: DataFrame) -> DataFrame:
    """line_id, arrived_at and the Success/Failure outcome of every delivered line."""
    parsed = L.log_parsed(F.col("value"))
    status = F.when(parsed, F.regexp_extract("value", L.LOG_PATTERN, 6).cast("int"))
    return lines.select("line_id", "arrived_at", L.status_outcome(parsed, status).alias("outcome"))


def access_status_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success or Failure per delivered line; unparsed lines and status 300 are failures."""
    return outcomes(read_access_lines(spark, data_dir))


def parsed_status_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines only, with event time and outcome; 200-300 inclusive is success."""
    typed = typed_access_log(read_access_lines(spark, data_dir)).where("parsed")
    return typed.select("line_id", "status", "event_time",
                        L.parsed_status_outcome(F.col("status")).alias("outcome"))


def url_rows(lines: DataFrame) -> DataFrame:
    """arrived_at and requested url of every delivered line ('[error]' when unusable)."""
    parsed = L.log_parsed(F.col("value"))
    request = F.when(parsed, F.regexp_extract("value", L.LOG_PATTERN, 5))
    return lines.select("arrived_at", L.request_url(parsed, request).alias("url"))


def request_url_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per URL over the whole log; unusable lines count under '[error]'."""
    rows = url_rows(read_access_lines(spark, data_dir))
    return rows.groupBy("url").agg(F.count(F.lit(1)).alias("hits"))


def outcome_window_counts(lines: DataFrame) -> DataFrame:
    """Lines per five-minute arrival window and outcome."""
    return ops.tumbling_counts(outcomes(lines), "arrived_at", "outcome")


def tumbling_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successes and failures per epoch-aligned five-minute arrival window."""
    return outcome_window_counts(read_access_lines(spark, data_dir))


def running_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals since the start after every five-minute window, idle windows included."""
    # Used twice below; written once, so the log is parsed once.
    counts = reliable_checkpoint(outcome_window_counts(read_access_lines(spark, data_dir)))
    return ops.running_outcome_totals(counts)


def error_alarm_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative totals per window and the alarm: failures > 100 and > half the successes."""
    return ops.error_alarm(running_status_totals(spark, data_dir))


def window_error_alarm(spark: SparkSession, data_dir: str, min_failures: int = 10) -> DataFrame:
    """The alarm on each five-minute window alone: failures > ``min_failures`` and > half the successes.

    Unlike the cumulative alarm, a burst of failures fires in the windows it occupies and
    clears once they pass, whatever the traffic before.
    """
    # Used twice below; written once, so the log is parsed once.
    counts = reliable_checkpoint(outcome_window_counts(read_access_lines(spark, data_dir)))
    return ops.error_alarm(ops.window_outcome_counts(counts), min_failures=min_failures)


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per client host, split where a host is idle for over 30 minutes; redelivered lines count once."""
    typed = typed_access_log(read_access_lines(spark, data_dir)).where(
        "parsed AND host <> '' AND event_time IS NOT NULL")
    requests = typed.select("line_id", "host", "event_time", L.request_url(F.col("parsed"), F.col("request")).alias("url"))
    return ops.visits(requests.dropDuplicates(["line_id"]))


def failure_rate_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, failures and failure share per client host over parsed lines."""
    lines = read_access_lines(spark, data_dir)
    parsed = lines.where(L.log_parsed(F.col("value"))).select(
        F.regexp_extract("value", L.LOG_PATTERN, 1).alias("host"),
        F.regexp_extract("value", L.LOG_PATTERN, 6).cast("int").alias("status"))
    return ops.failure_rate_by(parsed, "host")


def parsed_urls(lines: DataFrame) -> DataFrame:
    """Parsed lines whose request has a URL: url, host, status, bytes, event_time."""
    typed = typed_access_log(lines).where("parsed")
    return (typed.select("host", "status", "bytes", "event_time",
                         L.request_url_or_null(F.col("request")).alias("url"))
            .where(F.col("url").isNotNull()))


def hourly_top_urls(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most requested URLs per event-time hour (hits desc, url asc)."""
    rows = parsed_urls(read_access_lines(spark, data_dir)).where(F.col("event_time").isNotNull())
    hits = rows.groupBy(F.date_trunc("hour", "event_time").alias("hour_start"), "url").agg(
        F.count(F.lit(1)).alias("hits"))
    ranked = ops.top_per_group(hits, "hour_start", [F.desc("hits"), F.asc("url")], k, salt_by=["url"])
    return ranked.select("hour_start", "rank", "url", "hits")


def approx_distinct_hosts_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct client hosts per URL (the empty host counts)."""
    rows = parsed_urls(read_access_lines(spark, data_dir))
    return ops.approx_distinct_by(rows, "url", "host", "approx_hosts")


def approx_bytes_quantiles_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and approximate median and 95th percentile of numeric bytes per status."""
    typed = typed_access_log(read_access_lines(spark, data_dir))
    rows = typed.where(F.col("parsed") & F.col("bytes").isNotNull())
    return ops.approx_quantiles_by(rows, "status", "bytes", {"p50": 0.5, "p95": 0.95},
                                   count_name="n")


def sliding_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per URL in every 300 s arrival window starting at each whole second."""
    rows = url_rows(read_access_lines(spark, data_dir))
    return ops.sliding_key_counts(rows, "arrived_at", "url").select("window_start", "url", "hits")


def trending_urls(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest URLs of every 300 s arrival window sliding by one second."""
    rows = url_rows(read_access_lines(spark, data_dir))
    return ops.top_sliding_keys(rows, "arrived_at", "url", k)


# DuckDB statement of the parsed log: one row per delivered line with the typed fields.
PARSED_ACCESS_LINES_SQL = f"""
SELECT line_id, timezone('UTC', arrived_at) AS arrived_at, ok AS parsed,
  CASE WHEN ok THEN regexp_extract(value, '{L.LOG_PATTERN}', 1, 's') END AS host,
  CASE WHEN ok THEN regexp_extract(value, '{L.LOG_PATTERN}', 2, 's') END AS client,
  CASE WHEN ok THEN regexp_extract(value, '{L.LOG_PATTERN}', 3, 's') END AS "user",
  CASE WHEN ok THEN regexp_extract(value, '{L.LOG_PATTERN}', 4, 's') END AS time_text,
  CASE WHEN ok THEN regexp_extract(value, '{L.LOG_PATTERN}', 5, 's') END AS request,
  CASE WHEN ok THEN CAST(regexp_extract(value, '{L.LOG_PATTERN}', 6, 's') AS INTEGER) END AS status,
  CASE WHEN ok AND regexp_full_match(regexp_extract(value, '{L.LOG_PATTERN}', 7, 's'), '[0-9]+')
       THEN TRY_CAST(regexp_extract(value, '{L.LOG_PATTERN}', 7, 's') AS BIGINT) END AS bytes,
  CASE WHEN ok THEN regexp_extract(value, '{L.LOG_PATTERN}', 8, 's') END AS referer,
  CASE WHEN ok THEN regexp_extract(value, '{L.LOG_PATTERN}', 9, 's') END AS agent,
  CASE WHEN ok THEN try_strptime(split_part(regexp_extract(value, '{L.LOG_PATTERN}', 4, 's'), ' ', 1),
                                 '%d/%b/%Y:%H:%M:%S') END AS event_time
FROM (SELECT *, coalesce(regexp_matches(value, '{L.LOG_PATTERN}', 's'), false) AS ok FROM access_lines)
"""

ACCESS_LOG_INGEST_SQL = f"""
SELECT line_id, arrived_at, parsed, host, client, "user", time_text, request, status, bytes,
       referer, agent, event_time
FROM ({PARSED_ACCESS_LINES_SQL})
"""

ACCESS_STATUS_OUTCOMES_SQL = f"""
SELECT line_id, arrived_at,
       CASE WHEN parsed AND status BETWEEN 200 AND 299 THEN 'Success' ELSE 'Failure' END AS outcome
FROM ({PARSED_ACCESS_LINES_SQL})
"""

PARSED_STATUS_OUTCOMES_SQL = f"""
SELECT line_id, status, event_time,
       CASE WHEN status BETWEEN 200 AND 300 THEN 'success' ELSE 'failure' END AS outcome
FROM ({PARSED_ACCESS_LINES_SQL}) WHERE parsed
"""

# url of every delivered line, '[error]' when unparsed or without a second request piece.
URL_ROWS_SQL = f"""
SELECT arrived_at,
       CASE WHEN parsed AND len(string_split(request, ' ')) >= 2
            THEN string_split(request, ' ')[2] ELSE '[error]' END AS url
FROM ({PARSED_ACCESS_LINES_SQL})
"""

REQUEST_URL_HITS_SQL = f"""
SELECT url, CAST(count(*) AS BIGINT) AS hits FROM ({URL_ROWS_SQL}) GROUP BY url
"""

TUMBLING_STATUS_COUNTS_SQL = f"""
SELECT make_timestamp(CAST(floor(epoch_us(arrived_at) / 300000000) AS BIGINT) * 300000000) AS window_start,
       make_timestamp(CAST(floor(epoch_us(arrived_at) / 300000000) AS BIGINT) * 300000000 + 300000000) AS window_end,
       outcome, CAST(count(*) AS BIGINT) AS n
FROM ({ACCESS_STATUS_OUTCOMES_SQL})
GROUP BY ALL
"""

RUNNING_STATUS_TOTALS_SQL = f"""
WITH c AS ({TUMBLING_STATUS_COUNTS_SQL}),
w AS (SELECT window_start,
             sum(CASE WHEN outcome = 'Success' THEN n ELSE 0 END) AS s,
             sum(CASE WHEN outcome = 'Failure' THEN n ELSE 0 END) AS f
      FROM c GROUP BY window_start),
g AS (SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 300 SECOND)) AS window_start FROM w)
SELECT g.window_start,
       CAST(sum(coalesce(s, 0)) OVER (ORDER BY g.window_start) AS BIGINT) AS successes,
       CAST(sum(coalesce(f, 0)) OVER (ORDER BY g.window_start) AS BIGINT) AS failures
FROM g LEFT JOIN w USING (window_start)
"""

ERROR_ALARM_WINDOWS_SQL = f"""
SELECT window_start, successes, failures, failures > 100 AND failures > 0.5 * successes AS alarm
FROM ({RUNNING_STATUS_TOTALS_SQL})
"""

FAILURE_RATE_BY_HOST_SQL = f"""
SELECT host, CAST(count(*) AS BIGINT) AS requests,
       CAST(sum(CASE WHEN status BETWEEN 200 AND 299 THEN 0 ELSE 1 END) AS BIGINT) AS failures,
       sum(CASE WHEN status BETWEEN 200 AND 299 THEN 0 ELSE 1 END) / count(*) AS failure_share
FROM ({PARSED_ACCESS_LINES_SQL}) WHERE parsed GROUP BY host
"""

HOURLY_TOP_URLS_SQL = f"""
WITH h AS (
  SELECT date_trunc('hour', event_time) AS hour_start, string_split(request, ' ')[2] AS url,
         CAST(count(*) AS BIGINT) AS hits
  FROM ({PARSED_ACCESS_LINES_SQL})
  WHERE parsed AND len(string_split(request, ' ')) >= 2 AND event_time IS NOT NULL
  GROUP BY ALL)
SELECT hour_start, CAST(rank AS INTEGER) AS rank, url, hits FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY hits DESC, url) AS rank FROM h)
WHERE rank <= 5
"""

SLIDING_URL_COUNTS_SQL = f"""
WITH u AS (SELECT CAST(floor(epoch_us(arrived_at) / 1000000) AS BIGINT) AS sec, url FROM ({URL_ROWS_SQL})),
s AS (SELECT sec, url, count(*) AS c FROM u GROUP BY ALL),
x AS (SELECT unnest(generate_series(sec - 299, sec)) AS start, url, c FROM s)
SELECT make_timestamp(start * 1000000) AS window_start, url, CAST(sum(c) AS BIGINT) AS hits
FROM x GROUP BY start, url
"""

WINDOW_ERROR_ALARM_SQL = f"""
WITH c AS ({TUMBLING_STATUS_COUNTS_SQL}),
w AS (SELECT window_start,
             CAST(sum(CASE WHEN outcome = 'Success' THEN n ELSE 0 END) AS BIGINT) AS successes,
             CAST(sum(CASE WHEN outcome = 'Failure' THEN n ELSE 0 END) AS BIGINT) AS failures
      FROM c GROUP BY window_start),
g AS (SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 300 SECOND)) AS window_start FROM w)
SELECT g.window_start, coalesce(successes, 0) AS successes, coalesce(failures, 0) AS failures,
       coalesce(failures, 0) > 10 AND coalesce(failures, 0) > 0.5 * coalesce(successes, 0) AS alarm
FROM g LEFT JOIN w USING (window_start)
"""

TRENDING_URLS_SQL = f"""
SELECT window_start, CAST(rank AS INTEGER) AS rank, url, hits FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY hits DESC, url) AS rank
  FROM ({SLIDING_URL_COUNTS_SQL}))
WHERE rank <= 10
"""

VISITOR_SESSIONS_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (line_id) line_id, host, event_time,
         CASE WHEN len(string_split(request, ' ')) > 1 THEN string_split(request, ' ')[2] ELSE '[error]' END AS url
  FROM ({PARSED_ACCESS_LINES_SQL}) WHERE parsed AND host <> '' AND event_time IS NOT NULL),
g AS (SELECT *, lag(event_time) OVER (PARTITION BY host ORDER BY event_time, line_id) AS before FROM r),
v AS (SELECT *, sum(CASE WHEN event_time - before <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
                OVER (PARTITION BY host ORDER BY event_time, line_id) AS visit FROM g)
SELECT host, min(event_time) AS session_start, max(event_time) AS session_end, CAST(count(*) AS BIGINT) AS requests,
       first(url ORDER BY event_time, line_id) AS entry_url, last(url ORDER BY event_time, line_id) AS exit_url
FROM v GROUP BY host, visit
"""
