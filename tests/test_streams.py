"""Streaming jobs on small made-up line files: stream equals batch, across restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from tessera.operators import logs as ops
from tessera.plans.access_logs import outcome_window_counts
from tessera.sources.streams import folder_stream, replay_table
from tessera.streaming import alarm, ingest, posts
from tessera.streaming.jobs import alarm_by_source
from tessera.streaming.runner import DRAIN, ONE_SECOND, take_all
from tests.conftest import as_multiset

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "line_id bigint, arrived_at timestamp, source string, value string"


def made_up_lines(n: int, offset: int = 0):
    # Made-up access-log lines for the test: one failure in three, one junk line in seven.
    rows = []
    for i in range(offset, offset + n):
        status = 500 if i % 3 == 0 else 200
        value = "junk" if i % 7 == 0 else (
            f'10.0.0.{i % 5} - u{i} [01/Jan/2024:00:00:00 +0000] "GET /p{i % 4} HTTP/1.1" {status} 10 "-" "t"')
        rows.append((i, BASE + dt.timedelta(seconds=37 * i), "edge-a", value))
    return rows


def write_part(spark, folder, rows, name):
    """Drop one parquet file of ``rows`` into the watched folder."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows))
    table = pa.table({"line_id": pa.array(cols[0], pa.int64()),
                      "arrived_at": pa.array(cols[1], pa.timestamp("us", tz="UTC")),
                      "source": pa.array(cols[2]), "value": pa.array(cols[3])})
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_alarm_stream_survives_restart_and_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="run-")
    inbox, out = os.path.join(root, "inbox"), os.path.join(root, "out")
    first, second = made_up_lines(300), made_up_lines(200, offset=300)
    write_part(spark, inbox, first, "part1")
    stream = lambda: folder_stream(spark, inbox, SCHEMA, glob="*.parquet").select("arrived_at", "value")
    alarm.run_alarm_stream(stream(), out, os.path.join(root, "ckpt"), DRAIN)
    write_part(spark, inbox, second, "part2")
    alarm.run_alarm_stream(stream(), out, os.path.join(root, "ckpt"), DRAIN)
    got = alarm.read_alarms(spark, out)
    lines = spark.createDataFrame(first + second, SCHEMA)
    want = ops.error_alarm(ops.running_outcome_totals(outcome_window_counts(lines)))
    assert as_multiset(got.collect()) == as_multiset(want.collect())


def test_alarm_stream_repeats_a_batch_that_was_broken_off(spark):
    root = tempfile.mkdtemp(prefix="run-")
    inbox, out, ckpt = (os.path.join(root, name) for name in ("inbox", "out", "ckpt"))
    first, second = made_up_lines(300), made_up_lines(200, offset=300)
    stream = lambda: folder_stream(spark, inbox, SCHEMA, glob="*.parquet").select("arrived_at", "value")

    def break_off(batch_id):
        raise InterruptedError("broken off")

    write_part(spark, inbox, first, "part1")
    with pytest.raises(StreamingQueryException, match="broken off"):
        alarm.run_alarm_stream(stream(), out, ckpt, DRAIN, after_batch=break_off)
    write_part(spark, inbox, second, "part2")
    take_all(alarm.run_alarm_stream(stream(), out, ckpt, ONE_SECOND))
    want = ops.error_alarm(ops.running_outcome_totals(outcome_window_counts(spark.createDataFrame(first + second, SCHEMA))))
    assert as_multiset(alarm.read_alarms(spark, out).collect()) == as_multiset(want.collect())
    # Each window is reported once it has closed; the newest one is still open.
    told = {r.window_start for r in spark.read.parquet(f"{out}/alarms").collect()}
    assert told == set(sorted(r.window_start for r in want.collect())[:-1])


def test_one_failing_server_raises_its_own_alarm(spark, tmp_path):
    # Made-up lines: one server fails throughout and falls silent, the other answers ten times as often.
    def line(i, source, status, seconds):
        text = f'10.0.0.1 - - [01/Jan/2024:00:00:00 +0000] "GET / HTTP/1.1" {status} 10 "-" "t"'
        return i, BASE + dt.timedelta(seconds=seconds), source, text
    rows = [line(i, "edge-a", 500, i) for i in range(150)] + [line(1000 + i, "edge-b", 200, i % 900) for i in range(1500)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/edge_lines.parquet")
    found = {(r.source, r.window_start.minute): (r.successes, r.failures, r.alarm) for r in alarm_by_source(spark, str(tmp_path)).collect()}
    assert {found["edge-a", minute] for minute in (0, 5, 10)} == {(0, 150, True)}
    assert found["edge-b", 10] == (1500, 0, False)


def test_replay_source_resumes_exactly(spark):
    root = tempfile.mkdtemp(prefix="run-")
    rows = made_up_lines(400)
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(os.path.join(root, "access_lines.parquet"))
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    middle = int((BASE + dt.timedelta(seconds=37 * 150)).timestamp() * 1_000_000)
    for end in (middle, None):
        lines = replay_table(spark, root, "access_lines", columns=["line_id", "arrived_at", "value"],
                             end_time_micros=end)
        ingest.run_log_ingest_stream(lines, out, ckpt, DRAIN)
    logged = ingest.read_log_table(spark, out)
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    assert logged.count() + quarantined.count() == len(rows)
    assert sorted(r.line_id for r in logged.select("line_id").collect()) == \
        [i for i in range(400) if i % 7 != 0]


def test_running_post_stats(spark):
    root = tempfile.mkdtemp(prefix="run-")
    # Made-up posts for the test.
    texts = [("a\U0001F600",), ("hello",), (None,), ("",)]
    spark.createDataFrame(texts, "text string").write.parquet(os.path.join(root, "inbox"))
    messages = folder_stream(spark, os.path.join(root, "inbox"), "text string")
    posts.run_running_length_stats(messages, os.path.join(root, "out"), os.path.join(root, "ckpt"), DRAIN)
    row = posts.read_latest_stats(spark, os.path.join(root, "out")).first()
    assert (row.n_posts, row.mean_len, row.max_len, row.min_len) == (3, 2, 5, 0)


def test_trending_stream_over_several_batches_equals_batch(spark):
    from tessera.plans.access_logs import trending_urls
    from tessera.streaming import windows
    from tessera.streaming.jobs import chunk_ends, replay_span
    from tests.conftest import data_root
    folder = os.path.join(data_root(), "sf0.001")
    root = tempfile.mkdtemp(prefix="run-")
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    for end in chunk_ends(replay_span(spark, folder, "access_lines"), 3):
        lines = replay_table(spark, folder, "access_lines", columns=["arrived_at", "value"], end_time_micros=end)
        windows.run_trending_urls(lines, out, ckpt, DRAIN)
    got = windows.read_trending(spark, out)
    want = trending_urls(spark, folder)
    assert as_multiset(got.collect()) == as_multiset(want.collect())


def test_backlog_arrives_in_bounded_batches_and_alarms_come_as_windows_close(spark):
    """A stop in between changes nothing: the restarted stream goes on where it was, in batches of the same size."""
    root = tempfile.mkdtemp(prefix="run-")
    lines = made_up_lines(900)
    for i in range(3):
        write_part(spark, os.path.join(root, "access_lines.parquet"), lines[300 * i:300 * (i + 1)], f"part{i}")
    out, written = os.path.join(root, "out"), []

    def stop_after_the_third(batch_id):
        written.append(batch_id)
        if batch_id == 2:
            raise InterruptedError("stopped")

    def run(after_batch):
        stream = replay_table(spark, root, "access_lines", columns=["arrived_at", "value"], rows_per_batch=120)
        query = alarm.run_alarm_stream(stream, out, os.path.join(root, "ckpt"), ONE_SECOND, after_batch=after_batch)
        try:
            take_all(query)
        finally:
            sizes.extend(p["numInputRows"] for p in query.recentProgress if p["numInputRows"])

    sizes = []
    with pytest.raises(StreamingQueryException):
        run(stop_after_the_third)
    run(written.append)
    assert written == [0, 1, 2, 2, 3, 4, 5, 6, 7] and max(sizes) <= 125
    closed = spark.read.parquet(f"{out}/alarms")
    assert closed.select("batch").distinct().count() == 8
    want = ops.error_alarm(ops.running_outcome_totals(outcome_window_counts(spark.createDataFrame(lines, SCHEMA))))
    assert as_multiset(alarm.read_alarms(spark, out).collect()) == as_multiset(want.collect())


def test_replay_reads_each_footer_once_and_plans_by_rows(spark, monkeypatch):
    import pyarrow.parquet as pq

    from tessera.sources import replay

    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "lines")
    write_part(spark, folder, made_up_lines(100), "part0")
    write_part(spark, folder, made_up_lines(100, offset=100), "part1")
    opened, parquet_file = [], pq.ParquetFile
    monkeypatch.setattr(pq, "ParquetFile", lambda f: opened.append(f) or parquet_file(f))
    schema = spark.createDataFrame([], SCHEMA).schema
    reader = replay._ArrivalReplayReader({"path": folder, "rowsPerBatch": "50"}, schema)
    at, batches = reader.initialOffset(), []
    while at != (end := reader.latestOffset()):
        assert end == reader.latestOffset()
        batches.append(len(reader.partitions(at, end)))
        at = end
    assert len(batches) in (4, 5) and len(opened) == 2
    write_part(spark, folder, made_up_lines(50, offset=200), "part2")
    assert reader.latestOffset() != at and len(opened) == 3
    # A new reader learns from the first call after a restart how far the stream has come.
    again = replay._ArrivalReplayReader({"path": folder, "rowsPerBatch": "50"}, schema)
    assert again.partitions(at, at) == [] and again.latestOffset() == reader.latestOffset()
    assert replay.batch_end([(0, 99, 100), (50, 149, 300)], 0, 100) == 62


class RecordedReader:
    """Stands in for a session and its stream reader: it notes format and options, and opens no connection."""

    def __init__(self, rows):
        self.rows, self.options = rows, {}
        self.readStream = self

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self.rows


def test_socket_and_topic_readers_set_their_options(spark):
    from tessera.sources.streams import kafka_lines, socket_lines

    at = dt.datetime(2024, 1, 1)
    reader = RecordedReader(spark.createDataFrame([("a line", at)], "value string, timestamp timestamp"))
    assert socket_lines(reader, "logs.example", 9999).columns == ["value", "arrived_at"]
    assert reader.options == {"format": "socket", "host": "logs.example", "port": "9999", "includeTimestamp": "true"}

    reader = RecordedReader(spark.createDataFrame([(b"k", "gr\u00fc\u00df".encode(), at)], "key binary, value binary, timestamp timestamp"))
    assert kafka_lines(reader, "broker:9092", "access-log").collect() == [("gr\u00fc\u00df", at)]
    assert reader.options == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "access-log", "startingOffsets": "earliest"}


def test_a_long_backlog_takes_few_steps(spark, tmp_path, monkeypatch):
    """Steps follow the cluster's cores and the number of files, so that a long backlog does not pay for many small batches."""
    from tessera.streaming import jobs

    lines = made_up_lines(400)
    for i in range(10):
        write_part(spark, f"{tmp_path}/access_lines.parquet", lines[40 * i:40 * (i + 1)], f"part{i}")
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(jobs, "BACKLOG_ROWS", max(1, 200 // cores))
    started, run = [], alarm.run_alarm_stream
    monkeypatch.setattr(alarm, "run_alarm_stream", lambda *args, **options: started.append(run(*args, **options)) or started[-1])
    want = ops.error_alarm(ops.running_outcome_totals(outcome_window_counts(spark.createDataFrame(lines, SCHEMA))))
    assert as_multiset(jobs.access_alarm_stream(spark, str(tmp_path)).collect()) == as_multiset(want.collect())
    assert 2 <= sum(p["numInputRows"] > 0 for p in started[0].recentProgress) <= 4

    # Made-up prose in nine files.
    words = [(i, "a.txt", i, BASE + dt.timedelta(minutes=7 * i), f"word w{i % 3}") for i in range(90)]
    (spark.createDataFrame(words, "line_id long, file_name string, line_no int, arrived_at timestamp, value string")
     .repartition(9).write.parquet(f"{tmp_path}/prose_lines.parquet"))
    taken, count = [], jobs.windows.run_file_word_counts
    monkeypatch.setattr(jobs.windows, "run_file_word_counts", lambda *args: taken.append(count(*args)) or taken[-1])
    assert jobs.windowed_file_word_counts(spark, str(tmp_path)).groupBy().sum("n").first()[0] == 2 * 2 * 90
    assert 2 <= sum(p["numInputRows"] > 0 for p in taken[0].recentProgress) <= 4


def test_alarms_of_a_batch_do_not_list_the_whole_past(spark):
    # Made-up counts: one failure in each window of a day, for two servers.
    rows = [(BASE + dt.timedelta(minutes=5 * i), source, "Failure", 1) for i in range(288) for source in ("a", "b")]
    counts = spark.createDataFrame(rows, "window_start timestamp, source string, outcome string, n long")
    first = (BASE + dt.timedelta(minutes=5 * 280)).astimezone().replace(tzinfo=None)
    recent = ops.running_outcome_totals(alarm._summed_before(counts, first), by=("source",))
    assert recent.count() == 2 * (8 + 1)
    whole = ops.running_outcome_totals(counts, by=("source",))
    since = lambda totals: as_multiset(totals.where(totals.window_start >= first).collect())
    assert since(recent) == since(whole) and len(since(whole)) == 16
