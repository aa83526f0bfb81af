"""Tables of long streams: few folders, whole reads at any time, and state that does not grow."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera.plans.access_logs import trending_urls
from tessera.sources.streams import replay_table
from tessera.streaming import outputs, regression, windows
from tessera.streaming.runner import ONE_SECOND, take_all
from tests.conftest import as_multiset

BASE = dt.datetime(2024, 1, 1)


def test_rows_are_read_once_while_folders_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "MERGED", 3)
    table, path = outputs.BatchRows(spark, f"{tmp_path}/rows", "id bigint"), f"{tmp_path}/rows"
    reader = outputs.BatchRows(spark, path, "id bigint")
    assert reader.read().count() == 0
    write, seen = table.folders.write, []

    def write_and_look(rows, value):
        seen.append(as_multiset(reader.read().select("id").collect()))
        write(rows, value)
        seen.append(as_multiset(reader.read().select("id").collect()))

    monkeypatch.setattr(table.folders, "write", write_and_look)
    folders, before = [], reader.read()
    for batch in range(20):
        table.add(spark.range(batch * 2, batch * 2 + 2), batch)
        # What was read before this batch merged folders can still be collected.
        assert before.count() == 2 * batch
        before = reader.read()
        folders.append(len(os.listdir(path)))
        assert len(reader.current()) <= 3 * 3
    whole = [as_multiset([(i,) for i in range(n)]) for n in range(0, 41, 2)]
    assert all(rows in whole for rows in seen)
    assert max(folders) <= 16 and as_multiset(before.collect()) == as_multiset([(i, i // 2) for i in range(40)])


def test_repeated_batch_and_restart_leave_each_row_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "MERGED", 3)
    path = f"{tmp_path}/rows"
    for batch in [0, 1, 2, 3, 3, 4, 5, 6, 6, 7, 8, 9, 9]:  # each by a new run of the stream
        outputs.BatchRows(spark, path, "id bigint").add(spark.range(batch, batch + 1), batch)
    table = outputs.BatchRows(spark, path, "id bigint")
    assert sorted(r.id for r in table.read().collect()) == list(range(10))
    # A folder whose write was broken off does not count.
    os.makedirs(f"{path}/batches=1-0-9")
    assert table.read().count() == 10


def test_snapshots_go_on_from_the_batch_before(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "KEPT", 2)
    state = outputs.Snapshots(spark, f"{tmp_path}/state", "id bigint")
    assert state.latest().count() == 0
    for batch in (0, 1, 4, 4, 5):
        state.write(state.latest(before=batch).unionByName(spark.range(batch, batch + 1)), batch)
    assert sorted(r.id for r in state.latest().collect()) == [0, 1, 4, 5]
    assert sorted(state.folders.complete()) == ["4", "5"]
    # A new run leaves alone what it did not write.
    later = outputs.Snapshots(spark, f"{tmp_path}/state", "id bigint")
    later.write(spark.range(1), 9)
    assert sorted(later.folders.complete()) == ["4", "5", "9"]


def test_trending_state_and_files_stay_level_over_a_long_replay(spark, tmp_path):
    # Made-up requests: one every five seconds over two hours, with changing favourites.
    rows = [(i, BASE + dt.timedelta(seconds=5 * i), f'10.0.0.1 - - [01/Jan/2024:00:00:00 +0000] "GET /p{i * i % (7 + i // 300)} HTTP/1.1" 200 10 "-" "t"')
            for i in range(1440)]
    (spark.createDataFrame(rows, "line_id bigint, arrived_at timestamp, value string").repartition(2)
     .write.parquet(f"{tmp_path}/access_lines.parquet"))
    lines = replay_table(spark, str(tmp_path), "access_lines", columns=["arrived_at", "value"], rows_per_batch=180)
    out = f"{tmp_path}/out"
    query = windows.run_trending_urls(lines, out, f"{tmp_path}/checkpoint", ONE_SECOND, delay=300)
    take_all(query)
    got = as_multiset(windows.read_trending(spark, out).collect())
    assert got == as_multiset(trending_urls(spark, str(tmp_path)).collect())
    held = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    saved = [r.n for r in spark.read.parquet(f"{out}/seconds").groupBy("batch").agg(F.count("*").alias("n")).collect()]
    # 900 s of a batch and 300 s of delay hold 240 requests; the whole log has 1,440.
    assert len(saved) >= 7 and max(held[2:]) <= 400 and max(saved) <= 130


@pytest.mark.parametrize("late", [False, True])
def test_models_go_on_from_the_last_version(spark, tmp_path, late):
    """Hours that come in several batches, in order or late, give the models of one go."""
    def moments(hours):
        points = [(BASE + dt.timedelta(hours=h), float(x), 2.0 * x + h) for h in hours for x in range(1, 4)]
        return regression.RG.batch_moments(spark.createDataFrame(points, "hour timestamp, x double, y double"), "hour")

    saved = outputs.Snapshots(spark, f"{tmp_path}/models", regression.MODEL_SCHEMA)
    batches = [[0, 1], [3], [1, 4] if late else [4], [5]]
    for i, hours in enumerate(batches):
        models = saved.write(regression.continued_models(saved.latest(before=i), moments(hours)), i)
    assert regression.continued_models(models, moments([0]).limit(0)) is None
    once = regression.continued_models(spark.createDataFrame([], regression.MODEL_SCHEMA), moments([h for hours in batches for h in hours]))
    assert as_multiset(models.collect()) == as_multiset(once.collect()) and models.count() == 5
