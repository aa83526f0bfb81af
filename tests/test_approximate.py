"""Approximate aggregates against exact answers within their stated tolerances."""

from __future__ import annotations

import os

import pytest

from tessera.plans import access_logs, ratings, text
from tests.conftest import data_root, duck_for

FOLDERS = ["sf0.01", "odd"]


def within(approx: dict, exact: dict):
    assert approx.keys() == exact.keys()
    close = [abs(approx[k] - exact[k]) <= 0.05 * exact[k] + 1 for k in exact]
    assert sum(close) >= 0.95 * len(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.15 * exact[k] + 1 for k in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_raters(spark, folder):
    path = os.path.join(data_root(), folder)
    approx = dict(ratings.approx_distinct_raters_per_item(spark, path).collect())
    exact = dict(duck_for(path).execute(
        "SELECT item_id, count(DISTINCT user_id) FROM ratings GROUP BY item_id").fetchall())
    within(approx, exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_hosts(spark, folder):
    path = os.path.join(data_root(), folder)
    approx = dict(access_logs.approx_distinct_hosts_per_url(spark, path).collect())
    exact = dict(duck_for(path).execute(f"""
        SELECT string_split(request, ' ')[2] AS url, count(DISTINCT host)
        FROM ({access_logs.PARSED_ACCESS_LINES_SQL}) WHERE parsed AND len(string_split(request, ' ')) >= 2
        GROUP BY url""").fetchall())
    within(approx, exact)


def rank_ok(values: list, v, q: float) -> bool:
    """v occurs among the values and some occurrence's rank lies within 0.01 n of q n."""
    ordered = sorted(values)
    n = len(ordered)
    ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
    return bool(ranks) and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_bytes_quantiles(spark, folder):
    path = os.path.join(data_root(), folder)
    got = access_logs.approx_bytes_quantiles_by_status(spark, path).collect()
    rows = duck_for(path).execute(f"""
        SELECT status, list(bytes) FROM ({access_logs.PARSED_ACCESS_LINES_SQL})
        WHERE parsed AND bytes IS NOT NULL GROUP BY status""").fetchall()
    exact = dict(rows)
    assert {r.status for r in got} == set(exact)
    for r in got:
        assert r.n == len(exact[r.status])
        assert rank_ok(exact[r.status], r.p50, 0.5) and rank_ok(exact[r.status], r.p95, 0.95)


@pytest.mark.parametrize("folder", FOLDERS)
def test_post_length_quantiles(spark, folder):
    path = os.path.join(data_root(), folder)
    got = text.approx_post_length_quantiles(spark, path).collect()
    con = duck_for(path)
    lens = dict(con.execute(
        f"SELECT lang, list({text._UTF16_LEN.format(c='text')}) FROM posts WHERE text IS NOT NULL GROUP BY lang").fetchall())
    assert {r.lang for r in got} == set(lens)
    for r in got:
        assert r.p50 <= r.p90 <= r.p99
        for v, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert rank_ok(lens[r.lang], v, q)
