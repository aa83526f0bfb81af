"""Hand-derived cases for the exact semantics of each operator."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tessera.functions import logs as L
from tessera.functions.lines import adjacency_head, adjacency_neighbors, line_tokens, quoted_name, quoted_name_id
from tessera.functions.points import point_label_and_features
from tessera.functions.text import content_words, utf16_length, whitespace_tokens
from tessera.operators import graph as G
from tessera.operators import logs as ops
from tessera.operators import ranking as R
from tessera.operators import regression as RG

LINE = '10.0.0.1 - u1 [05/Mar/2024:10:00:30 +0200] "GET /a?x=1 HTTP/1.1" {status} 512 "-" "agent/1.0"'


def test_words_split_on_ascii_non_word_characters(spark):
    df = spark.createDataFrame([("The café a_b",)], "t string")
    assert df.select(content_words(F.col("t")).alias("w")).first()["w"] == ["caf", "a_b"]


def test_white_space_tokens_drop_empty_pieces(spark):
    df = spark.createDataFrame([("  Hello,\tworld  again ",), ("",)], "t string")
    got = [r["w"] for r in df.select(whitespace_tokens(F.col("t")).alias("w")).collect()]
    assert got == [["Hello,", "world", "again"], []]


def test_adjacency_lines_ignore_trailing_and_double_spaces(spark):
    df = spark.createDataFrame([(1, "1 2 3 "), (2, "1  3"), (3, "4")], "line_no long, value string")
    adj = df.select(line_tokens(F.col("value")).alias("t")).select(
        adjacency_head(F.col("t")).alias("head"), adjacency_neighbors(F.col("t")).alias("n"))
    counts = {r["head"]: r["c"] for r in adj.groupBy("head").agg(F.sum(F.size("n")).alias("c")).collect()}
    assert counts == {1: 3, 4: 0}


def test_quoted_names(spark):
    # Made-up name lines for the test.
    df = spark.createDataFrame([(' 12 "Some Name"',), ('13 " Padded "',), ("14 NoQuote",),
                                ('15 ""',), ('x1 "Bad Id"',), ('16 "Open name',)], "v string")
    got = [(r["i"], r["n"]) for r in df.select(quoted_name_id(F.col("v")).alias("i"),
                                              quoted_name(F.col("v")).alias("n")).collect()]
    assert got == [(12, "Some Name"), (13, " Padded "), (None, None), (15, None), (None, "Bad Id"),
                   (16, "Open name")]


def test_lookup_keeps_top_item_without_a_name(spark):
    counts = spark.createDataFrame([(1, 5), (2, 9), (3, 1)], "item_id long, n long")
    titles = spark.createDataFrame([(1, "One", None, 1), (3, "Three", None, 2), (1, "Uno", None, 3)],
                                   "item_id long, title string, genres string, line_no long")
    top = R.top_k(counts, 2, F.desc("n"), F.asc("item_id"))
    got = sorted(R.label_top_items(top, R.title_dictionary(titles)).collect())
    assert got == [Row(item_id=1, n=5, title="Uno"), Row(item_id=2, n=9, title=None)]


def test_bfs_stops_at_the_hop_cap(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(12)], "src long, dst long")
    hops = dict(G.bfs_hops(edges, G.vertices_from_edges(edges), 0, 11).collect())
    assert hops[0] == 0 and hops[11] == 11 and hops[12] is None


def test_fixed_pagerank_vertices_vanish_without_contributions(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3)], "src long, dst long")
    assert dict(G.pagerank_fixed(edges, 1).collect()) == {2: pytest.approx(1.0), 3: pytest.approx(1.0)}
    assert dict(G.pagerank_fixed(edges, 2).collect()) == {3: pytest.approx(1.0)}
    assert G.pagerank_fixed(edges, 3).collect() == []


def test_converged_pagerank_ratios(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3)], "src long, dst long")
    ranks = dict(G.pagerank_converged(edges).collect())
    raw = [0.15, 0.2775, 0.385875]
    assert sum(ranks.values()) == pytest.approx(3.0)
    for v, r in zip([1, 2, 3], raw):
        assert ranks[v] == pytest.approx(3 * r / sum(raw), rel=1e-9)


def test_shortest_paths_respect_the_hop_limit(spark):
    rows = [(i, i + 1, 1.0) for i in range(5)] + [(0, 5, 50.0)]
    edges = spark.createDataFrame(rows, "src long, dst long, weight double")
    verts = G.vertices_from_edges(edges)
    assert dict(G.shortest_paths(edges, verts, 0, 4).collect())[5] == 50.0
    assert dict(G.shortest_paths(edges, verts, 0, None).collect())[5] == 5.0


def test_filtered_edge_leaves_its_vertex_alone(spark):
    vertices = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, role string")
    edges = spark.createDataFrame([(1, 2), (2, 3)], "src long, dst long")
    t = G.triplets(vertices, edges, ["role"])
    kept = t.where(F.col("dst_role") != "c").select("src", "dst")
    assert dict(G.connected_components(kept, vertices).collect()) == {1: 1, 2: 1, 3: 3}


@pytest.mark.parametrize("line", [
    # Made-up log lines for the test.
    'crawler-1.bots.invalid - - [05/Mar/2024:10:00:30 +0200] "GET / HTTP/1.1" 200 5 "-" "a"',
    '2001:db8::1 - - [05/Mar/2024:10:00:30 +0200] "GET / HTTP/1.1" 200 5 "-" "a"',
    '10.0.0.1 - - [05/Mar/2024:10:00:30 +0200] "GET / HTTP/1.1" 200 5 "-"',
    '10.0.0.1 - - [05/Mar/2024:10:00:30 +0200] "GET / HTTP/1.1" 200 5 "-" "a" extra=1',
])
def test_lines_that_do_not_match_whole_are_unparsed(spark, line):
    df = spark.createDataFrame([(line,)], "value string")
    assert df.select(L.log_parsed(F.col("value")).alias("p")).first()["p"] is False


def test_parsed_fields_and_event_times(spark):
    df = spark.createDataFrame([(LINE.format(status=200),), (LINE.replace("05/Mar", "32/Mar").format(status=200),),
                                (' - u [x] "" 200 - "" ""',)], "value string")
    rows = L.with_parsed_log(df).collect()
    first = rows[0]
    assert (first.host, first.user, first.request, first.status, first.bytes) == \
        ("10.0.0.1", "u1", "GET /a?x=1 HTTP/1.1", 200, 512)
    assert first.event_time == dt.datetime(2024, 3, 5, 10, 0, 30)
    assert rows[1].parsed and rows[1].event_time is None
    assert rows[2].parsed and rows[2].host == "" and rows[2].bytes is None and rows[2].request == ""
    inst = df.select(L.log_event_instant(F.lit("05/Mar/2024:10:00:30 +0200")).alias("t")).first()["t"]
    assert inst == dt.datetime(2024, 3, 5, 8, 0, 30)


def test_two_status_presets(spark):
    df = spark.createDataFrame([(LINE.format(status=s),) for s in (199, 200, 299, 300, 301)] + [("junk",)],
                               "value string")
    typed = L.with_parsed_log(df)
    strict = typed.select(L.status_outcome(F.col("parsed"), F.col("status")).alias("o"))
    assert sorted(r.o for r in strict.collect()).count("Success") == 2
    lenient = typed.where("parsed").select(L.parsed_status_outcome(F.col("status")).alias("o"))
    assert [r.o for r in lenient.collect()].count("success") == 3


def test_alarm_rule(spark):
    totals = spark.createDataFrame([(0, 100), (0, 101), (202, 101), (201, 101)], "successes long, failures long")
    assert [r.alarm for r in ops.error_alarm(totals).collect()] == [False, True, False, True]


def test_request_without_url_counts_as_error_and_idle_urls_drop_out(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(base, '10.0.0.1 - - [01/Jan/2024:00:00:00 +0000] "-" 200 1 "-" "a"'),
            (base + dt.timedelta(seconds=1), LINE.format(status=200))]
    df = spark.createDataFrame(rows, "arrived_at timestamp, value string")
    parsed = L.log_parsed(F.col("value"))
    urls = df.select("arrived_at", L.request_url(parsed, F.when(parsed, F.regexp_extract("value", L.LOG_PATTERN, 5))).alias("url"))
    assert sorted(r.url for r in urls.collect()) == ["/a?x=1", "[error]"]
    counts = ops.sliding_key_counts(urls, "arrived_at", "url", 300, 1)
    per_url = {u: n for u, n in counts.groupBy("url").count().collect()}
    assert per_url == {"[error]": 300, "/a?x=1": 300}
    assert counts.where(F.col("hits") == 0).count() == 0


def test_utf16_lengths(spark):
    df = spark.createDataFrame([("a\U0001F600",), ("é",), ("",)], "t string")
    assert [r.n for r in df.select(utf16_length(F.col("t")).alias("n")).collect()] == [3, 1, 0]


def test_gradient_rule_steps():
    n, sx, sy, sxx, sxy = 2, 3.0, 8.0, 5.0, 13.0
    assert RG.update_line(0.0, 1.0, n, sx, sy, sxx, sxy, steps=1, tol=0.0) == pytest.approx((0.5, 1.3))
    assert RG.update_line(0.0, 1.0, n, sx, sy, sxx, sxy, steps=2, tol=0.0) == pytest.approx((0.733345, 1.437886), abs=1e-6)


@pytest.mark.parametrize("text,label,features", [
    ("(3.5,[0.5])", 3.5, [0.5]),
    ("(3.5,(3,[0,2],[0.5,1e-1]))", 3.5, [0.5, 0.0, 0.1]),
    ("3.5,0.5 1", 3.5, [0.5, 1.0]),
    ("(1.0,[])", None, None),
    (" (3.5,[0.5]) ", None, None),
    ("(nan", None, None),
    ("label,x", None, None),
    ("", None, None),
])
def test_point_forms(spark, text, label, features):
    df = spark.createDataFrame([(text,)], "value string")
    lab, feat = point_label_and_features(F.col("value"))
    row = df.select(lab.alias("l"), feat.alias("f")).first()
    assert (row.l, row.f) == (label, features)



def test_text_readers_round_trip(spark, tmp_path):
    # Made-up interaction and catalogue files for the test, one catalogue line with bad UTF-8.
    inter = tmp_path / "u.data"
    inter.write_text("1\t50\t5\t881250949\n2\t172\t3\t891717742\nbroken line\n")
    cat = tmp_path / "u.item"
    cat.write_bytes(b"1|Toy Story (1995)|x\n2|Caf\xe9 (1990)|y\n3\n4|Later|z\n1|Toy Story re-release|w\n")
    from tessera.sources.text import read_catalog, read_edge_list, read_interactions
    assert sorted(r.item_id for r in read_interactions(spark, str(inter)).collect()) == [50, 172]
    rows = read_catalog(spark, str(cat)).orderBy("position").collect()
    assert [(r.item_id, r.title) for r in rows] == [
        (1, "Toy Story (1995)"), (2, "Caf� (1990)"), (4, "Later"), (1, "Toy Story re-release")]
    with pytest.raises(ValueError):
        read_catalog(spark, str(cat), on_malformed="fail")
    edges = tmp_path / "edges.txt"
    edges.write_text("# comment\n1 2\n\n2\t3 extra\n")
    assert sorted(tuple(r) for r in read_edge_list(spark, str(edges)).collect()) == [(1, 2), (2, 3)]


def test_pairs_text_round_trip(spark, tmp_path):
    from tessera.sources.sinks import write_pairs_as_text
    from tessera.sources.text import read_pairs_text
    df = spark.createDataFrame([(1, 0.5), (-2, 1.25e-7)], "id long, rank double")
    write_pairs_as_text(df, "id", "rank", str(tmp_path / "out"))
    lines = sorted(r.value for r in spark.read.text(str(tmp_path / "out")).collect())
    assert lines == ["(-2,1.25E-7)", "(1,0.5)"]
    assert sorted(read_pairs_text(spark, str(tmp_path / "out"), "id", "rank").collect()) == sorted(df.collect())


def test_subgraph_keeps_all_vertices(spark):
    vertices = spark.createDataFrame([(1, "a"), (2, "Missing")], "id long, role string")
    edges = spark.createDataFrame([(1, 2), (2, 1)], "src long, dst long")
    kept = G.subgraph(vertices, edges, ["role"], F.col("dst_role") != "Missing")
    assert kept.collect() == [Row(src=2, dst=1)]


def test_census_csv_round_trip(spark, tmp_path):
    import os
    from tessera.sources.tables import read_table
    from tessera.sources.text import read_census_csv
    from tests.conftest import data_root
    rows = read_table(spark, os.path.join(data_root(), "sf0.001"), "census").drop("record_id")
    out = str(tmp_path / "census_csv")
    (rows.write.option("header", "false").option("quote", "").option("escape", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "").csv(out))
    back = read_census_csv(spark, out)
    assert back.columns == rows.columns
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)
