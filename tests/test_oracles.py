"""Each job against an independent DuckDB statement of its result, on two table sets.

sf0.01 is the regular data; ``odd`` holds nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tessera.plans import access_logs, census, characters, followers, ratings, regression, text
from tessera.streaming import jobs as streams
from tests.conftest import as_multiset, data_root, duck_for

CASES = [
    (access_logs.access_log_ingest, access_logs.ACCESS_LOG_INGEST_SQL),
    (access_logs.access_status_outcomes, access_logs.ACCESS_STATUS_OUTCOMES_SQL),
    (access_logs.parsed_status_outcomes, access_logs.PARSED_STATUS_OUTCOMES_SQL),
    (access_logs.request_url_hits, access_logs.REQUEST_URL_HITS_SQL),
    (access_logs.tumbling_status_counts, access_logs.TUMBLING_STATUS_COUNTS_SQL),
    (access_logs.running_status_totals, access_logs.RUNNING_STATUS_TOTALS_SQL),
    (access_logs.error_alarm_windows, access_logs.ERROR_ALARM_WINDOWS_SQL),
    (access_logs.window_error_alarm, access_logs.WINDOW_ERROR_ALARM_SQL),
    (access_logs.failure_rate_by_host, access_logs.FAILURE_RATE_BY_HOST_SQL),
    (access_logs.hourly_top_urls, access_logs.HOURLY_TOP_URLS_SQL),
    (access_logs.visitor_sessions, access_logs.VISITOR_SESSIONS_SQL),
    (text.file_search_index, text.FILE_SEARCH_INDEX_SQL),
    (followers.follow_suggestions, followers.FOLLOW_SUGGESTIONS_SQL),
    (streams.alarm_by_source, streams.ALARM_BY_SOURCE_SQL),
    (ratings.item_rating_counts, ratings.ITEM_RATING_COUNTS_SQL),
    (ratings.title_dictionary, ratings.TITLE_DICTIONARY_SQL),
    (ratings.top_rated_items_lookup, ratings.TOP_RATED_ITEMS_LOOKUP_SQL),
    (ratings.top_rated_items_named, ratings.TOP_RATED_ITEMS_NAMED_SQL),
    (ratings.rating_counts_by_genre, ratings.RATING_COUNTS_BY_GENRE_SQL),
    (ratings.also_liked_items, ratings.ALSO_LIKED_ITEMS_SQL),
    (text.word_frequency_ranking, text.WORD_FREQUENCY_RANKING_SQL),
    (text.word_counts_by_language, text.WORD_COUNTS_BY_LANGUAGE_SQL),
    (text.post_length_summary, text.POST_LENGTH_SUMMARY_SQL),
    (characters.character_names, characters.CHARACTER_NAMES_SQL),
    (characters.character_edges, characters.CHARACTER_EDGES_SQL),
    (characters.character_connection_counts, characters.CHARACTER_CONNECTION_COUNTS_SQL),
    (characters.most_connected_character, characters.MOST_CONNECTED_CHARACTER_SQL),
    (characters.top_connected_characters, characters.TOP_CONNECTED_CHARACTERS_SQL),
    (characters.character_adjacency_merged, characters.CHARACTER_ADJACENCY_MERGED_SQL),
    (characters.character_hop_distances, characters.CHARACTER_HOP_DISTANCES_SQL),
    (characters.nearest_named_characters, characters.NEAREST_NAMED_CHARACTERS_SQL),
    (characters.character_components, characters.CHARACTER_COMPONENTS_SQL),
    (characters.character_triangle_counts, characters.CHARACTER_TRIANGLE_COUNTS_SQL),
    (followers.follower_adjacency_lists, followers.FOLLOWER_ADJACENCY_LISTS_SQL),
    (followers.follower_graph_vertices, followers.FOLLOWER_GRAPH_VERTICES_SQL),
    (followers.follower_vertices_from_edges, followers.FOLLOWER_VERTICES_FROM_EDGES_SQL),
    (followers.follower_triplets, followers.FOLLOWER_TRIPLETS_SQL),
    (followers.follower_in_degrees, followers.FOLLOWER_IN_DEGREES_SQL),
    (followers.follower_components, followers.FOLLOWER_COMPONENTS_SQL),
    (followers.component_size_distribution, followers.COMPONENT_SIZE_DISTRIBUTION_SQL),
    (followers.filtered_subgraph_components, followers.FILTERED_SUBGRAPH_COMPONENTS_SQL),
    (followers.follower_triangle_counts, followers.FOLLOWER_TRIANGLE_COUNTS_SQL),
    (followers.follower_weighted_shortest_paths, followers.FOLLOWER_WEIGHTED_SHORTEST_PATHS_SQL),
    (census.census_label_index, census.CENSUS_LABEL_INDEX_SQL),
    (census.census_category_index, census.CENSUS_CATEGORY_INDEX_SQL),
    (census.census_one_hot, census.CENSUS_ONE_HOT_SQL),
    (census.census_feature_vectors, census.CENSUS_FEATURE_VECTORS_SQL),
    (regression.labeled_point_parse, regression.LABELED_POINT_PARSE_SQL),
    (followers.pagerank_fixed_rounds, followers.PAGERANK_FIXED_ROUNDS_SQL),
    (followers.pagerank_converged, followers.PAGERANK_CONVERGED_SQL),
    (followers.top_ranked_accounts_named, followers.TOP_RANKED_ACCOUNTS_NAMED_SQL),
    (streams.access_alarm_stream, streams.ACCESS_ALARM_STREAM_SQL),
    (streams.access_log_stream_ingest, streams.ACCESS_LOG_STREAM_INGEST_SQL),
    (streams.sliding_status_counts_stream, streams.SLIDING_STATUS_COUNTS_STREAM_SQL),
    (streams.windowed_file_word_counts, streams.WINDOWED_FILE_WORD_COUNTS_SQL),
    (streams.running_post_length_stats, streams.RUNNING_POST_LENGTH_STATS_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def ducks():
    return {f: duck_for(os.path.join(data_root(), f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, ducks, folder, job, sql):
    got = job(spark, os.path.join(data_root(), folder)).collect()
    want = ducks[folder].execute(sql).fetchall()
    assert len(got) == len(want)
    assert as_multiset(got) == as_multiset(want)


def test_sliding_url_counts_match_sql(spark, ducks):
    folder = os.path.join(data_root(), "sf0.001")
    con = duck_for(folder)
    got = access_logs.sliding_url_counts(spark, folder).collect()
    want = con.execute(access_logs.SLIDING_URL_COUNTS_SQL).fetchall()
    assert as_multiset(got) == as_multiset(want)


def test_trending_batch_matches_sql(spark):
    folder = os.path.join(data_root(), "sf0.001")
    got = access_logs.trending_urls(spark, folder).collect()
    want = duck_for(folder).execute(access_logs.TRENDING_URLS_SQL).fetchall()
    assert as_multiset(got) == as_multiset(want)


def test_trending_stream_matches_sql(spark):
    folder = os.path.join(data_root(), "sf0.001")
    got = streams.trending_urls_stream(spark, folder).collect()
    want = duck_for(folder).execute(streams.TRENDING_URLS_STREAM_SQL).fetchall()
    assert as_multiset(got) == as_multiset(want)
