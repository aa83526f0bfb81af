"""Word search, hard negatives and the quality classifier, against statements of their results and held-out labels."""

import os
import random

import numpy as np
import pytest

from tessera.llm import hard_negatives, lexical_search, ngram_classifier
from tests.conftest import as_multiset, data_root, duck_for


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, statement", [
    (lexical_search.best_documents_for_benchmark, lexical_search.BEST_DOCUMENTS_SQL),
    (hard_negatives.embedding_hard_negatives, hard_negatives.HARD_NEGATIVES_SQL)])
def test_equals_its_statement(spark, tables, job, statement):
    folder = os.path.join(data_root(), tables)
    got = job(spark, folder)
    want = duck_for(folder).execute(f"SELECT {', '.join(got.columns)} FROM ({statement})").fetchall()
    assert as_multiset(got.collect()) == as_multiset(want) and want


def test_search_ranks_odd_rows(spark):
    docs = spark.createDataFrame([(1, "Red apple", 5), (2, "red apple", 5), (2, "red apple", 5), (3, None, 5), (4, "", 5), (None, "apple", 5),
                                  (5, "pear " * 40_000 + "apple", 5), (6, "plum-Éclair!", 5)], "doc_id long, text string, score int")
    queries = spark.createDataFrame([("a", "APPLE apple"), ("a", "red"), ("b", None), (None, "éclair Éclair"), ("c", "fig")],
                                    "item_id string, text string")
    found = lexical_search.best_documents(docs, queries)
    rows = sorted((r.item_id or "", r["rank"], r.doc_id) for r in found.collect())
    # É isn't lowered, so only the spelling of the text is found.
    assert rows == [("", 1, 6), ("a", 1, 1), ("a", 2, 2), ("a", 3, 2), ("a", 4, 5)]
    assert lexical_search.best_documents(docs.limit(0), queries).count() == 0
    assert lexical_search.best_documents(docs, queries.limit(0)).count() == 0


def test_search_in_several_passes_and_segments_is_the_same(spark, monkeypatch):
    draw = random.Random(1)
    docs = spark.createDataFrame([(i, " ".join(f"w{int(draw.paretovariate(0.6)) % 500}" for _ in range(draw.randint(1, 90))))
                                  for i in range(600)], "doc_id long, text string")
    queries = docs.limit(12).withColumnRenamed("doc_id", "item_id")
    once = lexical_search.best_documents(docs, queries, 7).collect()
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 60)
    assert as_multiset(lexical_search.best_documents(docs, queries, 7).collect()) == as_multiset(once)


def test_strata_that_cannot_help_are_not_visited(monkeypatch):
    """One short text holds the term often; long ones once. The first stratum settles the search."""
    n = 64
    index = lexical_search.Strata(np.arange(n), np.r_[51, np.arange(100, 100 + n - 1)], np.ones(n, int), np.zeros(n, int),
                                  np.r_[9, np.ones(n - 1, int)], 1)
    visited = []
    count = np.bincount
    monkeypatch.setattr(lexical_search.np, "bincount", lambda x, *a: visited.append(len(x)) or count(x, *a))
    ids, _ = index.best(np.array([0]), np.array([1000]), 1, np.empty(0, int), np.empty(0, int))
    assert ids.tolist() == [0] and visited == [1]


def brute_negatives(rows, anchors, positives=5, negatives=10):
    """(anchor, positive, rank, negative) by comparing everything."""
    for anchor, label, v in (row for row in rows if row[0] in anchors):
        others = sorted((-int(np.dot(v, w)), i, of) for i, of, w in rows if i != anchor)
        for near, positive, _ in [x for x in others if x[2] == label][:positives]:
            far = [i for score, i, of in others if of != label and -30 * near <= -100 * score <= -90 * near]
            yield from ((anchor, positive, rank, i) for rank, i in enumerate(far[:negatives], 1))


def test_negatives_of_aligned_vectors_by_pruning(spark):
    """Long and short vectors in few directions, with ties: here ranges of coordinates leave vectors out."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 8))
    rows = [(i, int(draw.integers(4)), np.floor(centres[draw.integers(12)] * draw.lognormal(3, 1) + draw.normal(size=8)).astype(int).tolist())
            for i in range(900)]
    rows += [(900 + i, 1, rows[3][2]) for i in range(30)]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    got = hard_negatives.hard_negatives(vectors.repartition(3), vectors.vec_id % 45 == 0)
    want = list(brute_negatives(rows, range(0, 930, 45)))
    assert sorted((r.anchor_id, r.positive_id, r["rank"], r.negative_id) for r in got.collect()) == sorted(want) and want


def test_ranges_leave_out_no_near_vector():
    draw = np.random.default_rng(4)
    vectors = np.floor(100 * draw.normal(size=(1500, 6)))
    bucket, pruned = hard_negatives.Bucket(np.arange(1500), vectors), 0
    for query in np.floor(100 * draw.normal(size=(60, 6))):
        length = float(np.sqrt(query @ query))
        least = 0.85 * length * bucket.longest
        rows = bucket.near(query, length, least)
        if rows is not None:
            pruned += 1
            assert set(np.flatnonzero(vectors @ query >= least)) <= set(rows)
    assert pruned > 10


def test_negatives_of_odd_rows(spark):
    schema = "vec_id long, label int, vector array<long>, anchor int"
    rows = [(1, 1, [10, 0], 0), (2, 1, [10], 0), (3, 2, [5, 1], 0), (3, 2, [5, 1], 0), (4, None, [9, 9], 0), (5, 2, None, 0), (6, 2, [None, 1], 0),
            (None, 2, [5, 5], 0), (7, 2, [0, 0], 0), (8, 3, [], 0)]
    vectors = spark.createDataFrame(rows, schema)
    got = hard_negatives.hard_negatives(vectors, vectors.vec_id == 1).collect()
    assert [(r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in got] == [(2, 1, 3, 100, 50), (2, 2, 3, 100, 50)]
    assert hard_negatives.hard_negatives(vectors.limit(0), vectors.vec_id == 1).count() == 0


def test_classifier_learns_and_scores_odd_rows(spark):
    folder = os.path.join(data_root(), "sf0.1")
    rated = ngram_classifier.rated_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    rows = rated.toPandas()
    good, bad = rows.score[rows.quality == 1], rows.score[rows.quality == 0]
    assert len(bad) > 50 and (bad.to_numpy()[:, None] < good.to_numpy()).mean() > 0.99
    assert rows.predicted[rows.quality == 1].mean() > 0.99

    odd = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (2, None), (3, ""), (4, "long " * 300_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, 0), (4, None)], "doc_id long, label int")
    model = ngram_classifier.fit(odd, labels)
    scores = ngram_classifier.scored(odd, model).toPandas()
    assert len(scores) == 6 and scores.score.between(0, 1).all()
    assert scores.score[0] > scores.score[3] == scores.score[4]
    assert not ngram_classifier.fit(odd.limit(0), labels).any()
    assert ngram_classifier.scored(odd.limit(0), model).count() == 0
