"""Classification and online-regression jobs: acceptance rules and brute-force checks."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tessera.operators import ml, recommend
from tessera.operators import regression as RG
from tessera.plans import census, regression, reviews
from tessera.streaming import jobs as streams
from tests.conftest import data_root


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


def test_split_is_seeded_and_balanced(spark):
    parts = census.census_train_test_split(spark, folder("sf0.1"))
    again = census.census_train_test_split(spark, folder("sf0.1"))
    rows = dict(parts.collect())
    assert rows == dict(again.collect())
    n = len(rows)
    share = sum(1 for p in rows.values() if p == "train") / n
    assert abs(share - 0.7) <= 0.01 + 3 / math.sqrt(n)


def test_plain_logistic_accuracy(spark):
    row = census.logistic_holdout_accuracy(spark, folder("sf0.1")).first()
    n = spark.read.parquet(os.path.join(folder("sf0.1"), "census.parquet")).count()
    assert abs(row.n_test / n - 0.2) < 0.02
    assert row.accuracy >= 0.70 and row.test_error == pytest.approx(1 - row.accuracy)


def test_model_record_and_scores(spark):
    path = folder("sf0.01")
    record = {r.term: r.value for r in census.regularized_logistic_model_record(spark, path).collect()}
    width = len(census.census_feature_vectors(spark, path).first().features)
    assert record["maxIter"] == 2.0 and record["regParam"] == 0.1
    assert len([t for t in record if t.startswith("w")]) == width
    assert all(math.isfinite(v) for v in record.values())
    scores = census.logistic_scores(spark, path).collect()
    for r in scores[:50]:
        assert r.probability == pytest.approx(1 / (1 + math.exp(-r.margin)))
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)


def test_holdout_auc_matches_pair_count(spark):
    path = folder("sf0.01")
    got = census.holdout_roc_auc(spark, path).first()
    scores = dict((r.record_id, r.probability) for r in census.logistic_scores(spark, path).collect())
    labels = dict((r.record_id, r.income) for r in spark.read.parquet(os.path.join(path, "census.parquet")).collect())
    test = [r.record_id for r in census.census_train_test_split(spark, path).collect() if r.part == "test"]
    pos = [scores[i] for i in test if i in scores and labels[i] == " >50K"]
    neg = [scores[i] for i in test if i in scores and labels[i] != " >50K"]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    assert (got.n_pos, got.n_neg) == (len(pos), len(neg))
    assert got.auc == pytest.approx(wins / (len(pos) * len(neg)))


@pytest.mark.parametrize("job,size", [(census.tune_logistic_income, 27), (census.tune_boosted_trees_income, 12)])
def test_grid_searches(spark, job, size):
    rows = job(spark, folder("sf0.01")).collect()
    assert len(rows) == size
    assert all(0.0 <= r.mean_auc <= 1.0 for r in rows)
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].mean_auc == max(r.mean_auc for r in rows)


def test_classifier_comparison(spark):
    rows = {r.model: r for r in census.income_classifier_comparison(spark, folder("sf0.01")).collect()}
    assert set(rows) == {"logistic", "boosted_trees"}
    assert all(r.holdout_auc > 0.7 and r.settings for r in rows.values())


def brute_online_fit(points):
    """The update rule on plain Python lists of (hour, x, y)."""
    by_hour = {}
    for h, x, y in points:
        by_hour.setdefault(h, []).append((x, y))
    w = b = 0.0
    out = []
    for h in sorted(by_hour):
        pts = by_hour[h]
        for t in range(1, 51):
            gw = sum((w * x + b - y) * x for x, y in pts) / len(pts)
            gb = sum((w * x + b - y) for x, y in pts) / len(pts)
            nw, nb = w - 0.1 / math.sqrt(t) * gw, b - 0.1 / math.sqrt(t) * gb
            change = math.hypot(nw - w, nb - b)
            w, b = nw, nb
            if change < 0.001 * max(math.hypot(w, b), 1.0):
                break
        out.append((h, len(pts), w, b))
    return out


def test_online_regression_follows_the_rule(spark):
    path = folder("sf0.01")
    models = sorted(tuple(r) for r in regression.online_regression_train(spark, path).collect())
    pts = regression.one_feature_points(spark.read.parquet(os.path.join(path, "labeled_points.parquet")), "train")
    want = brute_online_fit([(r.hour, r.x, r.y) for r in pts.collect()])
    assert [m[:2] for m in models] == [w[:2] for w in want]
    for m, w in zip(models, want):
        assert m[2:] == pytest.approx(w[2:], abs=1e-9)
    last = models[-1]
    assert abs(last[2] - 3) < 0.1 and abs(last[3] - 2) < 0.1


def test_predictions_use_the_latest_earlier_model(spark):
    path = folder("sf0.01")
    models = sorted(tuple(r) for r in regression.online_regression_train(spark, path).collect())
    got = {r.point_id: r for r in regression.online_regression_predict(spark, path).collect()}
    test = regression.one_feature_points(spark.read.parquet(os.path.join(path, "labeled_points.parquet")), "test")
    for p in test.collect():
        earlier = [m for m in models if m[0] < p.hour]
        w, b, batch = (earlier[-1][2], earlier[-1][3], earlier[-1][0]) if earlier else (0.0, 0.0, None)
        assert got[p.point_id].model_batch == batch
        assert got[p.point_id].prediction == pytest.approx(w * p.x + b)
    assert RG.STEPS == 50


def test_stream_scores_equal_batch_scores(spark):
    path = folder("sf0.01")
    batch = {r.point_id: (r.prediction, r.model_batch) for r in regression.online_regression_predict(spark, path).collect()}
    stream = {r.point_id: (r.prediction, r.model_batch) for r in streams.online_regression_stream(spark, path).collect()}
    assert batch.keys() == stream.keys()
    for k in batch:
        assert stream[k][1] == batch[k][1] and stream[k][0] == pytest.approx(batch[k][0])


def test_watermarked_counts_emit_each_window_once(spark):
    rows = streams.watermarked_status_counts(spark, folder("sf0.01")).collect()
    keys = [(r.window_start, r.outcome) for r in rows]
    assert rows and len(keys) == len(set(keys))
    assert all(r.window_end - r.window_start == dt.timedelta(minutes=5) and r.n > 0 for r in rows)


def holdout_auc(spark, model, path):
    feats, _ = census.feature_rows(census.census(spark, path))
    test = feats.join(census.census_train_test_split(spark, path).where("part = 'test'"), "record_id")
    scored = model.transform(test).select(census.M.vector_to_array(F.col("probability"))[1].alias("p"), (F.col("income") == census.POSITIVE).alias("positive"))
    return census.M.exact_auc(scored, "p", "positive").first().auc


def test_winners_of_searches_are_saved_and_rank_the_holdout_well(spark, tmp_path):
    path = folder("sf0.1")
    census.tune_logistic_income(spark, path, {"regParam": [0.01, 2.0], "maxIter": [20], "elasticNetParam": [0.2]}, f"{tmp_path}/a")
    census.tune_boosted_trees_income(spark, path, {"maxDepth": [3], "maxIter": [10]}, f"{tmp_path}/b")
    assert holdout_auc(spark, LogisticRegressionModel.load(f"{tmp_path}/a/model"), path) >= 0.75
    assert holdout_auc(spark, GBTClassificationModel.load(f"{tmp_path}/b/model"), path) >= 0.76


def test_saved_classifier_scores_a_later_survey_with_gaps_and_new_categories(spark, tmp_path):
    path = folder("sf0.1")
    got = census.income_scores_followup(spark, path, str(tmp_path), {"regParam": [0.01], "maxIter": [10], "elasticNetParam": [0.2]},
                                        {"maxDepth": [3], "maxIter": [10]})
    later = spark.read.parquet(f"{path}/census_followup.parquet")
    rows = got.join(later, "record_id").toPandas()
    gaps = rows[census.NUMERIC + census.CATEGORICAL].isna().any(axis=1)
    assert len(rows) == later.count() and gaps.any()
    assert (rows.probability.isna() == gaps).all() and (rows.prediction.isna() == gaps).all()
    scored = got.dropna().join(later.select("record_id", (F.col("income") == census.POSITIVE).alias("positive")), "record_id")
    assert census.M.exact_auc(scored, "probability", "positive").first().auc >= 0.76
    # A row's score depends on no other row, and a new category on no name.
    one = later.where("workclass is not null").limit(1).withColumn("workclass", F.lit(" Made-up"))
    again = census.score_income(one.unionByName(one.withColumns({"workclass": F.lit(" Other"), "income": F.lit(None).cast("string")})), f"{tmp_path}/classifier")
    assert again.select("probability").distinct().count() == 1
    assert census.score_income(later.limit(0), f"{tmp_path}/classifier").count() == 0


def test_recommended_books_are_liked_later(spark):
    path = folder("sf0.1")
    got = reviews.book_recommendations(spark, path).toPandas()
    table = spark.read.parquet(f"{path}/reviews.parquet").toPandas()
    table["early"] = table.reviewed_at < pd.Timestamp("2026-03-25")
    early = table[table.early]
    assert set(got.reader_id) == set(early[early.stars.notna()].reader_id)
    assert (got.groupby("reader_id")["rank"].apply(list).map(lambda x: sorted(x) == [*range(1, len(x) + 1)])).all()
    assert not got.merge(early, on=["reader_id", "book_id"]).size and not got.duplicated(["reader_id", "book_id"]).any()
    ordered = got.sort_values(["reader_id", "rank"])
    assert (ordered.groupby("reader_id").score.diff().dropna() <= 0).all()
    later = table[~table.early & table.stars.notna() & table.reader_id.isin(got.reader_id)]
    hits = later.merge(got, on=["reader_id", "book_id"])
    assert len(hits) >= 50 and hits.stars.mean() - later.stars.mean() >= 0.7


def test_recommendations_from_odd_reviews(spark):
    rows = [(2**40, 1, 5), (2**40, 1, 4), (2**40, 2, None), (7, 3, 1), (7, 1, 5), (8, 2, None), (None, 2, 3), (9, None, 2)]
    table = spark.createDataFrame(rows, "reader_id long, book_id long, stars int")
    tastes = recommend.fit_tastes(table)
    best = {(r.reader_id, r.book_id) for r in recommend.best_unread(tastes, table.select("reader_id", "book_id"), 10).collect()}
    assert best == {(2**40, 3)}
    none = recommend.fit_tastes(table.limit(0))
    assert recommend.best_unread(none, table.limit(0).select("reader_id", "book_id"), 10).count() == 0


@pytest.mark.parametrize("make, limits, fits", [
    (lambda: GBTClassifier(maxDepth=2, seed=1), (3, 1, 2), 1),
    (lambda: LogisticRegression(regParam=0.5, elasticNetParam=0.8), (2, 20, 40), 1),  # all weights are 0 at once
    (lambda: LogisticRegression(regParam=0.01), (2, 20), 2)])
def test_settings_that_differ_in_iterations_share_fits(spark, monkeypatch, make, limits, fits):
    """Each setting gets the AUC that a fit of its own gives."""
    estimator = make()
    rows, _ = census.feature_rows(census.census(spark, folder("sf0.01")))
    train, test = (ml.in_even_parts(rows.where(part), "record_id").persist() for part in ("record_id % 4 > 0", "record_id % 4 = 0"))
    settings = [{estimator.maxIter: n} for n in limits]
    evaluator = BinaryClassificationEvaluator(numBins=0)
    want = [evaluator.evaluate(estimator.fit(train, of).transform(test)) for of in settings]
    done, fit = [], type(estimator)._fit
    monkeypatch.setattr(type(estimator), "_fit", lambda self, data: done.append(1) or fit(self, data))
    assert ml.aucs_by_iterations(estimator, settings, train, test) == pytest.approx(want, abs=1e-9)
    assert len(done) == fits
