"""Income classification jobs over the census rows.

Features are the six numeric columns, unscaled, followed by one one-hot block per categorical
column; the label is the income class indexed by frequency (' <=50K' is 0 when more common).
Splits and cross-validation folds are drawn from ``record_id`` with a fixed seed, so they are
the same on every rerun whatever the partitioning.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from tessera.operators import ml as M
from tessera.session import job_folder, prepare
from tessera.sources.tables import read_table

log = logging.getLogger(__name__)

CATEGORICAL = ["workclass", "education", "marital_status", "occupation", "relationship",
               "race", "sex", "native_country"]
NUMERIC = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
LABEL = "income"
POSITIVE = " >50K"

SPLIT_SEED = 46
BASIC_SPLIT_SEED = 123
FOLD_SEED = 7
N_FOLDS = 5

# Search grids of the two tuned classifiers.
LOGISTIC_GRID = {"regParam": [0.01, 0.5, 2.0], "maxIter": [5, 10, 20],
                 "elasticNetParam": [0.2, 0.4, 0.8]}
BOOSTED_GRID = {"maxDepth": [2, 3, 4, 5], "maxIter": [10, 15, 20]}


def census(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "census")


def census_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id, income as stored and its frequency index as the label."""
    rows = census(spark, data_dir)
    table = M.category_index_table(rows, [LABEL]).select(
        F.col("value").alias(LABEL), F.col("category_index").alias("label"))
    joined = rows.select("record_id", LABEL).join(table, LABEL, "left")
    return joined.select("record_id", LABEL, "label")


def census_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency indexes of the eight categorical columns, fitted in one pass."""
    return M.category_index_table(census(spark, data_dir), CATEGORICAL)


def census_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row and categorical column: index, one-hot width and active slot (last is none)."""
    rows = census(spark, data_dir)
    table = M.category_index_table(rows, CATEGORICAL)
    return M.one_hot_slots(rows, "record_id", CATEGORICAL, table)


def complete_rows(rows: DataFrame) -> DataFrame:
    return rows.na.drop(subset=NUMERIC + CATEGORICAL + [LABEL])


def feature_rows(rows: DataFrame, fit_rows: DataFrame | None = None,
                 handle_invalid: str = "error") -> tuple[DataFrame, object]:
    """(record_id, label, features vector, income) for complete rows, and the fitted pipeline.

    Encoders are fitted on ``fit_rows`` (default: all of ``rows``).
    """
    fit_rows = rows if fit_rows is None else fit_rows
    if handle_invalid == "keep":
        model = M.fit_features_with_unseen(fit_rows, CATEGORICAL, NUMERIC, LABEL)
    else:
        model = M.feature_pipeline(CATEGORICAL, NUMERIC, LABEL).fit(fit_rows)
    out = model.transform(complete_rows(rows)).select("record_id", "label", "features", LABEL)
    return out, model


def census_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id, label and the feature array; rows with a null in a used column are dropped.

    The number of dropped rows is logged.
    """
    rows = census(spark, data_dir)
    log.info("census_feature_vectors: dropped %d rows with nulls", rows_with_nulls(rows))
    out, _ = feature_rows(rows)
    return M.features_as_array(out.select("record_id", "label", "features"))


def rows_with_nulls(rows: DataFrame) -> int:
    """Rows with a null in any column the features use, counted in one pass."""
    any_null = F.lit(False)
    for c in NUMERIC + CATEGORICAL + [LABEL]:
        any_null = any_null | F.col(c).isNull()
    return rows.agg(F.count(F.when(any_null, F.lit(1))).alias("n")).first()["n"]


def census_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id and part ('train' 70%, 'test' 30%), drawn from the record id with seed 46."""
    rows = census(spark, data_dir).select("record_id")
    return M.keyed_split(rows, "record_id", [0.7, 0.3], SPLIT_SEED, ["train", "test"])


def logistic_holdout_accuracy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Plain logistic regression on an 80/20 split: hold-out size, accuracy and test error.

    The hold-out predictions (label, probability, prediction) are kept under ``out_dir``.
    """
    out_dir = out_dir or job_folder(spark, "logistic_holdout_accuracy")
    feats, _ = feature_rows(census(spark, data_dir))
    split = M.keyed_split(feats, "record_id", [0.8, 0.2], BASIC_SPLIT_SEED, ["train", "test"]).persist()
    try:
        model = LogisticRegression(maxIter=100, regParam=0.0).fit(split.where("part = 'train'"))
        scored = model.transform(split.where("part = 'test'"))
        (scored.select("record_id", "label", M.vector_to_array(F.col("probability")).alias("probability"),
                       "prediction").write.mode("overwrite").parquet(f"{out_dir}/predictions"))
    finally:
        split.unpersist()
    kept = spark.read.parquet(f"{out_dir}/predictions")
    agg = kept.agg(F.count(F.lit(1)).alias("n_test"),
                   F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
    return agg.select("n_test", "accuracy", (F.lit(1.0) - F.col("accuracy")).alias("test_error"))


def _regularized_record(spark: SparkSession, feats: DataFrame) -> DataFrame:
    train = M.keyed_split(feats, "record_id", [0.8, 0.2], BASIC_SPLIT_SEED, ["train", "test"]) \
        .where("part = 'train'")
    model = LogisticRegression(maxIter=2, regParam=0.1).fit(train)
    return M.logistic_model_table(spark, model, "logistic", {"maxIter": 2.0, "regParam": 0.1})


def regularized_logistic_model_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """A lightly trained penalised logistic model published as (model, term, value) rows.

    Fitted on the 80% training part (seed 123) with 2 iterations and penalty 0.1.
    """
    feats, _ = feature_rows(census(spark, data_dir))
    return _regularized_record(spark, feats)


def logistic_scores(spark: SparkSession, data_dir: str, model_table: DataFrame | None = None) -> DataFrame:
    """Margin, probability and prediction of every feature row under a published model table.

    Without ``model_table`` the penalised model is fitted and published first, on the same
    encoded rows that are then scored.
    """
    feats, _ = feature_rows(census(spark, data_dir))
    if model_table is None:
        model_table = _regularized_record(spark, feats)
    scored = M.score_with_model_table(M.features_as_array(feats.select("record_id", "features")), model_table)
    return scored.select("record_id", "margin", "probability", "prediction")


def holdout_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the published model's probabilities over the hold-out part."""
    scores = logistic_scores(spark, data_dir)
    labels = census(spark, data_dir).select("record_id", (F.col(LABEL) == POSITIVE).alias("positive"))
    test = census_train_test_split(spark, data_dir).where("part = 'test'").select("record_id")
    rows = scores.join(labels, "record_id").join(test, "record_id")
    return M.exact_auc(rows, "probability", "positive")


def _grid(estimator, grid: dict):
    builder = ParamGridBuilder()
    for name, values in grid.items():
        builder = builder.addGrid(estimator.getParam(name), values)
    return builder.build()


def _cross_validate(train: DataFrame, estimator, grid: dict, parallelism: int = 4):
    """Mean exact AUC of each grid setting over seeded key folds, and the refit best model.

    Settings that differ in ``maxIter`` alone share a fit wherever the longest one tells what the shorter ones give.

    Fits run side by side. Each gets its own copy of Spark's local properties: with one shared set,
    a fit that ends can clear the execution id which another is about to read.
    """
    maps = _grid(estimator, grid)
    folded = M.keyed_folds(train, "record_id", N_FOLDS, FOLD_SEED)
    alike = {}
    for i, settings in enumerate(maps):
        others = frozenset((param.name, value) for param, value in settings.items() if param.name != "maxIter")
        alike.setdefault(others, []).append(i)

    def aucs(places: list[int], fold: int) -> list[float]:
        return M.aucs_by_iterations(estimator, [maps[i] for i in places], folded.where(F.col("fold") != fold), folded.where(F.col("fold") == fold))

    by_fold = [[] for _ in maps]
    with ThreadPoolExecutor(parallelism) as pool:
        runs = [(places, pool.submit(inheritable_thread_target(train.sparkSession)(aucs), places, fold))
                for places in alike.values() for fold in range(N_FOLDS)]
        for places, run in runs:
            for i, auc in zip(places, run.result()):
                by_fold[i].append(auc)
    metrics = [sum(of_setting) / N_FOLDS for of_setting in by_fold]
    best = max(range(len(maps)), key=lambda i: metrics[i])
    return maps, metrics, estimator.fit(train, maps[best])


def _training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feats, _ = feature_rows(census(spark, data_dir))
    return M.keyed_split(feats, "record_id", [0.7, 0.3], SPLIT_SEED, ["train", "test"]).where("part = 'train'").drop("part")


def _settings_table(spark, maps, metrics, columns: list[tuple[str, str, str]]) -> DataFrame:
    best = max(range(len(metrics)), key=lambda i: metrics[i])
    rows = []
    for i, (pm, metric) in enumerate(zip(maps, metrics)):
        by_name = {p.name: v for p, v in pm.items()}
        rows.append(tuple(by_name[src] if kind != "int" else int(by_name[src])
                          for _, src, kind in columns) + (float(metric), i == best))
    schema = ", ".join(f"{out} {kind}" for out, _, kind in columns) + ", mean_auc double, chosen boolean"
    return spark.createDataFrame(rows, schema)


def _tuned(spark: SparkSession, data_dir: str, estimator, grid: dict, columns: list[tuple[str, str, str]], out_dir: str) -> DataFrame:
    """Search ``grid``, save the refit winner under ``out_dir``/model and return the table of settings."""
    train = M.in_even_parts(_training_features(spark, data_dir), "record_id").persist()
    try:
        maps, metrics, best = _cross_validate(train, estimator, grid)
    finally:
        train.unpersist()
    best.write().overwrite().save(f"{out_dir}/model")
    return _settings_table(spark, maps, metrics, columns)


def tune_logistic_income(spark: SparkSession, data_dir: str, grid: dict | None = None, out_dir: str | None = None) -> DataFrame:
    """Five-fold grid search of logistic regression by mean AUC; the best is refit on all training rows and saved."""
    return _tuned(spark, data_dir, LogisticRegression(), grid or LOGISTIC_GRID, [
        ("reg_param", "regParam", "double"), ("max_iter", "maxIter", "int"), ("elastic_net", "elasticNetParam", "double")],
        out_dir or job_folder(spark, "tune_logistic_income"))


def tune_boosted_trees_income(spark: SparkSession, data_dir: str, grid: dict | None = None, out_dir: str | None = None) -> DataFrame:
    """Five-fold grid search of gradient-boosted trees by mean AUC; the best is refit on all training rows and saved."""
    return _tuned(spark, data_dir, GBTClassifier(seed=FOLD_SEED), grid or BOOSTED_GRID, [
        ("max_depth", "maxDepth", "int"), ("max_iter", "maxIter", "int")], out_dir or job_folder(spark, "tune_boosted_trees_income"))


def keep_income_classifier(spark: SparkSession, data_dir: str, folder: str, logistic_grid: dict | None = None,
                           boosted_grid: dict | None = None) -> None:
    """Tune both classifiers on the census and save the better one, encoders included, to ``folder``.

    The saved pipeline scores rows with the census columns but income; its label 1 is an income over 50K.
    """
    rows = complete_rows(census(spark, data_dir))
    encoders = M.fit_features_with_unseen(rows, CATEGORICAL, NUMERIC, LABEL)
    feats = M.in_even_parts(encoders.transform(rows).withColumn("label", (F.col(LABEL) == POSITIVE).cast("double"))
                            .select("record_id", "label", "features"), "record_id").persist()
    try:
        found = [_cross_validate(feats, estimator, grid) for estimator, grid in (
            (LogisticRegression(), logistic_grid or LOGISTIC_GRID), (GBTClassifier(seed=FOLD_SEED), boosted_grid or BOOSTED_GRID))]
    finally:
        feats.unpersist()
    _, metrics, best = max(found, key=lambda search: max(search[1]))
    log.info("keep_income_classifier: %s with a mean AUC of %.4f", type(best).__name__, max(metrics))
    _, *of_columns = encoders.stages  # the first one encodes the label
    PipelineModel(stages=[*of_columns, best]).write().overwrite().save(folder)


def score_income(rows: DataFrame, folder: str) -> DataFrame:
    """record_id, probability of an income over 50K and prediction, by the pipeline saved in ``folder``.

    A row with a gap in a used column has neither. A category that the model never saw counts as unknown.
    """
    gap = F.lit(False)
    for column in NUMERIC + CATEGORICAL:
        gap = gap | F.col(column).isNull()
    for column in NUMERIC:
        gap = gap | F.coalesce(F.isnan(column), F.lit(False))
    rows = rows.select("record_id", *NUMERIC, *CATEGORICAL)
    scored = PipelineModel.load(folder).transform(rows.where(~gap)).select(
        "record_id", M.vector_to_array(F.col("probability"))[1].alias("probability"))
    scored = scored.withColumn("prediction", (F.col("probability") > 0.5).cast("double"))
    nothing = F.lit(None).cast("double")
    return scored.unionByName(rows.where(gap).select("record_id", nothing.alias("probability"), nothing.alias("prediction")))


def income_scores_followup(spark: SparkSession, data_dir: str, out_dir: str | None = None, logistic_grid: dict | None = None,
                           boosted_grid: dict | None = None) -> DataFrame:
    """Score the people of a later survey by the classifier that was tuned on the census and saved."""
    folder = f"{out_dir or job_folder(spark, 'income_scores_followup')}/classifier"
    keep_income_classifier(spark, data_dir, folder, logistic_grid, boosted_grid)
    return score_income(read_table(spark, data_dir, "census_followup"), folder)


def income_classifier_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 logistic_grid: dict | None = None,
                                 boosted_grid: dict | None = None) -> DataFrame:
    """Encode, split 70/30, tune both classifiers, refit the winners and compare hold-out AUC.

    Encoders are fitted on the training rows only; a category first seen in the hold-out gets
    its own slot. Both refit models are saved under ``out_dir``.
    """
    out_dir = out_dir or job_folder(spark, "income_classifier_comparison")
    rows = census(spark, data_dir)
    parts = M.keyed_split(rows, "record_id", [0.7, 0.3], SPLIT_SEED, ["train", "test"])
    train_rows = parts.where("part = 'train'").drop("part")
    feats, _ = feature_rows(parts, fit_rows=train_rows, handle_invalid="keep")
    feats = M.in_even_parts(M.keyed_split(feats, "record_id", [0.7, 0.3], SPLIT_SEED, ["train", "test"]), "record_id").persist()
    results = []
    try:
        train = feats.where("part = 'train'")
        test = feats.where("part = 'test'").withColumn("positive", F.col(LABEL) == POSITIVE)
        for name, estimator, grid in [
                ("logistic", LogisticRegression(), logistic_grid or LOGISTIC_GRID),
                ("boosted_trees", GBTClassifier(seed=FOLD_SEED), boosted_grid or BOOSTED_GRID)]:
            maps, metrics, best = _cross_validate(train, estimator, grid)
            best.write().overwrite().save(f"{out_dir}/{name}")
            chosen = maps[max(range(len(metrics)), key=lambda i: metrics[i])]
            settings = ", ".join(f"{p.name}={v}" for p, v in sorted(chosen.items(), key=lambda kv: kv[0].name))
            scored = best.transform(test).withColumn(
                "score", M.vector_to_array(F.col("probability"))[1])
            auc = M.exact_auc(scored, "score", "positive").first()["auc"]
            results.append((name, auc, settings))
    finally:
        feats.unpersist()
    return spark.createDataFrame(results, "model string, holdout_auc double, settings string")


CENSUS_LABEL_INDEX_SQL = """
WITH t AS (SELECT income, CAST(row_number() OVER (ORDER BY count(*) DESC, income) - 1 AS DOUBLE) AS label
           FROM census WHERE income IS NOT NULL GROUP BY income)
SELECT c.record_id, c.income, t.label FROM census c LEFT JOIN t USING (income)
"""

_STACKED_SQL = " UNION ALL ".join(
    f"SELECT record_id, '{c}' AS column_name, {c} AS value FROM census WHERE {c} IS NOT NULL"
    for c in CATEGORICAL)

CENSUS_CATEGORY_INDEX_SQL = f"""
SELECT column_name, value, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS DOUBLE) AS category_index
FROM (SELECT column_name, value, CAST(count(*) AS BIGINT) AS n FROM ({_STACKED_SQL}) GROUP BY ALL)
"""

CENSUS_ONE_HOT_SQL = f"""
WITH t AS ({CENSUS_CATEGORY_INDEX_SQL}),
z AS (SELECT column_name, CAST(count(*) - 1 AS INTEGER) AS vector_size FROM t GROUP BY column_name)
SELECT s.record_id, s.column_name, t.category_index, z.vector_size,
       CASE WHEN t.category_index < z.vector_size THEN CAST(t.category_index AS INTEGER) END AS active_slot
FROM ({_STACKED_SQL}) s JOIN t USING (column_name, value) JOIN z USING (column_name)
"""


def _one_hot_block_sql(col: str) -> str:
    return (f"list_transform(range(z_{col}.vector_size), "
            f"lambda i: CASE WHEN i = t_{col}.category_index THEN 1.0 ELSE 0.0 END)")


def _chain_lists(parts: list[str]) -> str:
    out = parts[0]
    for p in parts[1:]:
        out = f"list_concat({out}, {p})"
    return out


_NUMERIC_LIST_SQL = "[" + ", ".join(f"c.{c}" for c in NUMERIC) + "]"
_INDEX_JOINS_SQL = "\n".join(
    f"JOIN t t_{c} ON t_{c}.column_name = '{c}' AND t_{c}.value = c.{c} "
    f"JOIN z z_{c} ON z_{c}.column_name = '{c}'" for c in CATEGORICAL)

CENSUS_FEATURE_VECTORS_SQL = f"""
WITH t AS ({CENSUS_CATEGORY_INDEX_SQL}),
z AS (SELECT column_name, count(*) - 1 AS vector_size FROM t GROUP BY column_name),
lbl AS ({CENSUS_LABEL_INDEX_SQL})
SELECT c.record_id, lbl.label,
       {_chain_lists([_NUMERIC_LIST_SQL] + [_one_hot_block_sql(col) for col in CATEGORICAL])} AS features
FROM census c
JOIN lbl ON lbl.record_id = c.record_id
{_INDEX_JOINS_SQL}
WHERE {" AND ".join(f"c.{col} IS NOT NULL" for col in NUMERIC)}
"""
