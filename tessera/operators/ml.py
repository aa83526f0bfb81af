"""Feature encoding, keyed splits, model tables, scoring and exact AUC for classifiers."""

from __future__ import annotations

import math

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.common import reliable_checkpoint

# Unit interval resolution of keyed pseudo-random draws.
_DRAW_SCALE = 1 << 30
# Rows of a partition that a model is fitted on, at most.
ROWS_FOR_A_TASK = 1_000_000


def keyed_uniform(key: F.Column, seed: int) -> F.Column:
    """A pseudo-random draw in [0, 1) that depends only on ``key`` and ``seed``.

    Unlike ``rand``, it does not depend on partitioning or row order, so splits and folds are
    identical on every rerun over the same keys.
    """
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_DRAW_SCALE)) / F.lit(float(_DRAW_SCALE))


def keyed_split(df: DataFrame, key: str, weights: list[float], seed: int,
                names: list[str], part_col: str = "part") -> DataFrame:
    """Assign each row to one named part with probability ``weights[i]`` by its key."""
    total = float(sum(weights))
    draw = keyed_uniform(F.col(key), seed)
    edges, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        edges.append(acc)
    expr = F.lit(names[-1])
    for edge, name in reversed(list(zip(edges, names[:-1]))):
        expr = F.when(draw < F.lit(edge), F.lit(name)).otherwise(expr)
    return df.withColumn(part_col, expr)


def keyed_folds(df: DataFrame, key: str, k: int, seed: int, fold_col: str = "fold") -> DataFrame:
    """Add a fold number 0..k-1 drawn from the key."""
    return df.withColumn(fold_col, F.floor(keyed_uniform(F.col(key), seed) * k).cast("int"))


def in_even_parts(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` spread evenly over the cluster's cores by ``key``, in the same order each time.

    Fitting passes over the rows thousands of times. Each pass lasts as long as its largest partition, and each partition costs a task.
    """
    n = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_FOR_A_TASK))
    return rows.repartition(n, key).sortWithinPartitions(key)


def aucs_by_iterations(estimator: Estimator, settings: list[dict], train: DataFrame, test: DataFrame) -> list[float]:
    """Exact AUC on ``test`` for each of ``settings``, which differ in ``maxIter`` alone.

    Boosting adds a tree per iteration, so the first trees of the longest run are the model of a shorter one.
    Other models are fitted anew only for limits that cut the longest run short.
    """
    evaluator = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0)
    limits = [estimator.copy(of).getMaxIter() for of in settings]
    longest = max(range(len(settings)), key=lambda i: limits[i])
    model = estimator.fit(train, settings[longest])
    if isinstance(model, GBTClassificationModel):
        evaluator.setRawPredictionCol("margin")
        return [evaluator.evaluate(_margins(model, test, limit)) for limit in limits]
    auc, taken = evaluator.evaluate(model.transform(test)), len(model.summary.objectiveHistory) - 1
    return [auc if i == longest or limit >= taken else evaluator.evaluate(estimator.fit(train, settings[i]).transform(test))
            for i, limit in enumerate(limits)]


def _margins(model: GBTClassificationModel, rows: DataFrame, n: int) -> DataFrame:
    """label and the ``margin`` of label 1 by the first ``n`` trees of ``model``."""
    trees = list(zip(model.trees, model.treeWeights))[:n]
    for i, (tree, _) in enumerate(trees):
        rows = tree.setPredictionCol(f"tree_{i}").transform(rows)
    return rows.select("label", sum(F.col(f"tree_{i}") * weight for i, (_, weight) in enumerate(trees)).alias("margin"))


def category_index_table(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, n, category_index) for each column's distinct non-null values.

    Indexes run 0, 1, ... by falling frequency, ties by value ascending - the order a
    frequency-ordered ``StringIndexer`` assigns. All columns are counted in one pass; the
    numbering window is partitioned by column and sees one row per distinct value.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("cv")).select("cv.*").where(F.col("value").isNotNull())
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("category_index", (F.row_number().over(w) - 1).cast("double"))


def one_hot_slots(df: DataFrame, key: str, columns: list[str], index_table: DataFrame) -> DataFrame:
    """Per row and categorical column: its index, the one-hot width and the active slot.

    The width is the number of distinct values minus one (the last index encodes as all
    zeros, so its active slot is null).
    """
    sizes = index_table.groupBy("column_name").agg((F.count(F.lit(1)) - 1).cast("int").alias("vector_size"))
    table = index_table.join(sizes, "column_name").select("column_name", "value", "category_index", "vector_size")
    stacked = df.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("cv")).select(key, "cv.*").where(F.col("value").isNotNull())
    joined = stacked.join(table, ["column_name", "value"])
    slot = F.when(F.col("category_index") < F.col("vector_size"), F.col("category_index").cast("int"))
    return joined.select(key, "column_name", "category_index", "vector_size", slot.alias("active_slot"))


def feature_pipeline(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    """Index the label and categories, one-hot the categories (last dropped), assemble.

    Produces ``label`` (double) and ``features``: the numeric columns unscaled, then one
    block per categorical column.
    """
    idx_cols = [f"{c}__idx" for c in categorical]
    ohe_cols = [f"{c}__vec" for c in categorical]
    return Pipeline(stages=[
        StringIndexer(inputCol=label, outputCol="label", stringOrderType="frequencyDesc"),
        StringIndexer(inputCols=categorical, outputCols=idx_cols, stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=idx_cols, outputCols=ohe_cols, dropLast=True),
        VectorAssembler(inputCols=numeric + ohe_cols, outputCol="features"),
    ])


def fit_features_with_unseen(rows: DataFrame, categorical: list[str], numeric: list[str], label: str) -> PipelineModel:
    """The features of ``feature_pipeline``, with one more slot in each block for unseen categories.

    The last known category is all zeros as before.
    """
    idx_cols = [f"{c}__idx" for c in categorical]
    indexed = Pipeline(stages=[
        StringIndexer(inputCol=label, outputCol="label", stringOrderType="frequencyDesc"),
        StringIndexer(inputCols=categorical, outputCols=idx_cols, stringOrderType="frequencyDesc", handleInvalid="keep"),
    ]).fit(rows)
    known = [len(labels) for labels in indexed.stages[1].labelsArray]
    encoded = Pipeline(stages=[
        OneHotEncoder(inputCols=idx_cols, outputCols=[f"{c}__all" for c in categorical], dropLast=False),
        *[VectorSlicer(inputCol=f"{c}__all", outputCol=f"{c}__vec", indices=[*range(n - 1), n]) for c, n in zip(categorical, known)],
        VectorAssembler(inputCols=numeric + [f"{c}__vec" for c in categorical], outputCol="features"),
    ]).fit(indexed.transform(rows))
    return PipelineModel(stages=[*indexed.stages, *encoded.stages])


def features_as_array(df: DataFrame, vector_col: str = "features") -> DataFrame:
    return df.withColumn(vector_col, vector_to_array(F.col(vector_col)))


def logistic_model_table(spark: SparkSession, model, name: str, settings: dict[str, float]) -> DataFrame:
    """A fitted binary logistic model as (model, term, value) rows.

    Terms are 'intercept', 'w0' ... 'w{d-1}' and one row per setting. The table holds one row
    per feature slot, so it is model-sized and built on the driver.
    """
    rows = [(name, "intercept", float(model.intercept))]
    rows += [(name, f"w{i}", float(v)) for i, v in enumerate(model.coefficients.toArray())]
    rows += [(name, k, float(v)) for k, v in settings.items()]
    return spark.createDataFrame(rows, "model string, term string, value double")


def score_with_model_table(features: DataFrame, model_table: DataFrame,
                           features_col: str = "features") -> DataFrame:
    """Add margin, probability and prediction from a (term, value) logistic model table.

    The weights (one per feature slot) are read once and inlined as a constant array, so
    scoring is a per-row expression with no join or shuffle.
    """
    terms = {r["term"]: r["value"] for r in model_table.select("term", "value").collect()}
    d = sum(1 for t in terms if t.startswith("w") and t[1:].isdigit())
    weights = F.array(*[F.lit(float(terms[f"w{i}"])) for i in range(d)])
    dot = F.aggregate(F.zip_with(F.col(features_col), weights, lambda x, w: x * w),
                      F.lit(0.0), lambda acc, v: acc + v)
    margin = F.lit(float(terms["intercept"])) + dot
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    return (features.withColumn("margin", margin).withColumn("probability", prob)
            .withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)))


def exact_auc(df: DataFrame, score_col: str, positive_col: str, partitions: int = 64) -> DataFrame:
    """Exact ROC AUC: share of (positive, negative) pairs ranked right, ties counting half.

    Rows are reduced to one per distinct score, range-partitioned by score, and the number of
    negatives below each score is a running sum within its range partition plus the total of
    all lower partitions (a table with one row per partition). No step sees more than one
    range of scores. Returns one row: n_pos, n_neg, auc (null if either count is 0).
    """
    per_score = df.groupBy(F.col(score_col).alias("s")).agg(
        F.sum(F.col(positive_col).cast("bigint")).alias("p"),
        F.sum((~F.col(positive_col)).cast("bigint")).alias("q"))
    ranged = reliable_checkpoint(
        per_score.repartitionByRange(partitions, "s").withColumn("part", F.spark_partition_id()))
    part_totals = ranged.groupBy("part").agg(F.sum("q").alias("pq"))
    offsets = part_totals.select(
        "part", (F.sum("pq").over(Window.orderBy("part")) - F.col("pq")).alias("below_part"))
    w = Window.partitionBy("part").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    with_below = (ranged.join(F.broadcast(offsets), "part")
                  .withColumn("below", F.col("below_part") + F.coalesce(F.sum("q").over(w), F.lit(0))))
    agg = with_below.agg(
        F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.sum("q"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.sum(F.col("p") * (F.col("below") + F.col("q") * 0.5)).alias("wins"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("wins") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return agg.select("n_pos", "n_neg", auc.alias("auc"))


def fitted_stage(model: PipelineModel, cls):
    return next(s for s in model.stages if isinstance(s, cls))
