"""Online linear regression on a point stream while scoring a second stream.

Both streams deliver text points (point_id, stream, arrived_at, value). Training points are
grouped into hourly batches by arrival. The model table ``<out>/models`` has a version for
each hour, with the moments of the hour's points beside it, and is saved anew after every
micro-batch that brought training points. A micro-batch reduces its training points to
per-hour moments on the executors, goes on from the version before the first hour it changed,
and so applies the update rule to new hours only; late points have it repeated from their hour
on. Test points are scored with the version of the latest hour before theirs and added to
``<out>/predictions``. A restart resumes from the last saved table, and a repeated batch starts
from the same one as before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import regression as RG
from tessera.plans.regression import one_feature_points
from tessera.streaming.outputs import BatchRows, Snapshots
from tessera.streaming.runner import start

MOMENTS = ["n", "sx", "sy", "sxx", "sxy"]
MODEL_SCHEMA = ("batch_start timestamp, n bigint, sx double, sy double, sxx double, sxy double, "
                "weight double, intercept double")
PREDICTION_SCHEMA = "point_id bigint, label double, prediction double, model_batch timestamp"


def continued_models(models: DataFrame, moments: DataFrame) -> DataFrame | None:
    """``models`` with the hourly ``moments`` (batch, n, sx, ...) taken in; None if there are none.

    Only the hours from the first changed one on reach Spark's driver, where the rule runs in their order.
    """
    new = moments.collect()
    if not new:
        return None
    first = min(row["batch"] for row in new)
    hour = F.col("batch_start")
    kept = models.where(hour < F.lit(first))
    last = kept.orderBy(F.desc("batch_start")).first()
    changed = {row["batch_start"]: [row[m] for m in MOMENTS] for row in models.where(hour >= F.lit(first)).collect()}
    for row in new:
        added = [row[m] for m in MOMENTS]
        changed[row["batch"]] = [a + b for a, b in zip(changed.get(row["batch"], [0] * len(MOMENTS)), added)]
    rows = [{"batch": batch, **dict(zip(MOMENTS, sums))} for batch, sums in changed.items()]
    versions = RG.fold_batches(rows, *([last["weight"], last["intercept"]] if last else []))
    return kept.unionByName(models.sparkSession.createDataFrame(
        [(batch, *changed[batch], w, b) for batch, _, w, b in versions], MODEL_SCHEMA))


def run_online_regression(train: DataFrame, test: DataFrame, out_dir: str, checkpoint: str,
                          trigger: dict | None = None):
    """Start training on ``train`` and scoring ``test`` (two point streams) in one query."""
    spark = train.sparkSession
    saved = Snapshots(spark, f"{out_dir}/models", MODEL_SCHEMA)
    predictions = BatchRows(spark, f"{out_dir}/predictions", PREDICTION_SCHEMA)

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            models = saved.latest(before=batch_id)
            continued = continued_models(models, RG.batch_moments(one_feature_points(batch, "train"), "hour"))
            if continued is not None:
                models = saved.write(continued, batch_id)
            scored = RG.predict_as_of(one_feature_points(batch, "test"), models)
            predictions.add(scored.select("point_id", F.col("y").alias("label"), "prediction", "model_batch"), batch_id)
        finally:
            batch.unpersist()

    return start(train.unionByName(test).writeStream.foreachBatch(emit), checkpoint, trigger)


def read_models(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest model table: one version for each hour with training points."""
    return Snapshots(spark, f"{out_dir}/models", MODEL_SCHEMA).latest()


def read_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    return BatchRows(spark, f"{out_dir}/predictions", PREDICTION_SCHEMA).read().drop("batch")
