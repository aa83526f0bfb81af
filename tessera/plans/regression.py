"""Labelled-point ingest and the online regression jobs over the point log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.points import DENSE_FORM, PLAIN_FORM, SPARSE_FORM, point_label_and_features
from tessera.operators import regression as RG
from tessera.session import job_folder, prepare
from tessera.sources.tables import read_table


def parse_points(raw: DataFrame) -> DataFrame:
    """All columns of ``raw`` plus ``label`` and ``features`` (null when malformed)."""
    label, features = point_label_and_features(F.col("value"))
    return raw.select("*", label.alias("label"), features.alias("features"))


def labeled_point_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsable points with label and features; malformed rows go to a quarantine table.

    The quarantine (point_id, value) is written under ``out_dir``.
    """
    prepare(spark)
    out_dir = out_dir or job_folder(spark, "labeled_point_parse")
    parsed = parse_points(read_table(spark, data_dir, "labeled_points"))
    (parsed.where(F.col("label").isNull()).select("point_id", "value")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    return parsed.where(F.col("label").isNotNull()).select(
        "point_id", "stream", "arrived_at", "label", "features")


def one_feature_points(points: DataFrame, stream: str) -> DataFrame:
    """Parsed points of one stream with exactly one feature, as (point_id, hour, x, y)."""
    return (parse_points(points).where((F.col("stream") == stream) & (F.size("features") == 1))
            .select("point_id", F.date_trunc("hour", "arrived_at").alias("hour"),
                    F.col("features")[0].alias("x"), F.col("label").alias("y")))


def train_hourly(spark: SparkSession, points: DataFrame) -> DataFrame:
    """(batch_start, n, weight, intercept) after each hourly batch of training points."""
    moments = RG.batch_moments(one_feature_points(points, "train"), "hour").collect()
    rows = RG.fold_batches(moments)
    return spark.createDataFrame(rows, "batch_start timestamp, n bigint, weight double, intercept double")


def online_regression_train(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model after each hourly batch, written to a model table keyed by batch hour."""
    prepare(spark)
    out_dir = out_dir or job_folder(spark, "online_regression_train")
    models = train_hourly(spark, read_table(spark, data_dir, "labeled_points"))
    models.write.mode("overwrite").parquet(f"{out_dir}/models")
    return spark.read.parquet(f"{out_dir}/models")


def online_regression_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test points scored with the model version current at their arrival hour."""
    prepare(spark)
    points = read_table(spark, data_dir, "labeled_points")
    models = train_hourly(spark, points)
    test = one_feature_points(points, "test")
    scored = RG.predict_as_of(test, models)
    return scored.select("point_id", F.col("y").alias("label"), "prediction", "model_batch")


_SPARSE_SIZE = f"TRY_CAST(regexp_extract(value, '{SPARSE_FORM}', 2) AS INTEGER)"
_SPARSE_IDX = f"list_transform(string_split(regexp_extract(value, '{SPARSE_FORM}', 3), ','), lambda x: TRY_CAST(x AS INTEGER))"
_SPARSE_VALS = f"list_transform(string_split(regexp_extract(value, '{SPARSE_FORM}', 4), ','), lambda x: TRY_CAST(x AS DOUBLE))"

LABELED_POINT_PARSE_SQL = f"""
SELECT point_id, stream, timezone('UTC', arrived_at) AS arrived_at, label, features FROM (
  SELECT point_id, stream, arrived_at,
    CASE WHEN regexp_matches(value, '{DENSE_FORM}') THEN TRY_CAST(regexp_extract(value, '{DENSE_FORM}', 1) AS DOUBLE)
         WHEN sparse_ok THEN TRY_CAST(regexp_extract(value, '{SPARSE_FORM}', 1) AS DOUBLE)
         WHEN regexp_matches(value, '{PLAIN_FORM}') THEN TRY_CAST(regexp_extract(value, '{PLAIN_FORM}', 1) AS DOUBLE)
    END AS label,
    CASE WHEN regexp_matches(value, '{DENSE_FORM}')
           THEN list_transform(string_split(regexp_extract(value, '{DENSE_FORM}', 2), ','), lambda x: TRY_CAST(x AS DOUBLE))
         WHEN sparse_ok
           THEN list_transform(range({_SPARSE_SIZE}), lambda i: coalesce({_SPARSE_VALS}[list_position({_SPARSE_IDX}, i)], 0.0))
         WHEN regexp_matches(value, '{PLAIN_FORM}')
           THEN list_transform(string_split(regexp_extract(value, '{PLAIN_FORM}', 2), ' '), lambda x: TRY_CAST(x AS DOUBLE))
    END AS features
  FROM (SELECT *, coalesce(regexp_matches(value, '{SPARSE_FORM}')
                           AND {_SPARSE_SIZE} > 0
                           AND len({_SPARSE_IDX}) = len({_SPARSE_VALS})
                           AND list_bool_and(list_transform({_SPARSE_IDX}, lambda i: i IS NOT NULL AND i < {_SPARSE_SIZE}))
                           AND len(list_distinct({_SPARSE_IDX})) = len({_SPARSE_IDX}), false) AS sparse_ok
        FROM labeled_points))
WHERE label IS NOT NULL
"""
