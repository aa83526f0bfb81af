"""Cases in which results were once cut short, rejected or miscounted."""

from pyspark.sql import functions as F

from tessera.__main__ import setting
from tessera.functions.points import point_label_and_features
from tessera.operators import ml
from tessera.operators.logs import approx_distinct_by
from tessera.plans import census
from tests.conftest import data_root
from tessera.streaming import jobs


def test_a_final_newline_makes_a_point_malformed(spark):
    rows = spark.createDataFrame([("3.5,0.5\n",), ("(1.0,[2.0])\n",), ("3.5,0.5",)], "value string")
    label, _ = point_label_and_features(F.col("value"))
    assert [r[0] for r in rows.select(label).collect()] == [None, None, 3.5]


def test_the_empty_host_is_a_distinct_value(spark):
    rows = spark.createDataFrame([("a", ""), ("a", "x"), ("b", ""), ("c", None)], "url string, host string")
    assert dict(approx_distinct_by(rows, "url", "host", "n").collect()) == {"a": 2, "b": 1, "c": 0}


def test_unseen_categories_take_one_slot(spark):
    train = spark.createDataFrame([("x", 1.0, "n"), ("x", 1.0, "y"), ("y", 1.0, "n"), ("z", 1.0, "n")], "c string, v double, l string")
    model = ml.fit_features_with_unseen(train, ["c"], ["v"], "l")
    rows = spark.createDataFrame([(c, 1.0, "n") for c in "xyzq"], "c string, v double, l string")
    vectors = {r.c: r.features.toArray().tolist() for r in model.transform(rows).collect()}
    assert vectors == {"x": [1, 1, 0, 0], "y": [1, 0, 1, 0], "z": [1, 0, 0, 0], "q": [1, 0, 0, 1]}


def test_tuned_classifiers_tell_incomes_apart(spark):
    found = census.income_classifier_comparison(
        spark, f"{data_root()}/sf0.01", logistic_grid={"regParam": [0.01, 0.1], "maxIter": [20]}, boosted_grid={"maxDepth": [3], "maxIter": [5]})
    assert all(r.holdout_auc > 0.7 for r in found.collect())


def test_file_streams_read_folders_of_part_files(spark, tmp_path):
    source = f"{data_root()}/sf0.001"
    for name in ("posts", "prose_lines"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.windowed_file_word_counts, jobs.running_post_length_stats):
        one, several = ([tuple(r) for r in job(spark, folder).collect()] for folder in (source, str(tmp_path)))
        assert sorted(one, key=repr) == sorted(several, key=repr)


def test_watermarked_counts_reach_the_end_of_the_log(spark):
    source = f"{data_root()}/sf0.001"
    counts = jobs.watermarked_status_counts(spark, source)
    last = spark.read.parquet(f"{source}/access_lines.parquet").agg(F.max("arrived_at")).first()[0]
    assert (last - counts.agg(F.max("window_end")).first()[0]).total_seconds() < 3 * 3600


def test_job_arguments_from_the_command_line():
    assert setting("rounds=20") == ("rounds", 20) and setting("delay=10 minutes") == ("delay", "10 minutes")
