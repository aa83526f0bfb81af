"""Parquet tables of the web shop's raw inputs, read with fixed schemas.

Each table lives at ``<data_dir>/<name>.parquet``. Reading with an explicit schema keeps the
plan independent of file footers and lets the scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "access_lines": "line_id bigint, arrived_at timestamp, source string, value string",
    "edge_lines": "line_id bigint, arrived_at timestamp, source string, value string",
    "ratings": "user_id bigint, item_id bigint, rating int, rated_at timestamp",
    "titles": "item_id bigint, title string, genres string, line_no bigint",
    "hero_names": "line_no bigint, value string",
    "hero_links": "line_no bigint, value string",
    "people": "person_id bigint, name string, role string, joined_at timestamp",
    "follows": "src bigint, dst bigint, followed_at timestamp",
    "census": (
        "record_id bigint, age double, workclass string, fnlwgt double, education string, "
        "education_num double, marital_status string, occupation string, relationship string, "
        "race string, sex string, capital_gain double, capital_loss double, "
        "hours_per_week double, native_country string, income string"),
    "reviews": "reader_id bigint, book_id bigint, stars int, reviewed_at timestamp",
    "posts": "post_id bigint, created_at timestamp, lang string, text string",
    "prose_lines": (
        "line_id bigint, file_name string, line_no int, arrived_at timestamp, value string"),
    "labeled_points": "point_id bigint, stream string, arrived_at timestamp, value string",
}
SCHEMAS["census_followup"] = SCHEMAS["census"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
