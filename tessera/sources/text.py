"""Readers for text-line inputs: plain lines, edge lists, '(key,value)' pairs, CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import WHITESPACE_RUN


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``, column ``value``."""
    return spark.read.text(path)


def read_pairs_text(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Read '(key,value)' lines written by ``write_pairs_as_text`` as (bigint, double)."""
    lines = spark.read.text(path)
    m = F.regexp_extract("value", r"^\((-?\d+),(.*)\)$", 1)
    v = F.regexp_extract("value", r"^\((-?\d+),(.*)\)$", 2)
    return lines.select(m.cast("bigint").alias(key), v.cast("double").alias(value))


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Directed edges from lines 'src dst ...': any white space, blank and '#' lines skipped."""
    lines = spark.read.text(path)
    tokens = F.filter(F.split(F.col("value"), WHITESPACE_RUN), lambda p: p != F.lit(""))
    kept = lines.select(tokens.alias("t")).where(
        (F.size("t") >= 2) & ~F.startswith(F.get(F.col("t"), 0), F.lit("#")))
    return kept.select(F.get(F.col("t"), 0).cast("bigint").alias("src"),
                       F.get(F.col("t"), 1).cast("bigint").alias("dst"))


def read_census_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless census CSV with 15 fields in file order; no quoting, spaces kept."""
    schema = ("age double, workclass string, fnlwgt double, education string, "
              "education_num double, marital_status string, occupation string, "
              "relationship string, race string, sex string, capital_gain double, "
              "capital_loss double, hours_per_week double, native_country string, income string")
    return (spark.read.schema(schema).option("header", "false").option("quote", "")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "PERMISSIVE").csv(path))


def read_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Item ids of a tab-separated interaction log: the second field of each line.

    Lines without a numeric second field give no row.
    """
    fields = F.split(F.col("value"), "\t")
    items = spark.read.text(path).select(F.get(fields, 1).try_cast("bigint").alias("item_id"))
    return items.where(F.col("item_id").isNotNull())


def read_catalog(spark: SparkSession, path: str, on_malformed: str = "drop") -> DataFrame:
    """(position, item_id, title) from 'id|title|...' catalogue lines.

    Byte sequences that are not valid UTF-8 become U+FFFD. Lines without a numeric id and a
    second field are malformed: dropped, or with ``on_malformed='fail'`` an error.
    ``position`` increases with the line's place in the files, so later lines can supersede
    earlier ones.
    """
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("position"), F.make_valid_utf8("value").alias("line"))
    parts = F.split(F.col("line"), r"\|")
    parsed = lines.select("position", F.get(parts, 0).try_cast("bigint").alias("item_id"),
                          F.get(parts, 1).alias("title"))
    bad = F.col("item_id").isNull() | F.col("title").isNull()
    if on_malformed == "fail":
        n_bad = parsed.where(bad).count()
        if n_bad:
            raise ValueError(f"{n_bad} malformed catalogue lines")
    return parsed.where(~bad)
