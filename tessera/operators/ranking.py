"""Counting and top-k operators behind the popularity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.common import latest_by


def count_by_key(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Rows per ``key`` (partial aggregation before the shuffle)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, k: int, *order: str | F.Column) -> DataFrame:
    """The first ``k`` rows in ``order`` (each partition keeps its own k before the merge)."""
    return df.orderBy(*order).limit(k)


def title_dictionary(titles: DataFrame) -> DataFrame:
    """One current row per item: the non-null-title row with the greatest ``line_no``.

    Later catalogue rows supersede earlier ones; rows without a title are malformed and
    skipped. Values are kept exactly as stored.
    """
    named = titles.where(F.col("title").isNotNull())
    return latest_by(named, "item_id", "line_no", ["title", "genres"])


def label_top_items(top: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Label already-limited top rows from the dictionary, keeping rows without a label.

    The dictionary is first reduced to the items of ``top``, of which there are few; what is left
    is as small as ``top`` whatever the catalogue's size.
    """
    labels = dictionary.select("item_id", "title").join(F.broadcast(top.select("item_id")), "item_id", "left_semi")
    return top.join(F.broadcast(labels), "item_id", "left")


def numbered(df: DataFrame, order: list, name: str = "position", start: int = 0) -> DataFrame:
    """Number the rows of an already-limited frame in ``order`` from ``start``.

    Only for small results (a top-k), since the numbering window has no partition key.
    """
    w = Window.orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) - 1 + start).cast("int"))


def item_genres(dictionary: DataFrame) -> DataFrame:
    """(item_id, genre) for each distinct non-empty '|'-separated genre of an item."""
    names = F.array_distinct(F.filter(F.split(F.col("genres"), r"\|"), lambda g: g != F.lit("")))
    return (dictionary.where(F.col("genres").isNotNull())
            .select("item_id", F.explode(names).alias("genre")))


def rating_counts_by_genre(ratings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rating rows and mean stars per genre of the rated items.

    Ratings are reduced to one row per item before the join, so a heavily rated item costs one
    joined row, not one per rating.
    """
    per_item = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("stars"),
        F.count("rating").alias("rated"))
    joined = per_item.join(item_genres(dictionary), "item_id")
    return joined.groupBy("genre").agg(
        F.sum("n").alias("n_ratings"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"))
