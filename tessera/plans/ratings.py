"""Popularity jobs over the rating log and the title catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ranking as R
from tessera.operators.logs import approx_distinct_by
from tessera.operators.similar import most_similar
from tessera.session import prepare
from tessera.sources.tables import read_table


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "ratings")


def item_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating events per item, known to the catalogue or not; the rating value is not read."""
    return R.count_by_key(_ratings(spark, data_dir).select("item_id"), "item_id")


def title_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current (title, genres) per item id; later catalogue rows win."""
    return R.title_dictionary(read_table(spark, data_dir, "titles"))


def top_rated_items_lookup(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most rated items, limited first, then labelled from the dictionary.

    An item the catalogue does not know keeps its place with a null title.
    """
    counts = item_rating_counts(spark, data_dir)
    top = R.top_k(counts, k, F.desc("n"), F.asc("item_id"))
    labelled = R.label_top_items(top, title_dictionary(spark, data_dir))
    return labelled.select("item_id", "n", "title")


def top_rated_items_named(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Counts joined to every named catalogue row first, then the ``k`` most rated rows.

    The counts are exposed to SQL as the view ``item_rating_counts``; the join and top-k are
    one SQL statement over it.
    """
    item_rating_counts(spark, data_dir).createOrReplaceTempView("item_rating_counts")
    read_table(spark, data_dir, "titles").createOrReplaceTempView("catalogue_titles")
    return spark.sql(f"""
        SELECT c.item_id, c.n, t.title
        FROM item_rating_counts c JOIN catalogue_titles t
          ON c.item_id = t.item_id AND t.title IS NOT NULL
        ORDER BY c.n DESC, c.item_id, t.title
        LIMIT {int(k)}""")


def rating_counts_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows and mean stars per genre of each rated item's current catalogue row."""
    dictionary = title_dictionary(spark, data_dir)
    return R.rating_counts_by_genre(_ratings(spark, data_dir), dictionary)


def approx_distinct_raters_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per item."""
    return approx_distinct_by(_ratings(spark, data_dir), "item_id", "user_id", "approx_raters")


def also_liked_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` items whose fans overlap most with each item's own, with their titles; four stars make a fan."""
    likes = _ratings(spark, data_dir).where(F.col("rating") >= 4)
    titles = title_dictionary(spark, data_dir).select(F.col("item_id").alias("similar_id"), F.col("title").alias("similar_title"))
    return most_similar(likes, k).join(titles, "similar_id", "left").select(
        "item_id", "rank", "similar_id", "common", "similarity", "similar_title")


ITEM_RATING_COUNTS_SQL = """
SELECT item_id, CAST(count(*) AS BIGINT) AS n FROM ratings GROUP BY item_id
"""

TITLE_DICTIONARY_SQL = """
SELECT item_id, latest.title AS title, latest.genres AS genres FROM (
  SELECT item_id, arg_max({'title': title, 'genres': genres}, line_no) AS latest
  FROM titles WHERE title IS NOT NULL GROUP BY item_id)
"""

TOP_RATED_ITEMS_LOOKUP_SQL = f"""
WITH top AS (SELECT * FROM ({ITEM_RATING_COUNTS_SQL}) ORDER BY n DESC, item_id LIMIT 10)
SELECT top.item_id, top.n, d.title FROM top LEFT JOIN ({TITLE_DICTIONARY_SQL}) d USING (item_id)
"""

TOP_RATED_ITEMS_NAMED_SQL = f"""
SELECT c.item_id, c.n, t.title
FROM ({ITEM_RATING_COUNTS_SQL}) c JOIN titles t ON c.item_id = t.item_id AND t.title IS NOT NULL
ORDER BY c.n DESC, c.item_id, t.title LIMIT 15
"""

RATING_COUNTS_BY_GENRE_SQL = f"""
WITH g AS (
  SELECT DISTINCT item_id, unnest(string_split(genres, '|')) AS genre
  FROM ({TITLE_DICTIONARY_SQL}) WHERE genres IS NOT NULL)
SELECT genre, CAST(count(*) AS BIGINT) AS n_ratings, avg(rating) AS avg_rating
FROM ratings r JOIN g ON r.item_id = g.item_id
WHERE genre <> ''
GROUP BY genre
"""

ALSO_LIKED_ITEMS_SQL = f"""
WITH likes AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE rating >= 4),
fans AS (SELECT item_id, count(*) AS n FROM likes GROUP BY item_id),
pairs AS (SELECT a.item_id, b.item_id AS similar_id, count(*) AS common
          FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL),
alike AS (SELECT p.*, common / (f.n + g.n - common) AS similarity
          FROM pairs p JOIN fans f USING (item_id) JOIN fans g ON g.item_id = similar_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, common DESC, similar_id) AS INT) AS rank FROM alike)
SELECT r.item_id, rank, similar_id, common, similarity, title AS similar_title
FROM ranked r LEFT JOIN ({TITLE_DICTIONARY_SQL}) d ON d.item_id = similar_id WHERE rank <= 10
"""
