"""Recommendations from star reviews: what readers like as vectors, and the books that suit each reader."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.common import reliable_checkpoint

RANK, ROUNDS, PENALTY, SEED = 12, 12, 0.15, 5
# So many reviews with the usual stars are added to each book and reader, which tames those with few.
USUAL = 5.0


@dataclass
class Tastes:
    """Stars expected from a reader for a book: ``mean``, plus the two rows' ``extra``, plus the product of their ``taste``."""

    mean: float
    readers: DataFrame
    books: DataFrame

    def expected(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` of known readers and books with ``expected`` stars."""
        reader, book = (side.select(key, F.col("extra").alias(f"{key}_extra"), F.col("taste").alias(f"{key}_taste"))
                        for side, key in ((self.readers, "reader_id"), (self.books, "book_id")))
        product = F.aggregate(F.zip_with("reader_id_taste", "book_id_taste", lambda x, y: x.cast("double") * y), F.lit(0.0), lambda a, x: a + x)
        return pairs.join(reader, "reader_id").join(book, "book_id").select(
            *pairs.columns, (F.lit(self.mean) + F.col("reader_id_extra") + F.col("book_id_extra") + product).alias("expected"))


def _numbered(ids: DataFrame, name: str) -> DataFrame:
    """Number distinct ids from 0, as factorisation takes 32-bit numbers only. No task sees more than one partition."""
    (key,) = ids.columns
    placed = reliable_checkpoint(ids.distinct().withColumn("part", F.spark_partition_id()))
    sizes = sorted((r["part"], r["count"]) for r in placed.groupBy("part").count().collect())
    before = ids.sparkSession.createDataFrame(
        [(part, sum(n for _, n in sizes[:i])) for i, (part, _) in enumerate(sizes)], "part int, before long")
    place = F.row_number().over(Window.partitionBy("part").orderBy(key))
    return reliable_checkpoint(placed.join(F.broadcast(before), "part").select(key, (place - 1 + F.col("before")).cast("int").alias(name)))


def fit_tastes(reviews: DataFrame) -> Tastes:
    """Learn tastes from ``reviews`` (reader_id, book_id, stars); a reader's repeated reviews of a book count by their mean.

    First come a book's and a reader's usual distance from the mean, then alternating least squares on what these leave over.
    """
    stars = reliable_checkpoint(reviews.dropna(subset=["reader_id", "book_id", "stars"])
                                .groupBy("reader_id", "book_id").agg(F.avg("stars").alias("stars")))
    mean = stars.agg(F.avg("stars")).first()[0] or 0.0

    def extra(rows: DataFrame, key: str) -> DataFrame:
        return reliable_checkpoint(rows.groupBy(key).agg((F.sum("rest") / (F.count("*") + USUAL)).alias("extra")))

    rest = stars.withColumn("rest", F.col("stars") - mean)
    books = extra(rest, "book_id")
    rest = rest.join(books, "book_id").withColumn("rest", F.col("rest") - F.col("extra")).drop("extra")
    readers = extra(rest, "reader_id")
    rest = rest.join(readers, "reader_id").withColumn("rest", F.col("rest") - F.col("extra"))
    reader_numbers, book_numbers = _numbered(stars.select("reader_id"), "reader"), _numbered(stars.select("book_id"), "book")
    rows = reliable_checkpoint(rest.join(reader_numbers, "reader_id").join(book_numbers, "book_id").select("reader", "book", "rest"))
    if rows.isEmpty():
        taste = F.array().cast("array<float>").alias("taste")
        return Tastes(mean, readers.select("*", taste), books.select("*", taste))
    model = ALS(rank=RANK, maxIter=ROUNDS, regParam=PENALTY, userCol="reader", itemCol="book", ratingCol="rest", seed=SEED).fit(rows)
    sides = [reliable_checkpoint(side.join(numbers, key).join(factors.select(F.col("id").alias(number), F.col("features").alias("taste")), number).drop(number))
             for side, numbers, factors, key, number in ((readers, reader_numbers, model.userFactors, "reader_id", "reader"),
                                                         (books, book_numbers, model.itemFactors, "book_id", "book"))]
    return Tastes(mean, *sides)


def best_unread(tastes: Tastes, read: DataFrame, k: int) -> DataFrame:
    """reader_id, rank, book_id and score: for each reader the ``k`` books with most expected stars but those in ``read``.

    All books are held by every task, so this is for a catalogue of up to some 100,000. Equal scores go by book_id.
    """
    spark = read.sparkSession
    books = tastes.books.orderBy("book_id").toPandas()
    shared = spark.sparkContext.broadcast((books.book_id.to_numpy(), books.extra.to_numpy(), np.array(books.taste.tolist(), dtype=float)))

    def chosen(extra: pd.Series, taste: pd.Series, seen: pd.Series) -> pd.Series:
        ids, extras, factors = shared.value
        rows = []
        for own, factor, known in zip(extra, taste, seen):
            scores = tastes_mean + own + extras + factors @ factor
            if known is not None:
                scores[np.isin(ids, known)] = -np.inf
            first = np.argsort(-scores, kind="stable")[:k]
            rows.append([{"book_id": int(ids[i]), "score": float(scores[i])} for i in first if scores[i] > -np.inf])
        return pd.Series(rows, dtype=object)

    tastes_mean = tastes.mean
    listed = F.pandas_udf(chosen, "array<struct<book_id: long, score: double>>")
    known = read.groupBy("reader_id").agg(F.collect_set("book_id").alias("seen"))  # at most all books
    best = tastes.readers.join(known, "reader_id", "left").select("reader_id", F.posexplode(listed("extra", "taste", "seen")).alias("place", "book"))
    return best.select("reader_id", (F.col("place") + 1).alias("rank"), "book.book_id", "book.score")
