"""Book recommendations from readers' star reviews."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.recommend import Tastes, best_unread, fit_tastes
from tessera.session import prepare
from tessera.sources.tables import read_table

log = logging.getLogger(__name__)

# Reviews from this time on are kept for judging the recommendations.
LEARNED_UNTIL = "2026-03-25 00:00:00"
RECOMMENDED = 10


def star_error(tastes: Tastes, later: DataFrame) -> float | None:
    """Root of the mean squared difference between expected and given stars, over known readers and books."""
    rows = tastes.expected(later.dropna(subset=["stars"]).select("reader_id", "book_id", "stars"))
    return rows.agg(F.sqrt(F.avg(F.pow(F.col("expected") - F.col("stars"), 2)))).first()[0]


def book_recommendations(spark: SparkSession, data_dir: str, until: str = LEARNED_UNTIL, k: int = RECOMMENDED) -> DataFrame:
    """The ``k`` books that each reader would rate highest among those not reviewed before ``until``.

    Only earlier reviews are learned from. The error of the expected stars on the later ones is logged.
    """
    prepare(spark)
    reviews = read_table(spark, data_dir, "reviews")
    early = F.col("reviewed_at") < F.lit(until).cast("timestamp")
    before = reviews.where(early)
    tastes = fit_tastes(before)
    log.info("book_recommendations: error of %s stars on later reviews", star_error(tastes, reviews.where(~early)))
    return best_unread(tastes, before.select("reader_id", "book_id"), k)
