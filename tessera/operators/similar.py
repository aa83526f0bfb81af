"""Items that share most of their fans, exactly, with bounds that leave out pairs which can't matter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.common import reliable_checkpoint

# Users who like at most so many items are counted first; their pairs give the floors for everybody's.
FEW_LIKES = 50
ROUNDING = 1e-12
# Items of a user that one task pairs with all the others.
PAIRED_AT_ONCE = 200


def _pairs(likes: DataFrame) -> DataFrame:
    """(a, b, fans, floor, common): a row for each user and pair a < b of the user's items that can reach a floor of the two.

    ``fans`` adds up both items' fans, ``floor`` is the lesser of their floors. A user with many likes would hold
    up one task, so the items on one side are dealt over parts, each of which gets the whole other side.
    """
    n = int(likes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = F.ceil(F.col("likes") / PAIRED_AT_ONCE)
    one = likes.select("user_id", F.pmod(F.xxhash64("item_id"), parts).alias("part"), F.struct("item_id", "fans", "floor").alias("a"))
    other = likes.select("user_id", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("part"),
                         F.struct("item_id", "fans", "floor").alias("b"))
    # So few rows make so many pairs that Spark would put them all into a few tasks.
    one, other = (side.repartition(n, "user_id", "part") for side in (one, other))
    # However many fans two items share, they are no more alike than the ratio of their numbers of fans.
    possible = F.least("a.fans", "b.fans") / F.greatest("a.fans", "b.fans") >= F.least("a.floor", "b.floor") - ROUNDING
    return one.join(other, ["user_id", "part"]).where((F.col("a.item_id") < F.col("b.item_id")) & possible).select(
        F.col("a.item_id").alias("a"), F.col("b.item_id").alias("b"), (F.col("a.fans") + F.col("b.fans")).alias("fans"),
        F.least("a.floor", "b.floor").alias("floor"), F.lit(1).cast("bigint").alias("common"))


def _alike(pairs: DataFrame) -> DataFrame:
    """(item_id, similar_id, common, similarity) for both directions of each pair that reaches the floor of one of the two."""
    counted = (pairs.groupBy("a", "b", "fans", "floor").agg(F.sum("common").alias("common"))
               .withColumn("similarity", F.col("common") / (F.col("fans") - F.col("common")))
               .where(F.col("similarity") >= F.col("floor") - ROUNDING))
    ends = F.explode(F.array(*[F.struct(F.col(x).alias("item_id"), F.col(y).alias("similar_id")) for x, y in ("ab", "ba")]))
    return counted.select(ends.alias("ends"), "common", "similarity").select("ends.*", "common", "similarity")


def _best(rows: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("similarity"), F.desc("common"), "similar_id")  # at most all items
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def most_similar(likes: DataFrame, k: int = 10, few: int = FEW_LIKES) -> DataFrame:
    """For each item the ``k`` others whose fans overlap most with its own: item_id, rank, similar_id, common, similarity.

    ``likes`` has user_id and item_id; rows with a null don't count, repeated ones count once. Similarity is the
    share of common fans among the fans of either. Ties go to more common fans, then to the smaller id.

    Only pairs that can be among the best are counted. Each item has a floor, which its k-th best similarity
    reaches for sure: it shares a fan with the k least liked other items of any of its fans. Users with few
    likes are counted first, which raises the floors for the count over all users.
    """
    likes = reliable_checkpoint(likes.select("user_id", "item_id").dropna().distinct())
    fans = likes.groupBy("item_id").agg(F.count("*").alias("fans"))
    users = likes.groupBy("user_id").agg(F.count("*").alias("likes"))
    sized = reliable_checkpoint(likes.join(users, "user_id").join(fans, "item_id"))
    by_fans = Window.partitionBy("user_id").orderBy("fans", "item_id")  # at most all items
    least_liked = (sized.withColumn("place", F.row_number().over(by_fans)).where(F.col("place") == k + 1)
                   .select("user_id", F.col("fans").alias("most")))
    floors = sized.join(least_liked, "user_id").groupBy("item_id").agg(F.max(1 / (F.col("fans") + F.col("most") - 1)).alias("floor"))
    sized = reliable_checkpoint(sized.join(floors, "item_id", "left").withColumn("floor", F.coalesce("floor", F.lit(0.0))))
    among_few = _best(_alike(_pairs(sized.where(F.col("likes") <= few))), k).where(F.col("rank") == k)
    higher = reliable_checkpoint(among_few.select("item_id", F.col("similarity").alias("higher")))
    sized = reliable_checkpoint(sized.join(higher, "item_id", "left").withColumn("floor", F.greatest("floor", "higher")))
    return _best(_alike(_pairs(sized)), k).select("item_id", "rank", "similar_id", "common", "similarity")
