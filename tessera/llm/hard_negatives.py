"""Hard negatives for contrastive training: vectors of other labels that come close to an anchor's positives.

Vectors lie in buckets of one label and similar length. A bucket is skipped where even its longest
vector can't reach an anchor's threshold. Otherwise the threshold leaves a range of values for each
coordinate. The ranges of the coordinates in which the anchor is strongest are looked up in sorted
lists and intersected, and only the vectors in all of them are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.shared import on_workers, stored

POSITIVES, NEGATIVES = 5, 10
# A negative's score lies between these percentages of the positive's.
LOW, HIGH = 30, 90
# Vectors in a bucket, and anchors that are compared with it at a time.
BUCKET, GROUP = 2048, 512
# Components of the anchors in one pass over all vectors; more anchors take several passes.
PASS_COMPONENTS = 4_000_000
# Coordinates whose ranges are looked up for each anchor.
FOCUS = 4
# Where the shortest range holds a larger part of the bucket, all of it is compared at once.
FEW = 0.25
NONE = -2**62

HARD_NEGATIVES_SQL = f"""
WITH vectors AS (SELECT vec_id, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END AS label,
                        list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
                 FROM embeddings WHERE label IS NOT NULL AND embedding IS NOT NULL
                 AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
  scores AS (SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS same, list_dot_product(a.v, b.v)::BIGINT AS score
             FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id WHERE a.vec_id % 100 = 0),
  positives AS (SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scores WHERE same
                QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= {POSITIVES})
SELECT anchor_id, positive_id, row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scores USING (anchor_id)
WHERE NOT same AND {LOW} * positive_score <= 100 * score AND 100 * score <= {HIGH} * positive_score QUALIFY rank <= {NEGATIVES}
"""


class Bucket:
    """Vectors of one label and similar length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        lengths = np.sqrt((vectors.astype(np.float64)**2).sum(axis=1))
        self.longest = lengths.max()
        self.unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.listed = None

    def near(self, query: np.ndarray, length: float, least: float) -> np.ndarray | None:
        """Rows that may score ``least`` or more with ``query``; None if the ranges hold much of the bucket."""
        if least <= 0:
            return None
        if self.listed is None:
            self.listed = np.argsort(self.unit, axis=0)
            self.sorted = np.take_along_axis(self.unit, self.listed, axis=0)
        # All near enough lie within an angle of the query, so each coordinate's angle is known within it too.
        within = np.arccos(min(1.0, least / (length * self.longest)))
        focus = np.argsort(-np.abs(query))[:FOCUS]
        angle = np.arccos(np.clip(query[focus] / length, -1, 1))
        low, high = np.cos(np.minimum(angle + within, np.pi)) - 1e-9, np.cos(np.maximum(angle - within, 0)) + 1e-9
        places = [(np.searchsorted(self.sorted[:, f], a), np.searchsorted(self.sorted[:, f], b, "right")) for f, a, b in zip(focus, low, high)]
        shortest = min(range(len(focus)), key=lambda i: places[i][1] - places[i][0])
        start, end = places[shortest]
        if end - start > FEW * len(self.ids):
            return None
        rows = self.listed[start:end, focus[shortest]]
        return rows[((self.unit[rows][:, focus] >= low) & (self.unit[rows][:, focus] <= high)).all(axis=1)]


@dataclass
class Anchors:
    """Anchors with ``low`` and ``high`` for each of their searches: the scores that count, one column a search."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Best:
    """The ``k`` best vectors found so far in each search; ties go to the smaller id."""

    def __init__(self, anchors: Anchors, k: int):
        self.anchors, self.k = anchors, k
        self.lengths = np.sqrt((anchors.vectors.astype(np.float64)**2).sum(axis=1))
        self.scores = np.full((*anchors.low.shape, k), NONE)
        self.ids = np.full(self.scores.shape, np.iinfo(np.int64).max)

    def least(self, some: np.ndarray) -> np.ndarray:
        """The scores from which a vector changes the searches of some anchors."""
        return np.maximum(self.anchors.low[some], self.scores[some, :, -1])

    def visit(self, bucket: Bucket, some: np.ndarray) -> None:
        """Compare some anchors with a bucket."""
        least = np.where(self.anchors.low[some] <= self.anchors.high[some], self.least(some), -NONE).min(axis=1)
        some, least = (x[least <= self.lengths[some] * bucket.longest * (1 + 1e-9)] for x in (some, least))
        near = [bucket.near(self.anchors.vectors[a], self.lengths[a], t) for a, t in zip(some, least)]
        whole = np.array([rows is None for rows in near], dtype=bool)
        if whole.any():
            scores = bucket.vectors @ self.anchors.vectors[some[whole]].T
            self._add(bucket, some[whole], scores)
        for a, rows in zip(some[~whole], (rows for rows in near if rows is not None)):
            if len(rows):
                self._add(bucket, np.array([a]), (bucket.vectors[rows] @ self.anchors.vectors[a])[:, None], rows)

    def _add(self, bucket: Bucket, some: np.ndarray, scores: np.ndarray, rows: np.ndarray | None = None) -> None:
        """Take in the scores of a bucket's rows (all if None), one column for each anchor."""
        ids = bucket.ids if rows is None else bucket.ids[rows]
        for search in range(self.scores.shape[1]):
            least, high = self.least(some)[:, search], self.anchors.high[some, search]
            fits = (scores >= least) & (scores <= high) & (ids[:, None] != self.anchors.ids[some])
            if np.count_nonzero(fits) > 4 * self.k * len(some) and len(ids) > self.k:
                fits &= scores >= np.partition(np.where(fits, scores, NONE), -self.k, axis=0)[-self.k]
            row, column = np.nonzero(fits)
            if not len(row):
                continue
            changed = np.unique(column)
            held = some[changed]
            of = np.append(column, np.repeat(changed, self.k))
            found = np.append(ids[row], self.ids[held, search]), np.append(scores[row, column].astype(np.int64), self.scores[held, search])
            order = np.lexsort((found[0], -found[1], of))
            first = order[np.searchsorted(of[order], changed)[:, None] + np.arange(self.k)]
            self.ids[held, search], self.scores[held, search] = found[0][first], found[1][first]


def _searched(buckets: DataFrame, anchors: Anchors, k: int, same_label: bool) -> DataFrame:
    """(anchor, search, vec_id, score): each search's ``k`` best among the vectors of the anchor's label, or of all others."""
    shared = buckets.sparkSession.sparkContext.broadcast(anchors)  # at most PASS_COMPONENTS

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        best = Best(anchors, k)
        for batch in batches:
            ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            vectors = batch.column("vector").flatten().to_numpy().reshape(len(ids), -1)
            vectors = vectors.astype(anchors.vectors.dtype)
            cuts = np.union1d(np.flatnonzero(np.diff(labels)) + 1, np.arange(0, len(ids) + 1, BUCKET))
            for start, end in zip(cuts, np.append(cuts[1:], len(ids))):
                if start == end:
                    continue
                bucket = Bucket(ids[start:end], vectors[start:end])
                some = np.flatnonzero((anchors.labels == labels[start]) == same_label)
                for place in range(0, len(some), GROUP):
                    best.visit(bucket, some[place:place + GROUP])
        anchor, search, nth = np.nonzero(best.scores != NONE)
        columns = [anchor.astype(np.int32), search.astype(np.int32), best.ids[anchor, search, nth], best.scores[anchor, search, nth]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "search", "vec_id", "score"])

    found = buckets.mapInArrow(search, "anchor int, search int, vec_id long, score long")
    in_order = Window.partitionBy("anchor", "search").orderBy(F.desc("score"), "vec_id")  # k rows from each task
    return found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low: int = LOW, high: int = HIGH) -> DataFrame:
    """The best negatives for each anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has vec_id, label and vector (whole numbers); ``is_anchor`` chooses the anchors among
    them. A score is the inner product with the anchor. An anchor's positives are the best others of
    its label. Its negatives have another label and ``low`` to ``high`` per cent of the positive's score.
    Equal scores go by ascending vec_id. Rows with a null take no part, and shorter vectors
    count as filled up with zeros. Of anchors with the same vec_id one counts; other rows that repeat an id count each.
    Scores must fit in 62 bits.
    """
    spark = on_workers(vectors.sparkSession)
    whole = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"),
                           F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).dropna()
    rows = stored(whole.where(~F.exists("vector", lambda x: x.isNull())), "vectors")
    width, largest, n_anchors = rows.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs))), F.count_if("is_anchor")).first()
    width, largest = max(width or 0, 1), largest or 0
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    buckets = stored(rows.select("vec_id", "label", filled.alias("vector"), (-length).alias("shorter"))
                     .repartitionByRange("label", "shorter", "vec_id").sortWithinPartitions("label", "shorter", "vec_id")
                     .drop("shorter"), "buckets")
    # Doubles multiply faster, and exactly as long as no sum passes 2**53.
    kind = np.float64 if largest**2 * width < 2**53 else np.int64
    passes = -(-n_anchors * width // PASS_COMPONENTS)
    chosen = rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", filled.alias("vector"))).alias("row"))
    result = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for i in range(passes):
        part = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).select("vec_id", "row.*").toPandas()
        if not len(part):
            continue
        each = part.vec_id.to_numpy(), part.label.to_numpy(), np.stack(part.vector).astype(kind)
        any_score = np.full((len(part), 1), NONE + 1)
        near = _searched(buckets, Anchors(*each, any_score, -any_score), positives, True).toPandas()
        # A search for each positive; those that an anchor lacks have no score that fits.
        lows, highs, found = (np.full((len(part), positives), x) for x in (1, 0, 0))
        at = near.anchor, near["rank"] - 1
        lows[at], highs[at], found[at] = -(-low * near.score // 100), high * near.score // 100, near.vec_id
        of = spark.createDataFrame(near.assign(anchor_id=each[0][near.anchor], search=near["rank"] - 1)[
            ["anchor", "search", "anchor_id", "vec_id", "score"]].rename(columns={"vec_id": "positive_id", "score": "positive_score"}),
            "anchor int, search int, anchor_id long, positive_id long, positive_score long")
        far = _searched(buckets, Anchors(*each, lows, highs), negatives, False).join(F.broadcast(of), ["anchor", "search"])
        result = result.unionByName(far.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                                               "positive_score", F.col("score").alias("negative_score")))
    return result


def embedding_hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, under whole-number components and partly shifted labels.

    A seventh of the labels are moved to the next one, so close vectors with different labels do occur.
    """
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.where(finite).select("vec_id", label.alias("label"),
                                        F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
