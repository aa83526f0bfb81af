"""Near copies of documents by DartMinHash signatures of their weighted shingles.

Hashed darts are thrown at a plane in which each shingle holds a region as wide as its weight. Each
of the signature's coordinates keeps the earliest dart that hits one of the text's regions, so two
texts agree in a coordinate with a chance equal to their weighted similarity. The time depends on
the shingles plus the coordinates, not on their product. Texts that agree in a band of coordinates
are compared exactly, and chains of near copies form a class.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.shared import NEAR, mixed, numbered_shingles, on_workers, spare_name, stored
from tessera.operators.graph import connected_components

# Two texts with similarity 0.8 share a band with a chance of 99.7 %, with 0.9 of all but certainty.
BANDS = 32
BAND_WIDTH = 8
# Members of a bucket, about, that are compared with all of other classes in the third round.
FEW = 4
STEP = np.uint64(0x9E3779B97F4A7C15)


def dart_signature(regions: np.ndarray, size: int = BANDS * BAND_WIDTH) -> np.ndarray:
    """The earliest dart in each of ``size`` coordinates, for regions of weight one given by their hashes.

    Darts hit a region at random times, at a rate of one. They are followed up to a time by which
    every coordinate has most likely one; if not, up to twice that time.
    """
    until = size * (math.log(size) + 2) / len(regions)
    while True:
        # Many darts of each region at once; only regions whose last dart is still in time go on.
        steps = np.arange(1, 2 + int(until), dtype=np.uint64) * STEP
        state, now, thrown = regions, np.zeros(len(regions)), []
        while len(state):
            darts = mixed(state[:, None] + steps)
            waits = -np.log(((darts >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53)
            waits[:, 0] += now
            times = waits.cumsum(axis=1)
            hit = times <= until
            thrown.append((darts[hit], times[hit]))
            state, now = state[hit[:, -1]] + steps[-1], times[hit[:, -1], -1]
        darts, times = (np.concatenate(x) for x in zip(*thrown))
        darts = mixed(darts ^ STEP)[np.argsort(times, kind="stable")[::-1]]
        earliest, reached = np.zeros(size, np.uint64), np.zeros(size, bool)
        coordinates = (darts % np.uint64(size)).astype(np.int64)
        earliest[coordinates], reached[coordinates] = darts, True  # the last one written is the earliest
        if reached.all():
            return earliest
        until *= 2


def band_keys(text: str) -> list[int]:
    """A hash of each band of the text's signature; a text without words has none."""
    regions = numbered_shingles(text)
    if not len(regions):
        return []
    bands = dart_signature(regions).reshape(BANDS, BAND_WIDTH)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in bands.T:
        keys = mixed(keys + column)
    return keys.view(np.int64).tolist()


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two ascending arrays of numbered shingles."""
    common = len(np.intersect1d(a, b))
    return common / (len(a) + len(b) - common)


def text_key() -> Column:
    """A digest that equal texts share; a null text counts as empty."""
    return F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("key")


def _linked(pairs: DataFrame, shingles: DataFrame, near: float) -> DataFrame:
    """The pairs (src, dst) of text keys whose texts are at least as similar as ``near``."""

    @F.pandas_udf("double")
    def exact(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similarity(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")) for x, y in zip(a, b)], dtype=float)

    of = {end: shingles.select(F.col("key").alias(end), F.col("shingles").alias(f"of_{end}")) for end in ("src", "dst")}
    both = stored(pairs.distinct(), "pairs").join(of["src"], "src").join(of["dst"], "dst")
    return both.where(exact("of_src", "of_dst") >= near).select("src", "dst")


def _close_labels(links: DataFrame) -> DataFrame:
    """A linked text (component) for every linked text (id), mostly the same one throughout a class.

    It takes three joins where the whole search for components takes several in each round. Where a
    class keeps more than one label, a few texts are compared that need not be.
    """
    ends = links.union(links.select("dst", "src")).distinct()
    least = ends.groupBy("src").agg(F.least("src", F.min("dst")).alias("component"))
    of_neighbour = least.select(F.col("src").alias("dst"), "component")
    reached = stored(ends.join(of_neighbour, "dst").groupBy("src").agg(F.min("component").alias("component")), "reached")
    onward = reached.select(F.col("src").alias("component"), F.col("component").alias("next"))
    return stored(reached.join(onward, "component").select(F.col("src").alias("id"), F.col("next").alias("component")), "close-labels")


def _unsettled(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of buckets that still hold several labels, with their ``component``."""
    members = buckets.join(labels, F.col("key") == F.col("id"), "left").select(
        "band", "key", "hub", F.coalesce("component", "key").alias("component"))
    several = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                          F.count("*").alias("n")).where("low != high")
    return stored(members.join(stored(several.select("band", "n"), "unsettled-bands"), "band"), "unsettled")


def _sharing_rare_shingles(texts: DataFrame, shingles: DataFrame, near: float) -> DataFrame:
    """Pairs of texts of different classes that may be near copies, none left out.

    With the rarest shingles first, the first one that two texts share has all the others that they
    share behind it, in both. So it counts only where enough are left in either for a similarity of
    ``near``. A passage that many texts hold is not rare, so it does not bring them together, and
    neither do texts with too many shingles of their own.
    """
    @F.pandas_udf("array<long>")
    def listed(packed: pd.Series) -> pd.Series:
        return packed.map(lambda x: np.frombuffer(x, "<u4").astype(np.int64))

    each = stored(texts.join(shingles, "key").select("key", "component", F.explode(listed("shingles")).alias("shingle")), "shingle-rows")
    often = stored(each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "shingle-counts")
    in_text = Window.partitionBy("key")  # as many rows as a text has shingles
    placed = (each.join(often, "shingle", "left").withColumn("place", F.row_number().over(in_text.orderBy(F.coalesce("n", F.lit(1)), "shingle")))
              .withColumn("size", F.count("*").over(in_text)).withColumn("rest", F.col("size") - F.col("place") + 1))
    rounding = 1e-6
    rare = stored(placed.where((F.col("n") > 1) & (F.col("rest") >= near * F.col("size") - rounding))
                  .select("shingle", "key", "component", "size", "rest"), "rare-shingles")
    # Two texts share at least this part of their sizes' sum, so the shorter one shares twice that of its own.
    part = near / (1 + near)
    short, long = rare.where(F.col("rest") >= 2 * part * F.col("size") - rounding).alias("short"), rare.alias("long")
    pairs = short.join(long, (F.col("short.shingle") == F.col("long.shingle")) & (F.col("short.component") != F.col("long.component"))
                       & (F.struct("short.size", "short.key") < F.struct("long.size", "long.key"))
                       & (F.least("short.rest", "long.rest") >= part * (F.col("short.size") + F.col("long.size")) - rounding))
    return pairs.select(F.greatest("short.key", "long.key").alias("src"), F.least("short.key", "long.key").alias("dst"))


def text_classes(docs: DataFrame, near: float = NEAR) -> DataFrame:
    """One row for each row of ``docs``: doc_id, key of its text, and class_id.

    A class holds texts that are equal or linked by similarities of ``near`` or more; its id is the
    least doc_id in it. Equal texts are copies, also empty ones; a null text counts as empty. Texts
    without words have no near copies. A row with a null id takes part by its text.

    Copies are first reduced to one text. In a bucket of texts that share a band, all are compared
    with one of them. Where that leaves several classes, texts that share a rare shingle are compared too.
    """
    on_workers(docs.sparkSession)

    @F.pandas_udf("array<long>")
    def bands(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: band_keys(text or ""))

    rows = stored(docs.select("doc_id", text_key(), bands("text").alias("bands")), "signatures")
    texts = rows.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    keyed = stored(texts.select("key", F.explode("bands").alias("band")), "bands")
    shared = keyed.groupBy("band").agg(F.min("key").alias("hub"), F.count("*").alias("n")).where("n > 1")
    buckets = stored(keyed.join(stored(shared, "shared-bands"), "band"), "buckets")

    @F.pandas_udf("binary")
    def shingled(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: np.unique(numbered_shingles(text) >> np.uint64(32)).astype("<u4").tobytes())

    candidates = buckets.select("key").distinct()
    shingles = stored(docs.select(text_key(), "text").join(candidates.hint("merge"), "key", "left_semi").groupBy("key")
                      .agg(F.first("text").alias("text")).select("key", shingled("text").alias("shingles")), "shingles")

    # One comparison for each text joins most near copies; later ones only run between classes.
    nearest = buckets.where("key != hub").groupBy("key").agg(F.min("hub").alias("dst"))
    links = stored(_linked(nearest.select(F.col("key").alias("src"), "dst"), shingles, near), "links")
    members = _unsettled(buckets, _close_labels(links))
    pairs = members.where("key != hub").select("key", "component", "hub").distinct().join(
        members.select(F.col("key").alias("hub"), F.col("component").alias("other")).distinct(), "hub")
    pairs = pairs.where("component != other").select(F.col("key").alias("src"), F.col("hub").alias("dst"))
    links = stored(links.union(_linked(pairs, shingles, near)), "links")
    # A few more members of each bucket join what is left of large groups of near copies.
    members = _unsettled(buckets, _close_labels(links))
    few = members.where(F.pmod(F.xxhash64("key", "band"), F.col("n")) < FEW).alias("one")
    pairs = few.join(members.alias("other"), (F.col("one.band") == F.col("other.band"))
                     & (F.col("one.component") != F.col("other.component")))
    links = stored(links.union(_linked(pairs.select(F.greatest("one.key", "other.key").alias("src"),
                                                    F.least("one.key", "other.key").alias("dst")), shingles, near)), "links")
    pairs = _sharing_rare_shingles(_unsettled(buckets, _close_labels(links)).select("key", "component").distinct(), shingles, near)
    links = stored(links.union(_linked(pairs, shingles, near)), "links")
    ends = links.select(F.col("src").alias("id")).union(links.select("dst"))
    labels = stored(connected_components(links, ends), "classes")

    classed = texts.select("key", "first_id").join(labels, F.col("key") == F.col("id"), "left").select(
        "key", "first_id", F.coalesce("component", "key").alias("component"))
    classed = stored(classed, "text-classes")
    least = stored(classed.groupBy("component").agg(F.min("first_id").alias("class_id")), "class-ids")
    by_text = stored(classed.join(least, "component").select("key", "class_id"), "class-of-text")
    return rows.select("doc_id", "key").join(by_text, "key").select("doc_id", "key", "class_id")


def without_near_copies(docs: DataFrame, near: float = NEAR) -> DataFrame:
    """``docs`` with one document of each class: the one with the least id.

    Rows that repeat an id and its text count as one document and stay together. All columns stay.
    """
    of, text = spare_name(docs, "gone_id"), spare_name(docs, "gone_key")
    gone = (text_classes(docs, near).where(~F.col("doc_id").eqNullSafe(F.col("class_id")))
            .select(F.col("doc_id").alias(of), F.col("key").alias(text)).distinct())
    same = F.col(of).eqNullSafe(docs.doc_id) & (F.col(text) == F.unhex(F.md5(F.coalesce(docs.text, F.lit("")))))
    return docs.join(gone.hint("merge"), same, "left_anti")  # what goes grows with the documents


def near_copy_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near copies of every document, and whether the document stands for it."""
    classes = text_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return classes.select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))
