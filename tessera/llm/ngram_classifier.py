"""Text quality by a logistic regression on hashed words and word pairs.

The model is learned with follow-the-regularised-leader updates: each feature has its own step, which
shrinks as the feature is seen, and weights that stay near zero are zero. Parts of the labelled
texts are learned from side by side; after each round their states are averaged, feature by feature,
over the parts that saw the feature.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import mixed, on_workers, stored

# Features are hashed to so many bits; the last weight is that of a text as such.
BITS = 18
FEATURES = 2**BITS + 1
ROUNDS = 4
# Labelled texts that are learned from at most. More change little, and their number must not grow with the corpus.
EXAMPLES = 20_000
# Features of the texts that one task learns from, about.
PART = 4_000_000
# Steps, and penalties that draw weights to zero.
ALPHA, BETA, L1, L2 = 10.0, 1.0, 0.02, 0.01
# Characters of the texts that are hashed at a time.
PORTION = 4_000_000
# Marks count apart from the words that they touch.
WORD = re.compile(r"\w+|[^\w\s]+")


def _portions(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in order, so many at a time that memory stays level; null counts as empty."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= PORTION:
            yield held
            held, size = [], 0
    if held:
        yield held


def hashed(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Place in ``texts`` and feature number of every word and pair of words, text by text."""
    words = [WORD.findall(text) for text in texts]
    of = np.repeat(np.arange(len(texts)), [len(found) for found in words])
    flat = np.array([*chain.from_iterable(words)], dtype=object)
    one = pd.util.hash_array(flat, categorize=False) if len(flat) else np.empty(0, np.uint64)
    within = of[1:] == of[:-1]
    two = (mixed(one[:-1]) + one[1:])[within]
    column = (np.concatenate([mixed(one), mixed(two)]) >> np.uint64(64 - BITS)).astype(np.int64)
    of = np.concatenate([of, of[1:][within]])
    order = np.argsort(of, kind="stable")
    return of[order], column[order]


def features(of: np.ndarray, column: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, feature and value of each distinct feature of ``n`` texts, text by text.

    The values of a text's words and pairs form a vector of length one; besides, every text has one feature in common.
    """
    found, times = np.unique(np.append(of, np.arange(n)) * FEATURES + np.append(column, np.full(n, FEATURES - 1)), return_counts=True)
    of, column = found // FEATURES, found % FEATURES
    own, value = column < FEATURES - 1, 1 + np.log(times)
    return of, column, np.where(own, value / np.sqrt(np.maximum(np.bincount(of, own * value**2, n), 1))[of], 1.0)


def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The weights that the state of some features stands for."""
    return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def probability(score: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def learn(z: np.ndarray, n: np.ndarray, column: np.ndarray, value: np.ndarray, label: int) -> None:
    """Update the state ``z`` and ``n`` by one text."""
    old, seen = z[column], n[column]
    weight = weights(old, seen)
    gradient = (probability(weight @ value) - label) * value
    more = seen + gradient**2
    z[column], n[column] = old + gradient - (np.sqrt(more) - np.sqrt(seen)) / ALPHA * weight, more


def fit(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES, rounds: int = ROUNDS) -> np.ndarray:
    """Weights by feature, learned from at most ``examples`` documents that ``labels`` names.

    ``labels`` has doc_id and label (0 or 1); null ids and labels are left out, of repeated ids the
    greatest label counts, and of documents that repeat an id one. The sample takes the ids with the least
    hashes, so it is the same in each run. Without labelled documents all weights are zero.
    """
    spark = on_workers(docs.sparkSession)
    labels = (labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))

    @F.pandas_udf("array<int>")
    def columns(texts: pd.Series) -> pd.Series:
        rows = []
        for portion in _portions(texts):
            of, column = hashed(portion)
            rows += np.split(column.astype(np.int32), np.searchsorted(of, np.arange(1, len(portion))))
        return pd.Series(rows, dtype=object)

    labelled = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("doc_id", "label", columns("text").alias("columns"))
    chosen = stored(labelled.groupBy("doc_id").agg(F.max("label").alias("label"), F.min("columns").alias("columns")), "examples")
    found = chosen.agg(F.sum(F.size("columns") + 1)).first()[0] or 0
    parts = -(-found // PART)
    placed = chosen.withColumns({"place": F.xxhash64("doc_id"), "part": F.pmod(F.hash("doc_id"), F.lit(max(parts, 1)))})
    z, n = np.zeros(FEATURES), np.zeros(FEATURES)
    for _ in range(rounds if parts else 0):
        shared = spark.sparkContext.broadcast((z, n))  # as many numbers as there are features

        def learned(part: pd.DataFrame) -> pd.DataFrame:
            z, n = (state.copy() for state in shared.value)
            part = part.sort_values("place")
            occurrences = np.repeat(np.arange(len(part)), part["columns"].map(len)), np.concatenate([*part["columns"]])
            of, column, value = features(*occurrences, len(part))
            ends = np.searchsorted(of, np.arange(1, len(part)))
            for at, x, label in zip(np.split(column, ends), np.split(value, ends), part.label):
                learn(z, n, at, x, label)
            seen = np.flatnonzero(n != shared.value[1])
            return pd.DataFrame({"feature": seen, "z": z[seen], "n": n[seen]})

        merged = (placed.groupBy("part").applyInPandas(learned, "feature int, z double, n double")
                  .groupBy("feature").agg(F.avg("z").alias("z"), F.avg("n").alias("n")).toPandas())
        z[merged.feature], n[merged.feature] = merged.z, merged.n
    return weights(z, n)


def scored(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """doc_id and ``score``, the probability of label 1, for every row; null and empty texts count as texts without words."""
    shared = on_workers(docs.sparkSession).sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = []
        for portion in _portions(texts):
            of, column, value = features(*hashed(portion), len(portion))
            sums.append(np.bincount(of, shared.value[column] * value, len(portion)))
        return pd.Series(probability(np.concatenate(sums)) if sums else [], dtype=float)

    return docs.select("doc_id", score("text").alias("score"))


def rated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learned from labelled documents outside the held-out fifth.

    Few documents are bad and a good one lost costs more than a bad one kept, so 0.3 is enough to count as good.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return scored(docs, fit(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
