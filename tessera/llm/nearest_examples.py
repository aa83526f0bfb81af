"""Toxicity by the nearest labelled examples, under the exact cosine of weighted TF-IDF vectors.

Examples are kept in an inverted index that is divided into blocks of similar examples. A block's
largest weight for each term bounds the cosine that any of its examples can reach, so blocks that
cannot hold one of the nearest examples are skipped, and the nearest are exact all the same.
Terms that tell the classes apart weigh more than their TF-IDF alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import on_workers

# Labelled rows of each class that serve as examples.
EXAMPLES = 1000
# Chi-square from which the beginning of a word is a term of its own (one chance in 10,000).
TELLING = 15.1
NEAREST = 25
# Examples in a block, and the blocks that are searched before others are ruled out.
BLOCK = 64
FIRST_BLOCKS = 2
WORD = re.compile(r"\w+")
# Besides all words, those of their beginnings are terms that tell the classes apart, so that forms of a word count together.
STARTS = (3, 5, 7)


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def starts_of(word: str) -> list[str]:
    return [word[:n] + "*" for n in STARTS if len(word) > n]


class Vocabulary:
    """The examples' terms, numbered: all their words, and beginnings of words."""

    def __init__(self, words: list[str], starts: list[str]):
        self.column = {term: i for i, term in enumerate([*words, *starts])}
        # Few words begin like one of these, so most need no closer look.
        self.heads = {start[:min(STARTS)] for start in starts}

    def __len__(self) -> int:
        return len(self.column)

    def terms(self, words: list[str]) -> list[str]:
        """A text's words, and each word's beginnings that are terms."""
        heads, short = self.heads, min(STARTS)
        return words + [start for word in words if word[:short] in heads for start in starts_of(word) if start in self.column]

    def count(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The columns of a text's terms and how often each occurs; words of no example are left out."""
        found = Counter(self.terms(words_of(text)))
        columns = np.fromiter(map(self.column.get, found, repeat(-1)), np.int64, len(found))
        n = np.fromiter(found.values(), np.int64, len(found))
        return columns[columns >= 0], n[columns >= 0]


def chi_square(terms: list[Iterable[str]], labels: np.ndarray) -> dict[str, float]:
    """How unevenly the examples with each term divide between the labels; 0 for a term of fewer than five examples."""
    held = [Counter(chain.from_iterable(found for found, of in zip(terms, labels) if of == label)) for label in (0, 1)]
    names = list(held[0] | held[1])
    zero, one = (np.array([by_term[name] for name in names], float) for by_term in held)
    every, ones = len(labels), (labels == 1).sum()
    odd = one * (every - ones - zero) - zero * (ones - one)
    spread = (one + zero) * (every - one - zero) * ones * (every - ones)
    chi = np.divide(every * odd**2, spread, out=np.zeros(len(names)), where=(spread > 0) & (one + zero >= 5))
    return dict(zip(names, chi.tolist()))


def within(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of several ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def chained(example: np.ndarray, term: np.ndarray, value: np.ndarray, n_examples: int, n_terms: int) -> np.ndarray:
    """An order of the examples in which each is followed by the most similar one that is left."""
    by_term = np.argsort(term, kind="stable")
    places = np.searchsorted(term[by_term], np.arange(n_terms + 1))
    held = np.searchsorted(example, np.arange(n_examples + 1))
    left, order = np.ones(n_examples, bool), np.zeros(n_examples, np.int64)
    for i in range(1, n_examples):
        last = order[i - 1]
        left[last] = False
        own = slice(held[last], held[last + 1])
        sizes = places[term[own] + 1] - places[term[own]]
        posting = by_term[within(places[term[own]], sizes)]
        cosine = np.bincount(example[posting], value[posting] * np.repeat(value[own], sizes), n_examples)
        order[i] = np.where(left, cosine, -1).argmax()
    return order


class ExampleIndex:
    """Block-max inverted index of examples' unit vectors, with votes fitted to their labels.

    ``counts`` has a row (example, term, n) for each term of an example, in the order of examples;
    ``weights`` is the inverse document frequency by term, times what the term tells. ``share`` is
    how often the label is 1 outside the sample.
    """

    def __init__(self, terms: Vocabulary, weights: np.ndarray, counts: np.ndarray, labels: np.ndarray,
                 ids: np.ndarray, share: float):
        self.terms, self.weights = terms, weights
        example, term, n = counts.T
        value = (1 + np.log(n)) * weights[term]
        value = value / np.sqrt(np.bincount(example, value**2, len(labels)))[example]
        chain = chained(example, term, value, len(labels), len(terms))
        self.labels, self.ids = labels[chain], ids[chain]
        example = np.argsort(chain)[example]
        self.n_blocks = -(-len(labels) // BLOCK)
        order = np.lexsort((example, term))
        self.example, self.value = example[order], value[order]
        # A list holds the postings of one term in one block; a term's lists follow each other.
        lists, first = np.unique(term[order] * max(self.n_blocks, 1) + self.example // BLOCK, return_index=True)
        self.block = lists % max(self.n_blocks, 1)
        self.postings = np.r_[first, len(order)]
        self.lists = np.searchsorted(lists, np.arange(len(terms) + 1) * max(self.n_blocks, 1))
        self.highest = np.maximum.reduceat(self.value, first) if len(first) else np.empty(0)
        # Weigh the classes as they occur, not as they were sampled.
        ones = labels.mean() if len(labels) else 0.5
        self.share = share
        self.class_weight = np.where(self.labels == 1, share / max(ones, 1e-9), (1 - share) / max(1 - ones, 1e-9))
        self.slope, self.offset = 1.0, 0.0
        self._fit(np.column_stack([example, term, n])[np.argsort(example, kind="stable")])

    def vector(self, columns: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Columns and weights of the unit vector of a text with these counts."""
        value = (1 + np.log(n)) * self.weights[columns]
        return columns, value / np.sqrt((value**2).sum())

    def cosines(self, lists: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Cosines of all examples by the postings of ``lists``, whose terms weigh ``value`` in the text."""
        start, size = self.postings[lists], self.postings[lists + 1] - self.postings[lists]
        posting = within(start, size)
        return np.bincount(self.example[posting], self.value[posting] * np.repeat(value, size), len(self.labels))

    def nearest(self, columns: np.ndarray, value: np.ndarray, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples and their cosines, the nearest first; ties by id."""
        sizes = self.lists[columns + 1] - self.lists[columns]
        lists, value = within(self.lists[columns], sizes), np.repeat(value, sizes)
        bounds = np.bincount(self.block[lists], self.highest[lists] * value, self.n_blocks)
        first = np.zeros(self.n_blocks, bool)
        first[np.argsort(-bounds, kind="stable")[:FIRST_BLOCKS]] = True
        inside = first[self.block[lists]]
        cosine = self.cosines(lists[inside], value[inside])
        if without >= 0:
            cosine[without] = 0
        # Only blocks that can come up to the last of the nearest so far are left to search.
        least = np.partition(cosine, -NEAREST)[-NEAREST] if len(cosine) >= NEAREST else 0.0
        inside = (~first & (bounds >= least - 1e-9))[self.block[lists]]
        if inside.any():
            cosine += self.cosines(lists[inside], value[inside])
            if without >= 0:
                cosine[without] = 0
            least = np.partition(cosine, -NEAREST)[-NEAREST] if len(cosine) >= NEAREST else 0.0
        best = np.flatnonzero(cosine >= max(least, 1e-300))
        best = best[np.lexsort((self.ids[best], -cosine[best]))[:NEAREST]]
        return best, cosine[best]

    def vote(self, best: np.ndarray, cosines: np.ndarray) -> float:
        """Log odds of label 1 by the examples' votes, nearer ones counting more."""
        weight = cosines**2 * self.class_weight[best]
        ones = weight[self.labels[best] == 1].sum()
        return float(np.log((ones + 0.1 * self.share) / (weight.sum() - ones + 0.1 * (1 - self.share))))

    def score(self, text: str | None) -> tuple[float, np.ndarray, np.ndarray]:
        best, cosines = self.nearest(*self.vector(*self.terms.count(text)))
        return self._probability(self.vote(best, cosines)), best, cosines

    def _probability(self, vote: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * vote + self.offset, -30, 30))))

    def _fit(self, counts: np.ndarray) -> None:
        """Fit the votes to probabilities by logistic regression, each example judged by the others."""
        if len(np.unique(self.labels)) < 2:
            return
        by_example = np.split(counts[:, 1:], np.flatnonzero(np.diff(counts[:, 0])) + 1) if len(counts) else []
        votes = np.full(len(self.labels), self.vote(np.empty(0, np.int64), np.empty(0)))
        for example, rows in zip(np.unique(counts[:, 0]), by_example):
            votes[example] = self.vote(*self.nearest(*self.vector(*rows.T), example))
        x, penalty = np.c_[votes, np.ones(len(votes))], np.diag([1e-2, 1e-2])
        fitted = np.array([1.0, 0.0])
        for _ in range(50):  # Newton's method; the penalty draws towards the votes as they are
            p = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
            gradient = x.T @ (self.class_weight * (p - self.labels)) + penalty @ (fitted - [1.0, 0.0])
            step = np.linalg.solve((x.T * (self.class_weight * p * (1 - p))) @ x + penalty, gradient)
            fitted = fitted - step
            if np.abs(step).max() < 1e-8:
                break
        self.slope, self.offset = fitted


def _document_counts(shared: Broadcast):
    """For each partition, in how many texts each term of a shared vocabulary occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = shared.value
        total = Counter()
        for batch in batches:
            for text in batch.text:
                total.update(terms.column.keys() & set(terms.terms(words_of(text))))
        yield pd.DataFrame({"term": [terms.column[term] for term in total], "n": list(total.values())}, dtype="int64")

    return count


def fit_examples(docs: DataFrame, labels: DataFrame, per_class: int = EXAMPLES) -> ExampleIndex:
    """Build the index from at most ``per_class`` labelled documents of each class.

    ``labels`` has doc_id and label (0 or 1); null ids and labels are left out, and of repeated
    ids the greatest label counts. The sample takes the ids with the least hashes, so it is the
    same in each run. All words of the examples count, and more the better they tell the classes
    apart; how many documents hold them is counted over all of ``docs``. What reaches the driver is
    bounded by the examples' texts.
    """
    on_workers(docs.sparkSession)
    labels = (labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id")
              .agg(F.max("label").cast("int").alias("label")))
    n, ones = labels.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    chosen = [labels.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              for label in (0, 1)]
    # At most 2 * per_class ids go to every task.
    texts = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
             .groupBy("doc_id").agg(F.max("label").alias("label"), F.min("text").alias("text"))
             .orderBy("label", "doc_id").toPandas())
    labels_of, words = texts.label.to_numpy(np.int64), [words_of(text) for text in texts.text]
    telling = chi_square([set(found) for found in words], labels_of)
    starts = chi_square([{start for word in set(found) for start in starts_of(word)} for found in words], labels_of)
    starts = {start: chi for start, chi in starts.items() if chi >= TELLING}
    terms = Vocabulary(sorted(telling), sorted(starts))
    weighing = telling | starts
    counts = np.concatenate([np.empty((0, 3), np.int64), *[
        np.column_stack([np.full(len(columns), i), columns, n]) for i, (columns, n) in enumerate(map(terms.count, texts.text))]])
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    held = np.zeros(len(terms))
    for row in docs.select("text").mapInPandas(_document_counts(shared), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        held[row.term] = row.n
    labels_of = texts.label.to_numpy(np.int64)
    weights = (np.log((1 + docs.count()) / (1 + held)) + 1) * np.maximum(1.0, np.sqrt([weighing[term] for term in terms.column]))
    return ExampleIndex(terms, weights, counts, labels_of, texts.doc_id.to_numpy(np.int64), (ones + 0.5) / (n + 1))


def scored(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """Score every text: doc_id, score, and as evidence the ids and cosines of its nearest examples.

    Texts that share no word with any example, empty and null ones too, get the score of no evidence.
    """
    shared = on_workers(docs.sparkSession).sparkContext.broadcast(index)  # bounded by the examples' texts

    @F.pandas_udf("score double, evidence array<struct<doc_id: long, cosine: double>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        index, rows = shared.value, []
        for text in texts:
            probability, best, cosines = index.score(text)
            rows.append((probability, [{"doc_id": int(i), "cosine": float(c)}
                                       for i, c in zip(index.ids[best[:3]], cosines)]))
        return pd.DataFrame(rows, columns=["score", "evidence"])

    return docs.select("doc_id", score("text").alias("scored")).select("doc_id", "scored.*")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = (spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
              .select("doc_id", F.col("toxic").alias("label")))
    return scored(docs, fit_examples(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
