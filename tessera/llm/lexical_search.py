"""Ranked word search over all documents, with an index that is divided by text length.

A document's length enters its scores through one whole number, the normaliser. Documents with the
same normaliser form a stratum. Within a stratum a term's postings are grouped by how often the text
holds the term, so each group has a single impact, which is computed once. The impact of the last
group bounds what the term can add, and the sum of these bounds tells which strata are worth a visit.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tessera.llm.shared import on_workers, stored

RESULTS = 50
# Terms of queries that are searched for in one pass over the documents; more take several passes.
PASS_TERMS = 1_000_000
# Postings that a task indexes at a time.
SEGMENT_POSTINGS = 4_000_000
# Letters and digits are kept, A to Z in lower case; other characters up to 127 end a term.
CLEANED = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))

WORDS_SQL = r"""
  words AS (SELECT id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts)"""
BEST_DOCUMENTS_SQL = f"""
WITH held AS (WITH texts AS (SELECT doc_id AS id, text FROM documents), {WORDS_SQL}
              SELECT id AS doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
  asked AS (WITH texts AS (SELECT item_id AS id, text FROM benchmark), {WORDS_SQL} SELECT DISTINCT id AS item_id, term FROM words),
  corpus AS (SELECT count(DISTINCT doc_id) AS documents, sum(tf)::BIGINT AS terms FROM held),
  lengths AS (SELECT doc_id, 50 + (50 * sum(tf)::BIGINT * any_value(documents)) // any_value(terms) AS m FROM held, corpus GROUP BY doc_id),
  weights AS (SELECT term, floor(1000 * ln((2 * any_value(documents) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM held, corpus GROUP BY term),
  scores AS (SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * m)))::BIGINT AS score
             FROM asked JOIN held USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= {RESULTS}
"""


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return (text or b"").translate(CLEANED).split()


def term_weight(documents: int, holding: int) -> int:
    """What a term is worth that ``holding`` of ``documents`` hold."""
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


def impact(tf: np.ndarray, normaliser: np.ndarray | int) -> np.ndarray:
    """The part of a term's weight that a text gets for holding it ``tf`` times."""
    return (1_000_000_000 * tf) // (1000 * tf + 20 * normaliser)


def _spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its end, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Strata:
    """An index of documents by normaliser, then by term, then by how often the text holds the term."""

    def __init__(self, ids: np.ndarray, normaliser: np.ndarray, sizes: np.ndarray, terms: np.ndarray, tf: np.ndarray, n_terms: int):
        self.ids, self.n_terms = ids, n_terms
        each, stratum = np.unique(normaliser, return_inverse=True)
        self.n_strata = len(each)
        document = np.repeat(np.arange(len(ids)), sizes)
        listed = stratum[document] * n_terms + terms
        order = np.lexsort((tf, listed))
        self.document, listed, tf = document[order], listed[order], tf[order]
        # Postings equal in stratum, term and frequency form a group.
        group = np.flatnonzero(np.diff(listed, prepend=-1) | np.diff(tf, prepend=-1))
        self.postings = np.append(group, len(tf))
        self.impact = impact(tf[group], each[listed[group] // n_terms])
        # A term's groups within a stratum form its list, the most frequent use last.
        first = np.flatnonzero(np.diff(listed[group], prepend=-1))
        self.lists, self.groups = listed[group][first], np.append(first, len(group))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Add this index's documents to the ``k`` best found so far (``ids`` and ``scores``); ties by id."""
        wanted = np.arange(self.n_strata)[:, None] * self.n_terms + terms
        at = np.minimum(np.searchsorted(self.lists, wanted), len(self.lists) - 1)
        held = self.lists[at] == wanted
        bounds = (np.where(held, self.impact[self.groups[at + 1] - 1], 0) * weights).sum(axis=1)
        order = np.argsort(-bounds, kind="stable")
        visited = 0
        while visited < self.n_strata:
            least = max(1, scores[-1] if len(scores) == k else 0)
            # Twice as many strata in each step: few where the first ones leave the others no chance.
            step = order[visited:2 * visited + 1]
            visited += len(step)
            step = step[bounds[step] >= least]
            if not len(step):
                break
            lists, weight = at[step][held[step]], np.broadcast_to(weights, wanted.shape)[step][held[step]]
            groups = _spread(self.groups[lists], self.groups[lists + 1])
            value = self.impact[groups] * np.repeat(weight, self.groups[lists + 1] - self.groups[lists])
            postings = _spread(self.postings[groups], self.postings[groups + 1])
            # Sums of whole numbers stay exact in doubles up to 2**53, far beyond any score.
            total = np.bincount(self.document[postings], np.repeat(value, self.postings[groups + 1] - self.postings[groups]))
            if np.count_nonzero(total >= least) > k:
                least = max(least, np.partition(total, -k)[-k])
            found = np.flatnonzero(total >= least)
            ids, scores = np.append(ids, self.ids[found]), np.append(scores, total[found].astype(np.int64))
            first = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[first], scores[first]
        return ids, scores


def _term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, ``n`` (all terms of the text), and the numbered terms that it holds with their frequencies."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)  # at most PASS_TERMS and one query's

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, sizes, terms, frequencies = [], [0], [], []
            for text in batch.column("text").cast(pa.binary()):
                words = terms_of(text.as_py())
                found = Counter(map(number, words))
                found.pop(None, None)
                lengths.append(len(words))
                terms += found.keys()
                frequencies += found.values()
                sizes.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(flat, pa.int32())) for flat in (terms, frequencies)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "terms", "tf"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, terms array<int>, tf array<int>")


def _search(docs: DataFrame, queries: list[np.ndarray], numbers: dict[bytes, int], k: int) -> DataFrame:
    """(query, doc_id, score) of the ``k`` best documents of each part of the table, for queries given by their terms."""
    counts = stored(_term_counts(docs, numbers).where("n > 0"), "term-counts")
    documents, terms = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    weights = np.full(len(numbers), term_weight(documents, 0))
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[row["term"]] = term_weight(documents, row["count"])
    # The product may pass 64 bits in a very large corpus.
    normaliser = F.expr(f"50 + cast(floor(cast(50 * n as decimal(20)) * cast({documents} as decimal(18)) div {terms}) as long)")
    # Whole strata lie side by side; one that holds many documents is cut at ids.
    placed = (counts.where(F.size("terms") > 0).select("doc_id", normaliser.alias("m"), "terms", "tf")
              .repartitionByRange("m", "doc_id").sortWithinPartitions("m", "doc_id"))
    shared = docs.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for segment in _segments(batches):
            sizes = segment["terms"].value_lengths().to_numpy()
            flat = [segment[name].flatten().to_numpy().astype(np.int64) for name in ("terms", "tf")]
            index = Strata(segment["doc_id"].to_numpy(), segment["m"].to_numpy(), sizes, *flat, len(weights))
            best = [index.best(terms, weights[terms], k, *found) for terms, found in zip(queries, best)]
        query = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        columns = [query.astype(np.int32), *(np.concatenate([x[i] for x in best]) for i in (0, 1))]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["query", "doc_id", "score"])

    return placed.mapInArrow(search, "query int, doc_id long, score long")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join batches to larger ones of about SEGMENT_POSTINGS postings."""
    held, postings = [], 0
    for batch in batches:
        held.append(batch)
        postings += len(batch.column("terms").flatten())
        if postings >= SEGMENT_POSTINGS:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, postings = [], 0
    if postings:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def best_documents(docs: DataFrame, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` best documents for each query: item_id, rank (from 1), doc_id and score.

    ``docs`` has doc_id and text, ``queries`` item_id and text. A score adds up what the query's terms
    are worth in the document, each term once; equal scores go by ascending doc_id. Documents that
    hold none of the terms are not listed. Null and empty texts have no terms. Rows that repeat an
    item_id are one query; null is an id like others. Each row of ``docs`` is a document by itself,
    repeated ids included, but rows without an id are left out.
    """
    spark = on_workers(docs.sparkSession)

    @F.pandas_udf("array<binary>")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: list(set(terms_of((text or "").encode()))))

    asked = stored(queries.select("item_id", F.explode(terms("text")).alias("term")).distinct(), "query-terms")
    passes = -(-asked.count() // PASS_TERMS)
    schema = StructType([StructField("query", IntegerType()), asked.schema["item_id"]])
    best = spark.createDataFrame([], StructType([asked.schema["item_id"]])).selectExpr("item_id", "0L AS doc_id", "0L AS score")
    for i in range(passes):
        items = (asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).groupBy("item_id")
                 .agg(F.sort_array(F.collect_set("term")).alias("terms")).collect())
        numbers = {term: n for n, term in enumerate(sorted({bytes(term) for item in items for term in item.terms}))}
        numbered = [np.array([numbers[bytes(term)] for term in item.terms]) for item in items]
        names = spark.createDataFrame([(n, item.item_id) for n, item in enumerate(items)], schema)
        found = _search(docs.where("doc_id is not null"), numbered, numbers, k).join(F.broadcast(names), "query")
        best = best.unionByName(found.select("item_id", "doc_id", "score"))
    in_order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")  # k rows from each task
    return best.select("item_id", F.row_number().over(in_order).alias("rank"), "doc_id", "score").where(F.col("rank") <= k)


def best_documents_for_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents closest to each benchmark item, as evidence of test passages in the corpus."""
    return best_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
