"""Removal of passages that a document shares with an earlier one, by aligning their lines.

Documents that hold the same run of lines with enough words are aligned by patience diff: runs that
occur once in both are matched where their order agrees, and the matches grow to neighbouring equal
lines. The blocks found are deleted from the later document. What is left is aligned again, so that
repeated and moved blocks go too. Short lines recur by chance, so they count only in runs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import mixed, on_workers, spare_name, stored

# Words in an aligned block from which it is deleted.
BLOCK_WORDS = 25
# An odd number, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15


def _rising(matches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``matches`` whose second places rise too, by patience sorting."""
    tops, piles, before = [], [], [-1] * len(matches)
    for i, (_, place) in enumerate(matches):
        pile = bisect_left(tops, place)
        if pile == len(tops):
            tops.append(place)
            piles.append(i)
        else:
            tops[pile], piles[pile] = place, i
        before[i] = piles[pile - 1] if pile else -1
    chain, i = [], piles[-1] if piles else -1
    while i >= 0:
        chain.append(matches[i])
        i = before[i]
    return chain[::-1]


def aligned(later: list[int], earlier: list[int]) -> list[tuple[int, int]]:
    """Matched places of two lists of hashes by patience diff, in order.

    Where both hold no hash just once, the first places of those that both hold are matched.
    """
    found, ranges = [], [(0, len(later), 0, len(earlier))]
    while ranges:
        a, a_end, b, b_end = ranges.pop()
        while a < a_end and b < b_end and later[a] == earlier[b]:
            found.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and later[a_end - 1] == earlier[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        times = Counter(later[a:a_end]), Counter(earlier[b:b_end])
        once = {x for x, n in times[0].items() if n == times[1][x] == 1} or times[0].keys() & times[1].keys()
        first = [{x: i for i, x in reversed([*enumerate(hashes[start:end], start)]) if x in once}
                 for hashes, start, end in ((later, a, a_end), (earlier, b, b_end))]
        anchors = _rising(sorted((i, first[1][x]) for x, i in first[0].items()))
        for i, j in anchors:
            ranges.append((a, i, b, j))
            found.append((i, j))
            a, b = i + 1, j + 1
        if anchors:
            ranges.append((a, a_end, b, b_end))
    return sorted(found)


def runs(lines: list[int], words: list[int], least: int) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], ...]:
    """The shortest runs of ``least`` words or more from each line on, and those up to each line: starts, ends and digests.

    Whatever longer run two texts share, these runs within it cover all its lines.
    """
    upto = np.concatenate([[0], np.cumsum(np.asarray(words, np.int64))])
    end = np.searchsorted(upto, upto[:-1] + least)
    end = end[end < len(upto)]
    start = np.searchsorted(upto, upto[1:] - least, "right") - 1
    # A run's digest is a polynomial of its lines' hashes, modulo 2**64; odd ones, so that none counts as nothing.
    first = np.ones(1, np.uint64)
    power, inverse = (np.concatenate([first, np.cumprod(np.full(len(lines), base, np.uint64))]) for base in (BASE, pow(BASE, -1, 2**64)))
    sums = np.concatenate([first - first, np.cumsum((mixed(np.asarray(lines, np.int64).view(np.uint64)) | first) * power[:-1])])
    return tuple((a, b, (sums[b] - sums[a]) * inverse[a]) for a, b in (
        (np.arange(len(end)), end), (start[start >= 0], np.flatnonzero(start >= 0) + 1)))


def copied_lines(later: list[int], words: list[int], earlier: list[int], least: int = BLOCK_WORDS) -> list[int]:
    """Places of the later text's lines in blocks of at least ``least`` words that the earlier one holds too."""
    copied = np.zeros(len(later), bool)
    # A line that only the earlier text holds ends every run there, as none with it can be shared.
    size = dict(zip(later, words))
    for (starts, ends, own), (places, _, theirs) in zip(runs(later, words, least), runs(earlier, [size.get(x, least) for x in earlier], least)):
        left, there = np.flatnonzero(np.isin(own, theirs)), np.flatnonzero(np.isin(theirs, own))
        while len(left):
            found = aligned(own[left].tolist(), theirs[there].tolist())
            for i, j in found:
                start, before = int(starts[left[i]]), int(places[there[j]])
                end, after = start, before
                if copied[start:ends[left[i]]].all():
                    continue
                while start and before and later[start - 1] == earlier[before - 1]:
                    start, before = start - 1, before - 1
                while end < len(later) and after < len(earlier) and later[end] == earlier[after]:
                    end, after = end + 1, after + 1
                copied[start:end] = True
            left = np.delete(left, [i for i, _ in found])
            # What other blocks have covered by now needs no match of its own.
            gaps = np.concatenate([[0], np.cumsum(~copied)])
            left = left[gaps[ends[left]] > gaps[starts[left]]]
    return np.flatnonzero(copied).tolist()


def _document() -> Column:
    """What tells documents apart and puts them in order: the id, then a digest of the text."""
    return F.struct(F.col("doc_id").alias("id"), F.md5("text").alias("digest"))


def without_copied_passages(docs: DataFrame, least: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with passages deleted that an earlier document holds; ``n_deleted`` counts the lines.

    Earlier means a smaller doc_id; a null id comes first, and equal ids go by their texts. Rows
    that repeat an id and its text are one document and fare alike. A document that is a copy as a
    whole keeps its row, with an empty text. Null texts stay null. A column named n_deleted is replaced; all others stay.

    Each shortest run of ``least`` words links the documents that hold it to the first one alone, so a
    passage in a third of all documents makes one link for each, and every deleted line remains in an earlier document.
    """
    on_workers(docs.sparkSession)
    lines = F.split("text", "\n", -1)
    of, places = spare_name(docs, "deleted_from"), spare_name(docs, "deleted_places")
    lined = stored(docs.where("text is not null").select(
        _document().alias("document"), F.transform(lines, lambda line: F.xxhash64(line)).alias("lines"),
        F.transform(lines, lambda line: F.regexp_count(line, F.lit(r"\S+"))).alias("words")).dropDuplicates(["document"]), "lines")

    @F.pandas_udf("array<long>")
    def digests(lines: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([np.unique(np.concatenate([digest for *_, digest in runs(a, w, least)])).view(np.int64) for a, w in zip(lines, words)], dtype=object)

    held = stored(lined.select("document", F.explode(digests("lines", "words")).alias("run")), "runs")
    first = held.groupBy("run").agg(F.min("document").alias("earlier"), F.count("*").alias("n")).where("n > 1")
    links = (held.join(stored(first.drop("n"), "first-holders"), "run").where("document != earlier")
             .select("document", "earlier").distinct())

    @F.pandas_udf("array<int>")
    def copied(later: pd.Series, words: pd.Series, earlier: pd.Series) -> pd.Series:
        return pd.Series([copied_lines(a.tolist(), w.tolist(), b.tolist(), least)
                          for a, w, b in zip(later, words, earlier)], dtype=object)

    pairs = (stored(links, "overlaps").join(lined, "document")
             .join(lined.select(F.col("document").alias("earlier"), F.col("lines").alias("earlier_lines")), "earlier"))
    deleted = (pairs.select("document", F.explode(copied("lines", "words", "earlier_lines")).alias("place"))
               .groupBy("document").agg(F.collect_set("place").alias(places)))
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains(places, i)), "\n")
    at = stored(deleted.withColumnRenamed("document", of), "copied-lines")
    # Texts and deletions grow together, so both are shuffled, whatever their size: each text moves once.
    return (docs.join(at.hint("merge"), _document() == F.col(of), "left")
            .withColumns({"text": F.when(F.col(places).isNull(), F.col("text")).otherwise(kept),
                          "n_deleted": F.coalesce(F.size(places), F.lit(0))})
            .drop(of, places))


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document holds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_copied_passages(docs)
