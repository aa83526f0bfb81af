"""Word counts and length statistics over text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import STOP_WORDS, utf16_length, word_tokens


def word_counts(df: DataFrame, text_col: str, keys: list[str] | None = None,
                stop_words=None) -> DataFrame:
    """Occurrences of each content word, optionally per ``keys``.

    Words are exploded on the executors and counted with a partial aggregate, so a frequent
    word is summed locally before the shuffle.
    """
    keys = keys or []
    stops = STOP_WORDS if stop_words is None else list(stop_words)
    words = df.select(*keys, F.explode(word_tokens(F.col(text_col))).alias("word"))
    # A long literal list becomes a hash-set lookup per word.
    words = words.where(~F.col("word").isin(stops)) if stops else words
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def search_weights(counts: DataFrame, file: str, n_files: int) -> DataFrame:
    """Add ``n_files`` and ``weight`` to the (file, word, n) rows of an index over ``n_files`` files.

    The weight is n * ln((all files + 1) / (files with the word + 1)): 0 for a word of every file.
    """
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    weight = F.col("n") * F.log((F.lit(n_files) + 1) / (F.col("n_files") + 1))
    return counts.join(spread, "word").select(file, "word", "n", "n_files", weight.alias("weight"))


def length_summary(df: DataFrame, text_col: str) -> DataFrame:
    """Count, total, extremes and truncated mean of UTF-16 lengths of non-null texts."""
    lengths = df.where(F.col(text_col).isNotNull()).select(utf16_length(F.col(text_col)).alias("len"))
    agg = lengths.agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.coalesce(F.sum("len"), F.lit(0)).cast("bigint").alias("total_len"),
        F.min("len").alias("min_len"),
        F.max("len").alias("max_len"))
    mean = F.when(F.col("n_posts") > 0, F.expr("total_len div n_posts"))
    return agg.select("n_posts", "total_len", "min_len", "max_len", mean.cast("bigint").alias("mean_len"))


def length_quantiles(df: DataFrame, text_col: str, key: str,
                     quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate length quantiles per ``key`` (Greenwald-Khanna sketches, merged per key).

    Each returned value is a length that occurs in the group, with rank error at most
    n / ``accuracy``.
    """
    lengths = df.where(F.col(text_col).isNotNull()).select(key, utf16_length(F.col(text_col)).alias("len"))
    q = F.percentile_approx("len", list(quantiles), accuracy)
    agg = lengths.groupBy(key).agg(q.alias("q"))
    names = [f"p{int(round(p * 100))}" for p in quantiles]
    return agg.select(key, *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])
