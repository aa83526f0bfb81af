"""Word counts and length statistics over prose files and posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import STOP_WORDS, WORD_SEPARATOR
from tessera.operators import text as T
from tessera.operators.common import reliable_checkpoint
from tessera.session import prepare
from tessera.sources.tables import read_table


def word_frequency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole vocabulary of the prose lines, by falling count then word.

    Lines are split at non-word characters, lower-cased, and stop words dropped.
    """
    prepare(spark)
    lines = read_table(spark, data_dir, "prose_lines").select("value")
    return T.word_counts(lines, "value").orderBy(F.desc("n"), F.asc("word"))


def word_counts_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies of posts per language tag, tokenized like the prose counts."""
    prepare(spark)
    posts = read_table(spark, data_dir, "posts").where(F.col("text").isNotNull())
    return T.word_counts(posts.select("lang", "text"), "text", keys=["lang"])


def file_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every content word of every prose file, weighted up where the file uses it often and few files do."""
    prepare(spark)
    lines = read_table(spark, data_dir, "prose_lines").select("file_name", "value")
    n_files = lines.select("file_name").distinct().count()
    # Used twice below; written once, so the files are split into words once.
    return T.search_weights(reliable_checkpoint(T.word_counts(lines, "value", keys=["file_name"])), "file_name", n_files)


def post_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total, extremes and truncated mean of post lengths in UTF-16 units."""
    prepare(spark)
    return T.length_summary(read_table(spark, data_dir, "posts").select("text"), "text")


def approx_post_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile post length per language."""
    prepare(spark)
    posts = read_table(spark, data_dir, "posts").select("lang", "text")
    return T.length_quantiles(posts, "text", "lang")


_STOP_LIST = ", ".join(f"'{w}'" for w in STOP_WORDS)

# UTF-16 length in DuckDB: code points plus one for each character beyond the basic plane.
_UTF16_LEN = "(length({c}) + length(regexp_replace({c}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"

WORD_FREQUENCY_RANKING_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT lower(unnest(regexp_split_to_array(value, '{WORD_SEPARATOR}'))) AS word FROM prose_lines)
WHERE word <> '' AND word NOT IN ({_STOP_LIST})
GROUP BY word
"""

WORD_COUNTS_BY_LANGUAGE_SQL = f"""
SELECT lang, word, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT lang, lower(unnest(regexp_split_to_array(text, '{WORD_SEPARATOR}'))) AS word
  FROM posts WHERE text IS NOT NULL)
WHERE word <> '' AND word NOT IN ({_STOP_LIST})
GROUP BY lang, word
"""

POST_LENGTH_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_posts, CAST(coalesce(sum(len), 0) AS BIGINT) AS total_len,
       CAST(min(len) AS BIGINT) AS min_len, CAST(max(len) AS BIGINT) AS max_len,
       CAST(CASE WHEN count(*) > 0 THEN sum(len) // count(*) END AS BIGINT) AS mean_len
FROM (SELECT {_UTF16_LEN.format(c='text')} AS len FROM posts WHERE text IS NOT NULL)
"""

FILE_SEARCH_INDEX_SQL = f"""
WITH c AS (
  SELECT file_name, word, count(*) AS n FROM (
    SELECT file_name, lower(unnest(regexp_split_to_array(value, '{WORD_SEPARATOR}'))) AS word FROM prose_lines)
  WHERE word <> '' AND word NOT IN ({_STOP_LIST}) GROUP BY file_name, word),
d AS (SELECT word, count(*) AS n_files FROM c GROUP BY word)
SELECT file_name, word, CAST(n AS BIGINT) AS n, CAST(n_files AS BIGINT) AS n_files,
       n * ln(((SELECT count(DISTINCT file_name) FROM prose_lines) + 1) / (n_files + 1)) AS weight
FROM c JOIN d USING (word)
"""
