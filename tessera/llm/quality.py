"""Quality rules: texts whose statistics lie far outside those of their language and source.

The usual covariance of a group is stretched by the very texts that it should reveal. The minimum
covariance determinant rests on the part of the group that lies closest together instead: distances
pick the closest rows, these give a new centre and covariance, and so on. A text is rejected by its
Mahalanobis distance from that centre. All of it is column expressions and aggregates; a group's
rows never meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import spare_name, stored

WINDOW = 5
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 10
REPEATED_PERCENT = 20

FEATURES = ["word_length", "symbols", "copied_lines", "repeats"]
# The least standard deviation of each feature: most texts have no symbols or repeats at all, and a
# group in which all are alike would otherwise reject the slightest difference. Each is small enough for its feature to reject by itself.
LEAST_SPREAD = [0.3, 0.25, 0.4, 0.38]
# Share of a group that its centre and covariance rest on, and the rounds in which it is found.
CLOSEST = 0.75
ROUNDS = 4
# A group's moments count together with so many rows' worth of its language's.
LANGUAGE_ROWS = 50.0
# Median of chi-square with as many degrees of freedom as features; the squared distance of rejection.
CHI_SQUARE_MEDIAN = 3.357
REJECTED = 60.0


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in runs of WINDOW words that occur twice or more in the text."""
    def runs(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def repeated(ordered: Column) -> Column:
        return F.filter(ordered, lambda run, i: (F.get(ordered, i - 1).run == run.run) | (F.get(ordered, i + 1).run == run.run))

    def covered(runs: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(F.array_sort(F.transform(runs, lambda run: run["at"])), start, lambda total, at: F.struct(
            (total.n + at + WINDOW - F.greatest(at, total.end)).alias("n"), (at + WINDOW).alias("end")), lambda total: total.n)

    def counted(found: Column) -> Column:
        placed = F.transform(found, lambda run, i: F.struct(run.alias("run"), i.alias("at")))
        return F.when(F.size(F.array_distinct(found)) < F.size(found),  # most texts repeat nothing and need no sorting
                      _let(F.array_sort(placed), lambda ordered: covered(repeated(ordered)))).otherwise(0)

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) > WINDOW, _let(hashes, lambda h: _let(runs(h), counted))).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, counts of each text and ``base_failed``; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = _let(words, lambda w: F.struct(
        F.size(w).alias("n_words"), F.aggregate(w, F.lit(0), lambda n, word: n + F.char_length(word)).alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    symbols = F.regexp_count(text, F.lit(f"[{SYMBOLS}]"))
    copies = _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))
    counted = docs.select("doc_id", "lang", "source", F.xxhash64("text").alias("text_hash"), counts.alias("c"), symbols.alias("n_symbols"), copies.alias("n_dup_lines"))
    n = {name: F.col(name).cast("long").alias(name.removeprefix("c."))
         for name in ("c.n_words", "c.word_chars", "n_symbols", "n_dup_lines", "c.n_repeat_words")}
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    return counted.select("doc_id", "lang", "source", "text_hash", *n.values()).withColumn("base_failed", failed)


def _features() -> list[Column]:
    """The statistics as shares of the text, drawn to the usual in short texts, and on scales without long tails."""
    per_hundred = [F.log1p(100 * F.col(n) / (F.col("n_words") + 20)) for n in ("n_symbols", "n_dup_lines", "n_repeat_words")]
    return [(F.col("word_chars") + 100) / (F.col("n_words") + 20), *per_hundred]


PAIRS = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]


def _sums() -> list[Column]:
    x = [F.col(name) for name in FEATURES]
    return [F.count("*").cast("double").alias("n"), *[F.sum(x[i]).alias(f"s{i}") for i in range(len(x))],
            *[F.sum(x[i] * x[j]).alias(f"s{i}{j}") for i, j in PAIRS]]


def _shape(rows: DataFrame) -> DataFrame:
    """For each group, the centre ``m`` and the Cholesky factor ``l`` of the covariance of ``rows``."""
    sums = [c for c in ["n", *[f"s{i}" for i in range(len(FEATURES))], *[f"s{i}{j}" for i, j in PAIRS]]]
    groups = rows.groupBy("lang", "source").agg(*_sums())
    language = groups.groupBy("lang").agg(*[F.sum(c).alias(f"all_{c}") for c in sums]).withColumnRenamed("lang", "all_lang")
    both = groups.join(language, F.col("lang").eqNullSafe(F.col("all_lang")))
    weight = F.lit(LANGUAGE_ROWS) / F.col("all_n")
    mean = {c: (F.col(c) + weight * F.col(f"all_{c}")) / (F.col("n") + LANGUAGE_ROWS) for c in sums[1:]}
    both = both.select("lang", "source", *[value.alias(c) for c, value in mean.items()])
    for i, j in PAIRS:
        rest = F.col(f"s{i}{j}") - F.col(f"s{i}") * F.col(f"s{j}") + (LEAST_SPREAD[i]**2 if i == j else 0.0)
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        # Rounding may leave a pivot a little short of the least spread that was added.
        both = both.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-6))) if i == j else rest / F.col(f"l{j}{j}"))
    return both.select("lang", "source", F.array(*[f"s{i}" for i in range(len(FEATURES))]).alias("m"),
                       F.array(*[f"l{i}{j}" for i, j in PAIRS]).alias("l"))


def _with_distance(rows: DataFrame, shape: DataFrame) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance from the group's centre."""
    group = shape.withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    rows = rows.join(group, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")))
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col("m")[i]
        for j in range(i):
            rest = rest - F.col("l")[PAIRS.index((i, j))] * F.col(f"y{j}")
        rows = rows.withColumn(f"y{i}", rest / F.col("l")[PAIRS.index((i, i))])
    distance = sum(F.col(f"y{i}") * F.col(f"y{i}") for i in range(len(FEATURES)))
    return rows.withColumn("distance", distance).drop("of_lang", "of_source", "m", "l", *[f"y{i}" for i in range(len(FEATURES))])


def _at_share(rows: DataFrame, share: float, name: str) -> DataFrame:
    """For each group, the distance within which ``share`` of its rows lie."""
    return rows.groupBy(F.col("lang").alias("in_lang"), F.col("source").alias("in_source")).agg(
        F.percentile_approx("distance", share, F.lit(1000)).alias(name))


def _join_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    same = F.col("lang").eqNullSafe(F.col("in_lang")) & F.col("source").eqNullSafe(F.col("in_source"))
    return rows.join(groups, same).drop("in_lang", "in_source")


def judged(docs: DataFrame) -> DataFrame:
    """Statistics, ``base_failed``, ``distance`` and ``kept`` for every row of ``docs``.

    Groups are the pairs of lang and source, null being a value of its own. Texts that fail the base
    rules don't shape their group and are never kept; the others are kept up to the distance REJECTED.
    A small group leans on its language. Repeated rows count as often as they occur.
    """
    every = stored(text_statistics(docs).withColumns(dict(zip(FEATURES, _features()))), "statistics")
    rows = every.where("not base_failed")
    # To begin, distances from medians in units of the middle half's width, each feature by itself.
    quartiles = rows.groupBy(F.col("lang").alias("in_lang"), F.col("source").alias("in_source")).agg(
        *[F.percentile_approx(x, [0.25, 0.5, 0.75], F.lit(1000)).alias(f"q_{x}") for x in FEATURES])
    start = sum(((F.col(x) - F.col(f"q_{x}")[1]) / F.greatest((F.col(f"q_{x}")[2] - F.col(f"q_{x}")[0]) / 1.349, F.lit(least)))**2
                for x, least in zip(FEATURES, LEAST_SPREAD))
    near = _join_group(rows, stored(quartiles, "quartiles")).withColumn("distance", start)
    for _ in range(ROUNDS):
        within = stored(_at_share(near, CLOSEST, "within"), "closest")
        shape = stored(_shape(_join_group(near, within).where("distance <= within")), "shape")
        near = _with_distance(rows, shape)
    # The closest rows understate the spread; the median distance shows by how much.
    scale = stored(_at_share(near, 0.5, "median"), "medians")
    scaled = F.col("distance") / F.greatest(F.col("median") / CHI_SQUARE_MEDIAN, F.lit(1.0))
    good = _join_group(near, scale).withColumn("distance", scaled).drop("median").withColumn("kept", F.col("distance") <= REJECTED)
    bad = every.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    return good.unionByName(bad)


def without_outliers(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep.

    Rows that repeat an id and its text are one document; it goes if any of them is rejected. All columns stay.
    """
    of, text = spare_name(docs, "gone_id"), spare_name(docs, "gone_text")
    gone = judged(docs).where("not kept").select(F.col("doc_id").alias(of), F.col("text_hash").alias(text)).distinct()
    same = docs.doc_id.eqNullSafe(F.col(of)) & (F.xxhash64(docs.text) == F.col(text))
    return docs.join(gone.hint("merge"), same, "left_anti")  # what goes grows with the documents


def quality_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    return judged(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
