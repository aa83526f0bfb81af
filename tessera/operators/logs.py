"""Window counts, running totals, alarms and URL rankings over access-log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.common import reliable_checkpoint

WINDOW_SECONDS = 300


def tumbling_counts(df: DataFrame, time_col: str, *keys: str, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Rows per epoch-aligned ``seconds``-long window and values of ``keys``.

    Works on batch and streaming frames alike.
    """
    w = F.window(F.col(time_col), f"{seconds} seconds")
    return (df.groupBy(w.alias("w"), *keys).agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *keys, "n"))


def running_outcome_totals(window_counts: DataFrame, seconds: int = WINDOW_SECONDS,
                           by: tuple[str, ...] = ()) -> DataFrame:
    """Success and failure totals since the start, one row per window, gaps filled.

    ``window_counts`` holds (window_start, outcome, n) with outcomes 'Success' and 'Failure'.
    Every window between the earliest and latest one gets a row, so an idle stretch still
    reports. The running sum orders windows globally, which is safe because its input has one
    row per five minutes of log, however many lines those minutes hold.

    With ``by`` each of its values has totals of its own, from its first window to the latest
    one of all, so a value that falls silent keeps reporting.
    """
    per_window = window_counts.groupBy("window_start", *by).agg(
        F.sum(F.when(F.col("outcome") == "Success", F.col("n")).otherwise(0)).alias("s"),
        F.sum(F.when(F.col("outcome") == "Failure", F.col("n")).otherwise(0)).alias("f"))
    span = per_window.groupBy(*by).agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
    latest = F.max("hi").over(Window.partitionBy())  # one row per value of ``by``
    starts = span.withColumn("hi", latest).select(*by, F.explode(F.sequence(
        "lo", "hi", F.make_dt_interval(secs=F.lit(seconds)))).alias("window_start"))
    filled = starts.join(per_window, ["window_start", *by], "left").na.fill(0, ["s", "f"])
    w = Window.partitionBy(*by).orderBy("window_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        "window_start", *by,
        F.sum("s").over(w).cast("bigint").alias("successes"),
        F.sum("f").over(w).cast("bigint").alias("failures"))


def window_outcome_counts(window_counts: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Successes and failures of each window on its own, idle windows included as zeros."""
    per_window = window_counts.groupBy("window_start").agg(
        F.sum(F.when(F.col("outcome") == "Success", F.col("n")).otherwise(0)).cast("bigint").alias("successes"),
        F.sum(F.when(F.col("outcome") == "Failure", F.col("n")).otherwise(0)).cast("bigint").alias("failures"))
    span = per_window.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
    starts = span.select(F.explode(F.sequence(
        "lo", "hi", F.make_dt_interval(secs=F.lit(seconds)))).alias("window_start"))
    return starts.join(per_window, "window_start", "left").na.fill(0, ["successes", "failures"])


def error_alarm(totals: DataFrame, min_failures: int = 100, ratio: float = 0.5) -> DataFrame:
    """Add ``alarm``: failures exceed ``min_failures`` and ``ratio`` times the successes.

    Multiplying instead of dividing makes zero successes fire once failures pass the floor.
    Apply it to running totals for the cumulative alarm, or to ``window_outcome_counts`` for
    one that looks at each five minutes alone.
    """
    f, s = F.col("failures"), F.col("successes")
    return totals.withColumn("alarm", (f > min_failures) & (f > F.lit(ratio) * s))


def sliding_key_counts(df: DataFrame, time_col: str, key: str,
                       length: int = WINDOW_SECONDS, slide: int = 1,
                       count_col: str | None = None) -> DataFrame:
    """Rows per ``key`` in every window [start, start + length) starting each ``slide`` seconds.

    Copying each row into all ``length / slide`` windows it belongs to is what a plain
    ``window(...)`` aggregate would do. Instead the rows are counted once per key and slide
    step, every count becomes an entering delta at its first window and a leaving delta after
    its last, a running sum per key gives the count at each change point, and each constant
    non-zero stretch is expanded to its window starts. The work before the expansion grows with
    the number of distinct (key, step) pairs, not with rows times windows; the expansion emits
    exactly the result rows. Windows are aligned to the epoch. Windows with no rows of a key
    give no row. With ``count_col`` each row stands for that many rows (pre-counted input).
    """
    if length % slide:
        raise ValueError("window length must be a multiple of the slide")
    span = length // slide
    step = F.floor(F.unix_micros(F.col(time_col)) / F.lit(slide * 1_000_000)).cast("bigint")
    weight = F.col(count_col) if count_col else F.lit(1)
    steps = df.select(F.col(key).alias("k"), step.alias("t"), weight.alias("one")).groupBy("k", "t").agg(
        F.sum("one").cast("bigint").alias("c"))
    deltas = steps.select("k", F.explode(F.array(
        F.struct((F.col("t") - (span - 1)).alias("at"), F.col("c").alias("d")),
        F.struct((F.col("t") + 1).alias("at"), (-F.col("c")).alias("d")))).alias("e"))
    changes = deltas.groupBy("k", F.col("e.at").alias("at")).agg(F.sum("e.d").alias("d"))
    w = Window.partitionBy("k").orderBy("at")
    levels = changes.select(
        "k", "at",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("hits"),
        F.lead("at").over(w).alias("next_at"))
    stretches = levels.where((F.col("hits") > 0) & F.col("next_at").isNotNull())
    starts = F.explode(F.sequence(F.col("at"), F.col("next_at") - 1)).alias("s")
    expanded = stretches.select("k", "hits", starts)
    return expanded.select(
        F.timestamp_seconds(F.col("s") * slide).alias("window_start"),
        F.col("k").alias(key),
        F.col("hits").cast("bigint").alias("hits"))


def top_per_group(df: DataFrame, group: str, order: list, k: int, rank_col: str = "rank",
                  salt_by: list[str] | None = None, salt_buckets: int = 32) -> DataFrame:
    """Rows ranked 1..k within each ``group`` value by ``order`` (ties broken by the order).

    With ``salt_by``, a group's rows are first spread over ``salt_buckets`` sub-groups by a
    hash of those columns and only each sub-group's own top k survive; the final ranking then
    sees at most k rows per sub-group. The result is the same (a row in a group's top k is in
    its sub-group's top k), but no task has to sort a whole large group.
    """
    if salt_by:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(salt_buckets))
        w1 = Window.partitionBy(F.col(group), salt).orderBy(*order)
        df = df.withColumn("_pre", F.row_number().over(w1)).where(F.col("_pre") <= k).drop("_pre")
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def failure_rate_by(df: DataFrame, key: str) -> DataFrame:
    """Requests, failures (status outside 200-299) and failure share per ``key``."""
    failed = (~F.col("status").between(200, 299)).cast("bigint")
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias("requests"), F.sum(failed).alias("failures"))
    return agg.withColumn("failure_share", F.col("failures") / F.col("requests"))


def approx_distinct_by(df: DataFrame, key: str, value: str, name: str, lg_k: int = 12) -> DataFrame:
    """HyperLogLog estimate of distinct non-null ``value`` per ``key``.

    Uses the DataSketches HLL sketch (relative standard error about 1.04 / 2^(lg_k / 2), 1.6%
    at the default): partial sketches merge across partitions, and a key with few values keeps
    a small, near-exact list instead of a full register array, which matters when most keys
    are small.
    """
    # The sketch skips empty strings, so it gets hashes, among which the empty string is a value too.
    hashed = F.when(F.col(value).isNotNull(), F.xxhash64(value))
    sketch = F.hll_sketch_agg(hashed, lg_k)
    return df.groupBy(key).agg(F.hll_sketch_estimate(sketch).cast("bigint").alias(name))


def approx_quantiles_by(df: DataFrame, key: str, value: str, quantiles: dict[str, float],
                        accuracy: int = 10_000, count_name: str | None = None) -> DataFrame:
    """Approximate quantiles of ``value`` per ``key``; each result occurs among the values."""
    names = list(quantiles)
    aggs = [F.percentile_approx(value, [quantiles[n] for n in names], accuracy).alias("q")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    agg = df.groupBy(key).agg(*aggs)
    extra = [count_name] if count_name else []
    return agg.select(key, *extra, *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def _counts_in_ranges(rows: DataFrame, length: int, span: int) -> DataFrame:
    """Exact hits of each key for every window start of its range.

    ``rows`` holds (q, k, t, c): c rows of key k at second t >= q * span, for the windows
    [s, s + length) with s in [q * span, q * span + span). Each count enters at the first
    window start that sees it (clipped to the range) and leaves after the last; running sums
    per (q, k) give constant stretches, expanded to their starts. Returns (q, k, s, hits) for
    hits > 0.
    """
    lo = F.col("q") * span
    enter = F.greatest(F.col("t") - (length - 1), lo)
    events = rows.select("q", "k", F.explode(F.array(
        F.struct(enter.alias("at"), F.col("c").alias("d")),
        F.struct((F.col("t") + 1).alias("at"), (-F.col("c")).alias("d")))).alias("e"))
    changes = (events.where(F.col("e.at") < lo + span)
               .groupBy("q", "k", F.col("e.at").alias("at")).agg(F.sum("e.d").alias("d")))
    w = Window.partitionBy("q", "k").orderBy("at")
    levels = changes.select(
        "q", "k", "at",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("hits"),
        F.coalesce(F.lead("at").over(w), F.col("q") * span + span).alias("until"))
    stretches = levels.where(F.col("hits") > 0)
    return stretches.select("q", "k", "hits", F.explode(F.sequence(F.col("at"), F.col("until") - 1)).alias("s"))


def top_sliding_keys(df: DataFrame, time_col: str, key: str, k: int = 10, length: int = WINDOW_SECONDS,
                     count_col: str | None = None, span: int = 60) -> DataFrame:
    """The ``k`` keys with most rows in every window [s, s + length) starting each second.

    Ranked by hits descending, then key ascending; windows and keys without rows give none.
    Exact, without expanding every key into every window it touches. Window starts are grouped
    into ranges of ``span`` seconds (``span`` divides ``length``); for the range starting at
    q * span:

    * every window of the range contains the core seconds [q * span + span,
      q * span + length), so a key's core count is a lower bound of its hits in each of them,
      and the k-th largest core count is a floor under every window's k-th largest hits;
    * every window lies inside [q * span, q * span + length + span), so a key's count there is
      an upper bound of its hits in each of them.

    A key whose upper bound is below the floor cannot rank anywhere in the range. Only the
    remaining (key, range) pairs are expanded to exact hits per window start and ranked. With
    heavy-tailed keys the floor is high and almost every key drops out; where a range holds
    fewer than k keys nothing can be dropped, but then there is little to expand.
    """
    if length % span:
        raise ValueError("span must divide the window length")
    parts = length // span
    weight = F.col(count_col) if count_col else F.lit(1)
    # Per-second counts feed two passes; they are materialized once.
    steps = reliable_checkpoint(
        df.select(F.col(key).alias("k"),
                  F.floor(F.unix_micros(F.col(time_col)) / F.lit(1_000_000)).cast("bigint").alias("t"),
                  weight.alias("w"))
        .groupBy("k", "t").agg(F.sum("w").cast("bigint").alias("c")))
    sub = F.floor(F.col("t") / span).cast("bigint")
    # A second in sub-range b serves the ranges q = b - j, j = 0..parts; it is in their core
    # for j = 1..parts-1.
    served = F.explode(F.array(*[F.struct((sub - j).alias("q"), F.lit(0 < j < parts).alias("core"))
                                 for j in range(parts + 1)])).alias("r")
    step_rows = steps.select("k", "t", "c", served).select("k", "t", "c", "r.q", "r.core")
    per_sub = steps.groupBy("k", sub.alias("b")).agg(F.sum("c").alias("c"))
    bounds = (per_sub.select("k", "c", F.explode(F.array(*[
        F.struct((F.col("b") - j).alias("q"), F.lit(0 < j < parts).alias("core")) for j in range(parts + 1)]))
        .alias("r")).groupBy(F.col("r.q").alias("q"), "k")
        .agg(F.sum("c").alias("ub"), F.sum(F.when(F.col("r.core"), F.col("c")).otherwise(0)).alias("lb")))
    kth = (top_per_group(bounds.where(F.col("lb") > 0), "q", [F.desc("lb"), F.asc("k")], k,
                         rank_col="_r", salt_by=["k"])
           .where(F.col("_r") == k).select("q", F.col("lb").alias("floor")))
    survivors = (bounds.join(kth, "q", "left")
                 .where(F.col("ub") >= F.coalesce(F.col("floor"), F.lit(0))).select("q", "k"))
    exact = _counts_in_ranges(step_rows.join(survivors, ["q", "k"], "left_semi"), length, span)
    ranked = top_per_group(exact, "s", [F.desc("hits"), F.asc("k")], k, salt_by=["k"])
    return ranked.select(F.timestamp_seconds(F.col("s")).alias("window_start"), "rank",
                         F.col("k").alias(key), F.col("hits").cast("bigint").alias("hits"))


def visits(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits of each ``host``: runs of (line_id, host, event_time, url) rows at most ``gap_seconds`` apart.

    Rows in one time slot as long as the gap always belong together, so they are aggregated
    first; only one row per host and slot is put in order, however busy the host is.
    """
    order = F.struct("event_time", "line_id")
    slots = requests.groupBy("host", F.floor(F.unix_seconds("event_time") / gap_seconds).alias("slot")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("n"),
        F.min_by("url", order).alias("entry"), F.max_by("url", order).alias("exit"))
    in_order = Window.partitionBy("host").orderBy("slot")
    idle = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(idle <= gap_seconds * 1_000_000, 0).otherwise(1)
    numbered = slots.withColumn("begins", begins).withColumn("visit", F.sum("begins").over(in_order))
    return numbered.groupBy("host", "visit").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("requests"),
        F.min_by("entry", "slot").alias("entry_url"), F.max_by("exit", "slot").alias("exit_url")).drop("visit")
