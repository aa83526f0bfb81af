"""Secrets in texts: known key formats, and values of credentials that would be costly to guess.

Formats find keys that look like keys. A password in a sentence has no format, so values that
stand where a credential stands are rated by the guesses that an informed attacker needs: the
cheapest way to build the value from common words, dates, repeats, keyboard walks and characters
tried one by one.
"""

from __future__ import annotations

import re
from base64 import b64decode
from functools import lru_cache
from itertools import pairwise
from math import inf, log10

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_bpe import read_ranks
from tessera.llm.shared import on_workers

# Kind, pattern, group whose length counts, least length. Matches are leftmost and don't overlap.
FORMATS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
]
GUESS = "guess"
# A word for a credential, a sign or verb that assigns it, and the value up to a space or quote. The word may end a
# longer name; short ones, which other words end in too, only after an underscore or where a capital begins them.
CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|api[ _-]?key|credentials?"""
                     r"""|(?:\b|(?<=_)|(?-i:(?<=[a-z0-9])(?=[A-Z])))(?:pass|login|pin))"""
                     r"""["']?(?: is | was |\x20*(?:[:=]|=>)\x20*)["'`]?([^\s"'`]{6,})""", re.ASCII | re.IGNORECASE)
KEYWORD = re.compile("pass|pwd|secret|token|key|credential|login|pin", re.ASCII | re.IGNORECASE)
CLAUSE_ENDS = ",;:.)]}>"
# Power of ten of the guesses from which a value counts as a secret.
COSTLY = 8.0

# Words often found in passwords, the most frequent first.
COMMON_WORDS = """password qwerty dragon monkey letmein football iloveyou admin welcome login princess sunshine master
hello freedom whatever trustno shadow ashley michael ninja mustang baseball superman batman love secret summer winter
spring autumn monday friday january december flower cookie computer internet service server system test user guest root
changeme default access pass word key token money hunter killer soccer hockey tiger jordan thomas robert daniel andrew
charlie george pepper ginger cheese orange purple yellow black white green silver golden diamond star magic angel
family mother father sister brother forever lucky happy""".split()
LONGEST_WORD = 20
KEY_ROWS = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm"]
# Characters written for letters in passwords.
PLAIN = str.maketrans("@4310$57", "aaeiosst")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
REPEAT = re.compile(r"(.{1,8}?)\1+", re.DOTALL)


@lru_cache(maxsize=1)
def word_ranks(folder: str | None = None) -> dict[str, int]:
    """Words by how soon they are tried: those often found in passwords, then those of a tokenizer's rank file.

    Its tokens come about in the order of their frequency, so whole words among them make a dictionary of many languages.
    """
    ranked = sorted((int(rank), b64decode(token)) for token, rank in map(bytes.split, read_ranks(folder).splitlines()))
    tokens = (token.decode(errors="ignore") for _, token in ranked if token[:1] == b" ")
    words = dict.fromkeys([*COMMON_WORDS, *(token[1:].lower() for token in tokens if token[1:].isalpha())])
    return {word: rank for rank, word in enumerate(words, 1) if 3 <= len(word) <= LONGEST_WORD}


@lru_cache(maxsize=1)
def _neighbours() -> set[tuple[str, str]]:
    """Pairs of keys next to each other, in a row or from one row to the next."""
    pairs = {pair for row in KEY_ROWS for pair in pairwise(row)}
    for upper, lower in pairwise(KEY_ROWS):
        for i, key in enumerate(lower):
            pairs |= {(key, other) for other in upper[i:i + 2]}
    return pairs | {(b, a) for a, b in pairs}


def _one_by_one(character: str) -> float:
    """Power of ten of the characters to try for one of this kind."""
    if character.isdigit():
        return 1.0
    return log10(26) if character.isalpha() and character.isascii() else log10(33)


def guess_cost(value: str, ranks: dict[str, int] | None = None) -> float:
    """Power of ten of the guesses for ``value`` by its cheapest segmentation, with words by rank (by default ``word_ranks()``).

    ``best[i]`` is the least cost of the first i characters; every segment that starts at i offers
    a cost to the place where it ends. Each segment also costs the choice of its kind.
    """
    ranks = word_ranks() if ranks is None else ranks
    lower = value.lower()
    plain = lower.translate(PLAIN)
    near = _neighbours()
    best = [0.0] + [inf] * len(value)
    kind = log10(5)
    walk_end = 0
    repeat_end = 0
    for i, character in enumerate(value):
        def offer(end: int, cost: float, start: float = best[i]) -> None:
            best[end] = min(best[end], start + cost)

        offer(i + 1, _one_by_one(character))
        for end in range(i + 3, min(len(value), i + LONGEST_WORD) + 1):
            if rank := ranks.get(lower[i:end]) or ranks.get(plain[i:end]):
                offer(end, kind + log10(rank) + (value[i:end] not in ranks) * log10(4))
        if date := DATE.match(value, i):
            offer(date.end(), kind + log10(200 if date.end() == i + 4 else 200 * 365))
        if i >= walk_end:
            walk_end = i + 1
            while walk_end < len(value) and (lower[walk_end - 1], lower[walk_end]) in near:
                walk_end += 1
        if walk_end - i >= 3:
            offer(walk_end, kind + log10(37) + log10(walk_end - i))
        if i >= repeat_end and (repeat := REPEAT.match(value, i)) and repeat.end() - i >= 3:
            repeat_end = repeat.end()
            unit = repeat[1]
            offer(repeat_end, kind + sum(map(_one_by_one, unit)) + log10((repeat_end - i) / len(unit)))
    return best[-1]


def secret_spans(text: str, costly: float = COSTLY, ranks: dict[str, int] | None = None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, in the order of starts and then of kinds.

    A credential's value is added as ``guess`` unless a format has found all of it already, but for
    marks that end a clause. It may overlap what a format found.
    """
    found = [(m.start(), order, kind, m.end()) for order, (kind, pattern, group, least) in enumerate(FORMATS)
             for m in pattern.finditer(text) if len(m[group]) >= least]
    taken = [(start, end) for start, _, _, end in found]
    for m in CONTEXT.finditer(text):
        start, end = m.span(1)
        written = start + len(m[1].rstrip(CLAUSE_ENDS))
        if not any(s <= start and written <= e for s, e in taken) and guess_cost(m[1][:written - start], ranks) >= costly:
            found.append((start, len(FORMATS), GUESS, end))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def found_secrets(docs: DataFrame, costly: float = COSTLY, ranks: dict[str, int] | None = None) -> DataFrame:
    """doc_id and ``found``: the spans of each text's secrets, in characters with exclusive ends.

    A null text counts as empty and has none. Each row counts by itself, repeated ids included.
    ``ranks`` are the words that an attacker tries, by default ``word_ranks()``.
    """
    shared = on_workers(docs.sparkSession).sparkContext.broadcast(ranks or word_ranks())  # a dictionary of a few MB at most

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [{"kind": kind, "start": start, "end": end}
                                       for kind, start, end in secret_spans(text or "", costly, shared.value)])

    return docs.select("doc_id", scan("text").alias("found"))


def scanned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: how many of each format, their digest, and all spans as text."""
    found = found_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def of(kind: str):
        return F.filter("found", lambda span: span.kind == kind)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")

    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex", GUESS)],
        F.sha2(listed(F.filter("found", lambda span: span.kind != GUESS)), 256).alias("base_sha256"),
        listed("found").alias("spans"))
