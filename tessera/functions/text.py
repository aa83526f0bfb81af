"""Tokenizers, stop words and text lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default stop words of the word counts: the 79 words below (sorted), plus the empty string,
# which the tokenizer's empty pieces would otherwise produce.
STOP_WORDS = (
    "a about add all an and are as at be but by can come day do does doing done for from get "
    "go has have having here how i if in into is it its just let me more much my new no not "
    "of on one or other out own people re s so some such t than that the their them there "
    "they this those to try up was we what will with work yes you your"
).split()

# Word separators: every run of characters other than ASCII letters, digits and underscore,
# so accented letters split words ('café' gives 'caf') and underscores stay inside them.
WORD_SEPARATOR = r"[^A-Za-z0-9_]+"

# Runs of white space as Java's \s defines it.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def word_tokens(text: Column, separator: str = WORD_SEPARATOR) -> Column:
    """Array of lower-cased pieces of ``text`` split at ``separator``, empties dropped.

    Splits before lower-casing, so only ASCII word characters ever join a word.
    """
    pieces = F.transform(F.split(text, separator), lambda p: F.lower(p))
    return F.filter(pieces, lambda p: p != F.lit(""))


def content_words(text: Column, stop_words=None, separator: str = WORD_SEPARATOR) -> Column:
    """``word_tokens`` without stop words."""
    stops = STOP_WORDS if stop_words is None else list(stop_words)
    stop_array = F.array(*[F.lit(w) for w in stops]) if stops else F.array().cast("array<string>")
    return F.filter(word_tokens(text, separator), lambda w: ~F.array_contains(stop_array, w))


def whitespace_tokens(text: Column) -> Column:
    """Pieces of ``text`` split at runs of white space, empties dropped, case kept."""
    return F.filter(F.split(text, WHITESPACE_RUN), lambda p: p != F.lit(""))


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: a character outside the basic plane counts 2."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("bigint")
