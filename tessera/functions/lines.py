"""Parsers for the small text-line formats: quoted names and adjacency lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import WHITESPACE_RUN

_EDGE_SPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def quoted_name_id(value: Column) -> Column:
    """Id before the first double quote, trimmed of white space, as a 64-bit integer.

    Null when the line holds no quote or the id is not an integer.
    """
    head = F.substring_index(value, '"', 1)
    return F.when(F.instr(value, '"') > 0,
                  F.regexp_replace(head, _EDGE_SPACE, "").try_cast("bigint"))


def quoted_name(value: Column) -> Column:
    """Text after the first quote up to the next quote or the line end, untrimmed.

    Null when the line holds no quote or the name is empty.
    """
    rest = F.substr(value, F.instr(value, '"') + 1)
    name = F.substring_index(rest, '"', 1)
    return F.when((F.instr(value, '"') > 0) & (name != F.lit("")), name)


def adjacency_head(tokens: Column) -> Column:
    """First token of an adjacency line as a 64-bit id."""
    return F.get(tokens, 0).try_cast("bigint")


def adjacency_neighbors(tokens: Column) -> Column:
    """All tokens after the first as 64-bit ids, in line order, repeats kept."""
    rest = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    ids = F.transform(rest, lambda t: t.try_cast("bigint"))
    return F.filter(ids, lambda i: i.isNotNull())


def line_tokens(value: Column) -> Column:
    """White-space separated tokens of a line, empties dropped."""
    return F.filter(F.split(value, WHITESPACE_RUN), lambda p: p != F.lit(""))
