"""Token counts of the sections of a text, from one encoding of the whole text.

Encoding sections one by one miscounts, as tokens differ at their edges. Here each document is
encoded once; the tokens' character spans are then joined to the sections' spans.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_bpe import Codec, codec, read_ranks
from tessera.llm.shared import on_workers

LINE = r"[^\n]+"
COUNTS = "n_tokens long, n_outside long, sections array<struct<start: int, end: int, n_tokens: int>>"


def deciding_characters(bpe: Codec, text: str, rule: str = "middle") -> np.ndarray:
    """For each token of ``text``, the position of the character that decides where it counts.

    A token may cross the edge of a section. ``first`` and ``last`` count it where its first or
    last character lies, ``middle`` where more of its characters lie (if equal, the earlier part).
    """
    sizes = bpe.sizes[np.array(bpe.encode(text), np.int64)]
    ends = np.cumsum(sizes)
    first, last = ends - sizes, ends - 1
    data = text.encode()
    if len(data) > len(text):
        character = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80) - 1
        first, last = character[first], character[last]
    return {"first": first, "last": last, "middle": (first + last) // 2}[rule]


def section_token_counts(docs: DataFrame, ranks: bytes, sections: str = LINE, rule: str = "middle") -> DataFrame:
    """Tokens of every document, in all and by section.

    ``sections`` is a regular expression; its matches are the sections, by default the lines.
    Returns doc_id, ``n_tokens`` of the whole text, ``n_outside`` of tokens in no section, and
    ``sections`` with their character spans and tokens; the counts add up. A null text counts as
    empty: no tokens, no sections. Each row counts by itself, repeated or null ids included.
    """
    shared = on_workers(docs.sparkSession).sparkContext.broadcast(ranks)

    @F.pandas_udf(COUNTS)
    def count(texts: pd.Series) -> pd.DataFrame:
        bpe, pattern = codec(shared.value), re.compile(sections)
        rows = []
        for text in texts:
            text = text or ""
            at = deciding_characters(bpe, text, rule)
            spans = np.array([m.span() for m in pattern.finditer(text)], np.int64).reshape(-1, 2)
            # Positions ascend, so a section's tokens are those between two places in the order.
            inside = np.diff(np.searchsorted(at, spans), axis=1)[:, 0]
            rows.append((len(at), len(at) - int(inside.sum()),
                         [{"start": s, "end": e, "n_tokens": n} for (s, e), n in zip(spans.tolist(), inside.tolist())]))
        return pd.DataFrame(rows, columns=["n_tokens", "n_outside", "sections"])

    return docs.select("doc_id", count("text").alias("counted")).select("doc_id", "counted.*")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document and of each of its lines."""
    return section_token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_ranks())
