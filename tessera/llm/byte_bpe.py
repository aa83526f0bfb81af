"""Byte-level BPE over whole texts: encoding and decoding by reduction of a tree of text halves.

A text is cut in halves down to short leaves. Leaves are encoded one by one; neighbours are then
joined by encoding anew only a window around the cut. The window grows to the nearest places on
both sides where a match of the split pattern ends whatever surrounds it, so tokens outside the
window cannot change. Joining is associative, and the result equals encoding the text in one go.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import on_workers

# How the vocabularies split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No match of SPLIT runs on from a letter into another kind of character, or into white space.
SURE_END = regex.compile(r"\p{L}(?=\P{L})|\S(?=[ \t\r\n])")
LEAF = 4096
RANKS = "byte_bpe_multi_50k.tiktoken"


class Codec:
    """Encoder and decoder of one vocabulary, given as the bytes of its rank file."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._text = tiktoken.Encoding("text", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        # Takes a text as one match, for runs too long for the pattern's backtracking.
        self._match = tiktoken.Encoding("match", pat_str="(?s:.+)", mergeable_ranks=table, special_tokens={})
        self._split = regex.compile(SPLIT)
        self.sizes = np.zeros(max(table.values()) + 1, np.int64)
        for token, rank in table.items():
            self.sizes[rank] = len(token)

    def encode(self, text: str) -> list[int]:
        if len(text) <= LEAF:
            return self._text.encode_ordinary(text)
        half = len(text) // 2
        return self._join(text[:half], self.encode(text[:half]), text[half:], self.encode(text[half:]))

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= LEAF:
            return self._text.decode_bytes(ids)
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])

    def _join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        start, end = _last_sure_end(left), _first_sure_end(right)
        window = left[start:] + right[:end]
        if len(window) <= 2 * LEAF:
            between = self._text.encode_ordinary(window)
        else:
            between = [i for match in self._split.findall(window) for i in self._match.encode_ordinary(match)]
        keep = len(left_ids) - self._count(reversed(left_ids), len(left[start:].encode()))
        skip = self._count(right_ids, len(right[:end].encode()))
        return left_ids[:keep] + between + right_ids[skip:]

    def _count(self, ids, size: int) -> int:
        """How many tokens from the front of ``ids`` make up ``size`` bytes."""
        n = 0
        for i in ids if size else ():
            size -= self.sizes[i]
            n += 1
            if size <= 0:
                break
        return n


def _last_sure_end(text: str) -> int:
    reach = 64
    while True:
        ends = [m.end() for m in SURE_END.finditer(text, max(0, len(text) - reach))]
        if ends or reach >= len(text):
            return ends[-1] if ends else 0
        reach *= 2


def _first_sure_end(text: str) -> int:
    found = SURE_END.search(text)
    return found.end() if found else len(text)


@lru_cache(maxsize=4)
def codec(ranks: bytes) -> Codec:
    """The codec of a rank file's bytes, built once in each Python process."""
    return Codec(ranks)


def read_ranks(folder: str | None = None, name: str = RANKS) -> bytes:
    """The rank file ``name`` of ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoder(spark: SparkSession, ranks: bytes):
    """A function from a text column to its token ids, packed as little-endian unsigned 32-bit integers.

    A null text counts as empty and has no tokens.
    """
    shared = on_workers(spark).sparkContext.broadcast(ranks)  # a vocabulary of a few MB at most

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        bpe = codec(shared.value)
        return texts.map(lambda text: np.array(bpe.encode(text or ""), "<u4").tobytes())

    # Spark would otherwise encode again for each further use of the column.
    return encode.asNondeterministic()


def decoder(spark: SparkSession, ranks: bytes):
    """A function from a column of packed token ids to the bytes that they stand for; null gives none."""
    shared = on_workers(spark).sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decode(packed: pd.Series) -> pd.Series:
        bpe = codec(shared.value)
        return packed.map(lambda ids: bpe.decode(np.frombuffer(ids or b"", "<u4").tolist()))

    return decode


def token_count(packed: Column) -> Column:
    """Number of tokens in a column of packed ids."""
    return (F.octet_length(packed) / 4).cast("long")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = read_ranks()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    ids = docs.select("doc_id", encoder(spark, ranks)("text").alias("ids"))
    decoded = ids.withColumn("decoded", decoder(spark, ranks)("ids"))
    return decoded.select("doc_id", token_count(F.col("ids")).alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
