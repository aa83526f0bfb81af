"""Packing of texts into training sequences of several permitted lengths, by best fit.

Each piece goes, longest first, to the open sequence that it fills best. If none has room, the
length opens that costs least for what it will hold, given the pieces still to come. In the end
each sequence shrinks to the shortest length that holds its pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe
from tessera.llm.shared import on_workers, stored

LENGTHS = (2048, 4096, 8192, 16384)
# Documents that are packed together: enough that half-empty last sequences don't count.
SHARD_DOCUMENTS = 5000
PACKED = "doc_id long, piece int, start long, end long, sequence_id long, offset int, capacity int"


def sequence_cost(length: int) -> float:
    """Cost of a training sequence: its tokens, attention that grows with the square, a fixed part."""
    return 256 + length + length * length / 32768


def best_fit(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For sizes in descending order: the sequence, offset in it and its final length for each.

    No size may exceed the greatest length.
    """
    lengths = tuple(sorted(lengths))
    smaller = np.concatenate([np.cumsum(sizes[::-1])[::-1], [0]])  # sum of the sizes from a place on
    rising = -sizes
    room: dict[int, list[int]] = {}  # open sequences by the room that is left
    rooms: list[int] = []
    used: list[int] = []
    sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for i, size in enumerate(sizes.tolist()):
        at = bisect_left(rooms, size)
        if at < len(rooms):
            left = rooms[at]
            chosen = room[left].pop()
            if not room[left]:
                del room[left], rooms[at]
        else:
            def cost(length: int) -> float:
                # What fits beside the piece: later ones no longer than the rest of the sequence.
                fits = smaller[max(i + 1, int(np.searchsorted(rising, size - length)))]
                return sequence_cost(length) / (size + min(length - size, fits))

            left = min((length for length in lengths if length >= size), key=cost)
            chosen = len(used)
            used.append(0)
        sequence[i], offset[i] = chosen, used[chosen]
        used[chosen] += size
        left -= size
        if left:
            if left not in room:
                room[left] = []
                insort(rooms, left)
            room[left].append(chosen)
    final = np.array(lengths)[np.searchsorted(lengths, used)] if used else np.empty(0, np.int64)
    return sequence, offset, final[sequence]


def packed(docs: DataFrame, size: Column, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Where every document goes: one row for each piece of it, none for a document of no size.

    ``size`` gives a document's tokens, or bytes for a model that reads bytes; null counts as none.
    Longer documents than the greatest length are cut into pieces from ``start`` to ``end``. A piece
    lies at ``offset`` in sequence ``sequence_id`` of length ``capacity``. Documents are dealt by a
    hash into shards that are packed side by side. Rows that repeat an id are packed each.
    """
    on_workers(docs.sparkSession)
    longest = max(lengths)
    shards = max(1, -(-docs.count() // SHARD_DOCUMENTS))
    sized = docs.select("doc_id", size.cast("long").alias("size")).where("size > 0")
    pieces = sized.select("doc_id", "size", F.posexplode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(longest).cast("long")))
                          .alias("piece", "start")).withColumn("end", F.least(F.col("start") + longest, F.col("size")))
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "size", "piece"), F.lit(shards)))

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        length = shard.end - shard.start
        shard = shard.assign(length=length).sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        sequence, offset, capacity = best_fit(shard.length.to_numpy(np.int64), lengths)
        return shard.assign(sequence_id=shard.shard * 2**32 + sequence, offset=offset, capacity=capacity)[
            ["doc_id", "piece", "start", "end", "sequence_id", "offset", "capacity"]]

    return dealt.drop("size").groupBy("shard").applyInPandas(pack, PACKED)


def packed_tokens(docs: DataFrame) -> DataFrame:
    """Where the tokens of every document go, with one token to end each text."""
    ids = byte_bpe.encoder(docs.sparkSession, byte_bpe.read_ranks())("text")
    sized = stored(docs.select("doc_id", byte_bpe.token_count(ids).alias("n_tokens")), "token-counts")
    return packed(sized, F.col("n_tokens") + 1)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the tokens of all documents lie in the training sequences."""
    return packed_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"))
