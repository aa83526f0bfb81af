"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

The fingerprint grows with the text, so a short text can be compared with a very long one that
holds it, which sketches of a fixed size cannot do. Fingerprints merge: that of two texts together
is made of the hashes of both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import on_workers, shingle_hashes, stored

# One hash in this many is kept, of short texts and long ones alike.
SCALE = 4
LIMIT = 2**32 // SCALE
COMPARED = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, " \
           "near_edited double, near_next double, in_edited double, in_next double"


def sketch(text: str) -> np.ndarray:
    """The kept hashes of a text, ascending."""
    hashes = (shingle_hashes(text) >> np.uint64(32)).astype(np.uint32)
    return np.unique(hashes[hashes < LIMIT])


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The fingerprint of all that the texts of two fingerprints hold."""
    return np.union1d(a, b)


def overlap(a: np.ndarray, b: np.ndarray) -> tuple[float, float]:
    """Estimates of the resemblance of two texts and of the share of the first that the second holds.

    Equal fingerprints are alike, also those that kept no hash.
    """
    common = len(np.intersect1d(a, b, assume_unique=True))
    union = len(a) + len(b) - common
    return (common / union if union else 1.0), (common / len(a) if len(a) else 1.0)


def written(hashes: np.ndarray) -> str:
    """Eight hexadecimal digits for each hash."""
    return hashes.astype(">u4").tobytes().hex()


def compare(text: str, own: np.ndarray, following: str, next_sketch: np.ndarray) -> tuple:
    """Fingerprints of a text and of its edited form, whose second half is taken from the next text."""
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    edited_sketch = sketch(edited)
    # Where neither text is long enough for a hash to be kept, only equal words make them alike.
    (near_edited, in_edited), (near_next, in_next) = (
        overlap(own, theirs) if len(own) or len(theirs) else 2 * (float(text.split() == other.split()),)
        for theirs, other in ((edited_sketch, edited), (next_sketch, following)))
    return (len(text), hashlib.sha256(edited.encode()).hexdigest(), written(own), written(edited_sketch),
            near_edited, near_next, in_edited, in_next)


FIELDS = [field.split()[0] for field in COMPARED.split(", ")]


def _compare_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each row with the one after it; the partition's last row leaves with its text instead."""
    part, last, head = TaskContext.get().partitionId(), None, None
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.doc_id, batch.text):
            text = text or ""
            own = sketch(text)
            if last is None:
                head = text
            else:
                rows.append((last[0], *compare(*last[1:], text, own), part, head, None))
                head = None
            last = (doc_id, text, own)
        yield _frame(rows)
    if last is not None:
        yield _frame([(last[0], *[None] * len(FIELDS), part, head, last[1])])


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["doc_id", *FIELDS, "part", "head", "tail"], dtype=object)
    return frame.astype({"doc_id": "Int64", "n_chars": "Int64"} | {f: "float64" for f in FIELDS if f[:3] in ("nea", "in_")})


def _together(compared: DataFrame) -> DataFrame:
    """Both fingerprints of a text in one column: they share many hashes, which then compress to a fraction."""
    return compared.withColumn("fingerprint", F.concat("fingerprint", F.lit(" "), "edited_fingerprint")).drop("edited_fingerprint")


def _apart(stored_rows: DataFrame) -> DataFrame:
    own, edited = (F.split_part("fingerprint", F.lit(" "), F.lit(i)) for i in (1, 2))
    return stored_rows.withColumns({"fingerprint": own, "edited_fingerprint": edited})


def neighbour_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and compare it with an edit of itself and with the next document.

    The edit replaces the last half of a text by the start of the next one, in the order of doc_id;
    after the last comes the first. Null ids come first; rows with equal ids follow each other in
    the order of their texts. A null text counts as empty. A single document is its own next one.

    Documents are sorted across partitions, so each meets the next in its own task. Only the last
    text of each partition is matched with the first of the next one afterwards.
    """
    spark = on_workers(docs.sparkSession)
    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    compared = in_order.mapInPandas(_compare_in_order, f"doc_id long, {COMPARED}, part int, head string, tail string")
    done = _apart(stored(_together(compared), "fingerprints"))
    # Partitions may be empty, so each is told which one follows: two numbers for each partition.
    parts = sorted(row.part for row in done.where("tail is not null").select("part").collect())
    order = spark.createDataFrame([*zip(parts, [*parts[1:], *parts[:1]])], "part int, next_part int")
    heads = done.where("head is not null").select(F.col("part").alias("next_part"), F.col("head").alias("following"))
    ends = done.where("tail is not null").join(F.broadcast(order), "part").join(heads, "next_part")

    @F.pandas_udf(COMPARED)
    def finish(texts: pd.Series, next_texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([compare(a, sketch(a), b, sketch(b)) for a, b in zip(texts, next_texts)], columns=FIELDS)

    last = ends.select("doc_id", finish("tail", "following").alias("compared")).select("doc_id", "compared.*")
    return done.where("tail is null").select("doc_id", *FIELDS).unionByName(last)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with likenesses."""
    return neighbour_fingerprints(spark.read.parquet(f"{sf_dir}/documents.parquet"))
