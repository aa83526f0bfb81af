"""From raw documents to packed training sequences: a corpus is filtered, deduplicated, freed of personal data and packed.

Each stage takes (spark, docs, sf_dir) and returns the documents that it keeps; the last returns where
each document lies in the training sequences. Between stages the documents are written to shared
storage, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import dart_minhash, line_alignment, packing, pseudonyms, quality
from tessera.llm.shared import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.without_outliers(docs)


def delete_copied_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those of which nothing is left go."""
    left = line_alignment.without_copied_passages(docs).where((F.col("n_deleted") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return dart_minhash.without_near_copies(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with pseudonyms in place of personal data, under the session's key or a random one that nobody keeps."""
    named = pseudonyms.without_personal_data(docs, spark.conf.get("spark.tessera.pseudonymKey", None) or secrets.token_hex(32))
    return named.withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences, with one token to end each text."""
    return packing.packed_tokens(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", delete_copied_passages),
    ("near dedup", keep_one_of_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
