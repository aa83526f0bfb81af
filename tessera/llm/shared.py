"""Helpers of the text operators: tables in shared storage, and hashes of words and shingles."""

from __future__ import annotations

import shutil
import tempfile
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

import tessera
from tessera.session import job_folder

# Words in a shingle, and the similarity from which two texts are near copies.
SHINGLE_WORDS = 5
NEAR = 0.8


def on_workers(spark: SparkSession) -> SparkSession:
    """Make this package importable in the executors' Python, whether or not it is installed there."""
    _send_package(spark.sparkContext.applicationId)
    return spark


@lru_cache(maxsize=None)
def _send_package(application: str) -> None:
    package = Path(tessera.__file__).parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='run-')}/{package.name}", "zip", package.parent, package.name)
    SparkSession.getActiveSession().sparkContext.addPyFile(archive)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then read files that outlive any executor, and joins on the result shuffle both
    sides, which lets Spark split a key that holds a large share of the rows. The files go when
    the session's JVM ends.
    """
    spark = df.sparkSession
    folder = job_folder(spark, name)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    df.write.option("compression", "zstd").parquet(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every output bit depends on every input bit."""
    h = hashes ^ (hashes >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_hashes(text: str, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash every run of ``width`` words, in order; a shorter text is one shingle, no words none."""
    words = text.split()
    if not words:
        return np.empty(0, np.uint64)
    each = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(width, len(words))
    n = len(words) - width + 1
    run = each[:n].copy()
    for i in range(1, width):
        run = mixed(run) + each[i:n + i]
    return mixed(run)


def numbered_shingles(text: str) -> np.ndarray:
    """Shingle hashes in ascending order, each repeat made distinct by its number.

    Two texts then share as many hashes as their bags of shingles have in common, so set
    similarity of these arrays is weighted similarity of the bags.
    """
    found = np.sort(shingle_hashes(text))
    if len(found) > 1 and (found[1:] == found[:-1]).any():
        first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
        nth = np.arange(len(found)) - np.repeat(first, np.diff(np.r_[first, len(found)]))
        found = np.sort(np.where(nth > 0, mixed(found + nth.astype(np.uint64)), found))
    return found
