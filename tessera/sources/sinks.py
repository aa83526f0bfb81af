"""Writers for results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_pairs_as_text(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write one '(key,value)' text line per row into part files under ``path``."""
    line = F.concat(F.lit("("), F.col(key).cast("string"), F.lit(","),
                    F.col(value).cast("string"), F.lit(")"))
    df.select(line.alias("value")).write.mode("overwrite").text(path)
