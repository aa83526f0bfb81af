"""Tables that long streams write: their state after each batch, and rows that add up.

Both count only folders whose write was completed, and both remove only folders that the same
run of the stream wrote: what an earlier run left behind stays on disk and is not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Snapshots that stay for readers that have just begun and for a batch that is repeated.
KEPT = 20
# Folders of one size that are merged into one of the next size.
MERGED = 16


class _Folders:
    """Folders ``name=value`` under ``path``, and which of them this run wrote."""

    def __init__(self, spark: SparkSession, path: str, name: str, schema: str):
        self.spark, self.path, self.name, self.schema = spark, path, name, schema
        self.written: set[str] = set()

    def complete(self) -> list[str]:
        """Values of the folders that were written to their end."""
        marks = self._path(f"{self.path}/{self.name}=*/_SUCCESS")
        found = self._system().globStatus(marks)
        return [status.getPath().getParent().getName().split("=", 1)[1] for status in found or []]

    def write(self, rows: DataFrame, value: str) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{self.name}={value}")
        self.written.add(value)

    def read(self, values: list[str]) -> DataFrame:
        if not values:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{self.name}={value}" for value in values])

    def remove(self, values: list[str]) -> None:
        for value in self.written.intersection(values):
            self._system().delete(self._path(f"{self.path}/{self.name}={value}"), True)
            self.written.remove(value)

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _system(self):
        return self._path(self.path).getFileSystem(self.spark._jsc.hadoopConfiguration())


class Snapshots:
    """A stream's whole state after each batch; every batch goes on from the one before it.

    A repeated batch finds the same predecessor as the first time. The last ``KEPT`` snapshots stay.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.folders = _Folders(spark, path, "batch", schema)

    def latest(self, before: int | None = None) -> DataFrame:
        """The newest snapshot, or the newest that was written before batch ``before``; empty if there is none."""
        ids = [i for i in map(int, self.folders.complete()) if before is None or i < before]
        return self.folders.read([str(max(ids))] if ids else [])

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Save the state after a batch, and return it as read from its files."""
        self.folders.write(rows, str(batch_id))
        # Counted by snapshots, not by batches: batches that change nothing write none.
        self.folders.remove(sorted(self.folders.complete(), key=int)[:-KEPT])
        return self.folders.read([str(batch_id)])


class BatchRows:
    """Rows that a stream adds batch by batch, with their ``batch``, in few folders.

    As soon as ``MERGED`` folders of one size have come together, they become one of the next size,
    so n batches lie in at most ``MERGED`` folders for each power of ``MERGED`` up to n. A merged
    folder takes the place of its parts the moment its write is complete, so readers see each row
    once at any time. The parts go with the next merge, for the sake of readers that hold them.
    A batch that is repeated replaces its own rows; only batches before it are merged.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.folders = _Folders(spark, path, "batches", f"{schema}, batch bigint")
        self.replaced: list[str] = []

    def current(self) -> list[tuple[int, int, int]]:
        """(size, first batch, last batch) of the folders that hold the table, oldest first."""
        found = sorted((tuple(map(int, value.split("-"))) for value in self.folders.complete()),
                       key=lambda folder: (folder[1], -folder[2], -folder[0]))
        table, end = [], -1
        for folder in found:
            if folder[1] > end:
                table.append(folder)
                end = folder[2]
        return table

    def add(self, rows: DataFrame, batch_id: int) -> None:
        self._merge(batch_id)
        self.folders.write(rows.withColumn("batch", F.lit(batch_id).cast("bigint")), f"0-{batch_id}-{batch_id}")

    def read(self) -> DataFrame:
        return self.folders.read([_value(folder) for folder in self.current()])

    def latest(self, key: str) -> DataFrame:
        """The rows that the newest batch with this ``key`` wrote for it, without the batch."""
        table = self.current()
        rows = self.folders.read([_value(folder) for folder in table])
        if len(table) == 1 and table[0][0] == 0:
            return rows.drop("batch")
        newest = rows.groupBy(key).agg(F.max("batch").alias("batch"))
        return rows.join(newest, [key, "batch"]).drop("batch")

    def _merge(self, before: int) -> None:
        size, parts_before = 0, self.replaced
        while len(parts := [f for f in self.current() if f[0] == size and f[2] < before]) >= MERGED:
            if size == 0:
                self.replaced = []
            values = [_value(folder) for folder in parts]
            # Few files for each merged folder keep files large and the merge spread over tasks.
            self.folders.write(self.folders.read(values).coalesce(MERGED), f"{size + 1}-{parts[0][1]}-{parts[-1][2]}")
            self.replaced = self.replaced + values
            size += 1
        if size:
            self.folders.remove(parts_before)


def _value(folder: tuple[int, int, int]) -> str:
    return "-".join(map(str, folder))
