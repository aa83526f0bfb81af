"""A partitioned, replayable stream over a parquet table ordered by an arrival-time column.

Offsets are arrival times in microseconds: a micro-batch covers the rows whose time lies in
[start, end). Each batch is split into one input partition per parquet row group that can
hold such rows (row-group statistics prune the rest), and the partitions are read on the
executors with PyArrow, so a replay of a large table runs in parallel and never passes
through the driver. Because offsets name fixed time ranges of immutable files, any batch can
be re-read identically after a failure or restart.

Register once per session with ``register(spark)``; then

    spark.readStream.format("arrival_replay").schema(ddl)
         .option("path", table_path).option("timeColumn", "arrived_at").load()

``endTime`` (microseconds, exclusive) stops the replay at a given arrival time. ``rowsPerBatch``
lets a live query work through a backlog in steps of about so many rows, so that results come as the
replay goes; each step is planned from the row groups' time ranges and row counts. Every batch reads
the row groups it touches as a whole, so steps much smaller than a row group cost more. A query that
drains its input and ends takes a single batch, so leave the option out there.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SOURCE_NAME = "arrival_replay"
_BEFORE_ALL = -(1 << 62)


def _filesystem(path: str):
    from pyarrow import fs
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _parquet_files(path: str) -> list[str]:
    from pyarrow import fs
    filesystem, root = _filesystem(path)
    info = filesystem.get_file_info(root)
    if info.type == fs.FileType.File:
        return [root]
    selector = fs.FileSelector(root, recursive=True)
    return sorted(f.path for f in filesystem.get_file_info(selector)
                  if f.type == fs.FileType.File and not f.base_name.startswith(("_", ".")))


def batch_end(groups: list[tuple[int, int, int]], start: int, rows: int) -> int:
    """The time before which about ``rows`` rows follow ``start``, for row groups given by first time, last time and rows.

    The rows of a group are taken to be spread evenly over its time.
    """
    rates = [(max(first, start), last + 1, n / (last + 1 - first)) for first, last, n in groups if last >= start]
    changes = sorted([(begin, rate) for begin, _, rate in rates] + [(end, -rate) for _, end, rate in rates])
    now, rate, left = start, 0.0, float(rows)
    for time, change in changes:
        if rate > 0 and rate * (time - now) >= left:
            return max(start + 1, now + round(left / rate))
        left -= max(rate, 0.0) * (time - now)
        now, rate = time, rate + change
    return now


class _RowGroup(InputPartition):
    def __init__(self, uri: str, file: str, group: int, start: int, end: int):
        self.uri, self.file, self.group, self.start, self.end = uri, file, group, start, end


class _ArrivalReplayReader(DataSourceStreamReader):
    def __init__(self, options: dict, schema):
        self.path = options["path"]
        self.time_col = options.get("timeColumn", "arrived_at")
        self.end_time = int(options["endTime"]) if options.get("endTime") else None
        self.rows = int(options["rowsPerBatch"]) if options.get("rowsPerBatch") else None
        self.columns = [f.name for f in schema.fields]
        # Files don't change, so each footer is read once, however many batches follow.
        self.footers = {}
        self.reached = _BEFORE_ALL

    def _groups(self) -> list[tuple[str, int, int, int, int]]:
        """(file, row group, first time, last time, rows) of every row group with a time."""
        files = _parquet_files(self.path)
        for file in files:
            if file not in self.footers:
                self.footers[file] = self._footer(file)
        return [group for file in files for group in self.footers[file]]

    def _footer(self, file: str) -> list[tuple[str, int, int, int, int]]:
        import pyarrow.compute as pc
        import pyarrow.parquet as pq
        filesystem, _ = _filesystem(self.path)
        groups = []
        with filesystem.open_input_file(file) as fh:
            parquet = pq.ParquetFile(fh)
            column = parquet.schema_arrow.get_field_index(self.time_col)
            for g in range(parquet.num_row_groups):
                stats = parquet.metadata.row_group(g).column(column).statistics
                if stats is not None and stats.has_min_max:
                    first, last = _micros(stats.min), _micros(stats.max)
                else:
                    ends = pc.min_max(_to_micros(parquet.read_row_group(g, columns=[self.time_col]).column(0)))
                    first, last = ends["min"].as_py(), ends["max"].as_py()
                if first is not None:
                    groups.append((file, g, first, last, parquet.metadata.row_group(g).num_rows))
        return groups

    def initialOffset(self) -> dict:
        return {"t": _BEFORE_ALL}

    def latestOffset(self) -> dict:
        ahead = [group[2:] for group in self._groups() if group[3] >= self.reached]
        end = max((last + 1 for _, last, _ in ahead), default=self.reached)
        if self.rows and ahead:
            end = min(end, batch_end(ahead, self.reached, self.rows))
        if self.end_time is not None:
            end = min(end, self.end_time)
        return {"t": max(end, self.reached)}

    def partitions(self, start: dict, end: dict):
        # Spark also calls this when a query restarts, which tells how far it has come.
        since, self.reached = int(start["t"]), int(end["t"])
        return [_RowGroup(self.path, file, g, since, self.reached) for file, g, first, last, _ in self._groups()
                if last >= since and first < self.reached and since < self.reached]

    def read(self, partition: _RowGroup):
        import pyarrow.compute as pc
        import pyarrow.parquet as pq
        filesystem, _ = _filesystem(partition.uri)
        with filesystem.open_input_file(partition.file) as fh:
            table = pq.ParquetFile(fh).read_row_group(partition.group, columns=self.columns)
        table = _utc_micro_timestamps(table)
        t = _to_micros(table.column(self.time_col))
        keep = pc.and_(pc.greater_equal(t, partition.start), pc.less(t, partition.end))
        for batch in table.filter(keep).to_batches():
            yield batch

    def commit(self, end: dict) -> None:
        pass


def _utc_micro_timestamps(table):
    """Cast every timestamp column to UTC microseconds (INT96 files read as naive nanoseconds)."""
    import pyarrow as pa
    import pyarrow.compute as pc
    target = pa.timestamp("us", tz="UTC")
    for i, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type) and field.type != target:
            col = table.column(i)
            if field.type.tz is None:
                col = pc.assume_timezone(col, "UTC")
            table = table.set_column(i, field.name, pc.cast(col, target, safe=False))
    return table


def _to_micros(column):
    """Microseconds since the epoch of a timestamp column, whatever its unit and zone."""
    import pyarrow as pa
    import pyarrow.compute as pc
    if column.type.tz is None:
        column = pc.assume_timezone(column, "UTC")
    return pc.cast(pc.cast(column, pa.timestamp("us", tz="UTC"), safe=False), pa.int64())


def _micros(value) -> int:
    import datetime as dt
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return int(value)


class ArrivalReplaySource(DataSource):
    """Stream a parquet table in arrival-time order (see the module docstring)."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self):
        raise ValueError("arrival_replay needs a schema: use readStream.schema(...)")

    def streamReader(self, schema):
        return _ArrivalReplayReader(self.options, schema)


def _pickle_by_value() -> None:
    """Send this module's code with the source instead of importing it on the workers.

    Spark runs the source's offset and read calls in Python workers, which may not have this
    package installed (a source tree on the driver only); pickling the module by value lets
    them run it all the same. An installed package is imported normally.
    """
    import sys

    from pyspark import cloudpickle
    module = sys.modules[__name__]
    if "-packages" not in (module.__file__ or ""):
        cloudpickle.register_pickle_by_value(module)


def register(spark: SparkSession) -> None:
    """Register the source with the session."""
    _pickle_by_value()
    spark.dataSource.register(ArrivalReplaySource)
