"""Streaming readers: replayed tables, file folders, sockets and message-queue topics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import replay
from tessera.sources.tables import SCHEMAS, table_path


def replay_table(spark: SparkSession, data_dir: str, name: str, time_col: str = "arrived_at",
                 end_time_micros: int | None = None, columns: list[str] | None = None,
                 rows_per_batch: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``data_dir`` in ``time_col`` order with the replay source.

    A live query takes about ``rows_per_batch`` rows at a time; without it, each batch takes all there is.
    """
    replay.register(spark)
    schema = SCHEMAS[name]
    if columns:
        fields = dict(f.strip().split(" ", 1) for f in schema.split(","))
        schema = ", ".join(f"{c} {fields[c]}" for c in columns)
    reader = (spark.readStream.format(replay.SOURCE_NAME).schema(schema)
              .option("path", table_path(data_dir, name)).option("timeColumn", time_col))
    if end_time_micros is not None:
        reader = reader.option("endTime", str(int(end_time_micros)))
    if rows_per_batch is not None:
        reader = reader.option("rowsPerBatch", str(rows_per_batch))
    return reader.load()


def folder_stream(spark: SparkSession, folder: str, schema: str, fmt: str = "parquet",
                  glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of each new file that appears in ``folder``; each file is picked up once."""
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def table_files(spark: SparkSession, data_dir: str, name: str, backlog_triggers: int | None = None) -> DataFrame:
    """Rows of a table's files, each picked up once, whether the table is one file or a folder of them.

    The files that are there at the start are taken in at most ``backlog_triggers`` triggers, or else in one.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    at_once = math.ceil(system.getContentSummary(path).getFileCount() / backlog_triggers) if backlog_triggers else None
    if system.getFileStatus(path).isDirectory():
        return folder_stream(spark, table_path(data_dir, name), SCHEMAS[name], max_files_per_trigger=at_once)
    return folder_stream(spark, data_dir, SCHEMAS[name], glob=f"{name}.parquet", max_files_per_trigger=at_once)


def text_folder_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of each new text file in ``folder``, stamped with the time they were read."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).withColumn("arrived_at", F.current_timestamp())


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket, stamped with their arrival time (for trials, not production)."""
    return (spark.readStream.format("socket").option("host", host).option("port", str(port))
            .option("includeTimestamp", "true").load()
            .select("value", F.col("timestamp").alias("arrived_at")))


def kafka_lines(spark: SparkSession, bootstrap_servers: str, topic: str,
                starting_offsets: str = "earliest") -> DataFrame:
    """Message values of a Kafka topic as UTF-8 lines, with the message timestamp.

    Needs the Kafka connector on the classpath.
    """
    records = (spark.readStream.format("kafka")
               .option("kafka.bootstrap.servers", bootstrap_servers)
               .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return message_lines(records)


def message_lines(records: DataFrame) -> DataFrame:
    """(value, arrived_at) from message-queue records: value decoded as UTF-8, timestamp kept."""
    return records.select(F.col("value").cast("string").alias("value"),
                          F.col("timestamp").alias("arrived_at"))
