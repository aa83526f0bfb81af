"""Starting and finishing streaming queries."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

ONE_SECOND = {"processingTime": "1 second"}
DRAIN = {"availableNow": True}


def start(writer, checkpoint: str, trigger: dict | None = None, wait: bool | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint and trigger; wait when the trigger drains input."""
    trigger = trigger or ONE_SECOND
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if wait if wait is not None else trigger.get("availableNow") or trigger.get("once"):
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if query.exception() is not None:
            raise query.exception()
    return query


def take_all(query: StreamingQuery) -> None:
    """Let a live query take all input there is, then stop it; a drained query has ended already."""
    try:
        if query.isActive:
            query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def finish(query: StreamingQuery, idle_seconds: float = 3.0) -> None:
    """Let a live query take all input there is, then the batches that follow from it, and stop it."""
    try:
        query.processAllAvailable()
        last = None
        while last != (last := query.lastProgress and query.lastProgress["batchId"]) or query.status["isTriggerActive"]:
            time.sleep(idle_seconds)
        query.processAllAvailable()
    finally:
        query.stop()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch=<id>``, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
