"""Structured Streaming jobs with checkpointed state and idempotent, per-batch outputs.

Each ``run_*`` function starts one query and, with an ``availableNow`` trigger, waits for it
to drain its input. Outputs written by ``foreachBatch`` go to a folder per batch id and are
overwritten when a batch is replayed after a failure, so a restart neither loses nor repeats
a batch. The matching ``read_*`` function assembles the current result from those folders.
"""
