"""Run one job over a folder of tables and write its result as parquet.

    python -m tessera plans.access_logs.error_alarm_windows /data/tables /data/out/alarms
    python -m tessera plans.followers.pagerank_fixed_rounds /data/tables /data/out/ranks --set rounds=20
    python -m tessera streaming.jobs.access_alarm_stream /data/tables /data/out/alarm

The first argument names a job function of (spark, data_dir) by its module path under
``tessera``. Set ``spark.checkpoint.dir`` (for example with ``--conf`` under spark-submit) to
shared storage for the iterative and streaming jobs.
"""

from __future__ import annotations

import argparse
import ast
import importlib

from tessera.session import build_session


def setting(text: str) -> tuple[str, object]:
    """Read NAME=VALUE; a value that is no Python literal is a string."""
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under tessera, e.g. plans.ratings.item_rating_counts")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", help="folder to write the result to (parquet, replaced)")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="an argument of the job, e.g. rounds=20; numbers are read as such")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tessera.{module_name}"), func_name)
    spark = build_session(app_name=f"tessera {args.job}")
    job(spark, args.data_dir, **dict(map(setting, args.set))).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
