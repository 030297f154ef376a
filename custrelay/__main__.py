"""Run one job from the command line and write its result as Parquet.

    python -m custrelay plans.exports.country_rank /data/tables /data/out/country_rank
    spark-submit --py-files custrelay.zip custrelay/__main__.py plans.delivery.redeliver_failed /data/tables /data/out/r

The job is named by its dotted path under ``custrelay`` (any function of
``(spark, tables_dir)`` in ``plans`` or a module ``jobs``); its DataFrame is
written to a new Parquet folder (an existing folder is an error).
"""

from __future__ import annotations

import argparse
import importlib

from custrelay.session import build_session


def resolve(name: str):
    """The job function ``custrelay.<name>``, from a module of ``plans`` or one named ``jobs``."""
    module_name, _, func_name = name.rpartition(".")
    if not (module_name.startswith("plans.") or module_name.endswith(".jobs")):
        raise SystemExit(f"job must be plans.<module>.<job> or <package>.jobs.<job>, got {name!r}")
    module = importlib.import_module(f"custrelay.{module_name}")
    job = getattr(module, func_name, None)
    if job is None or not callable(job):
        raise SystemExit(f"no job {func_name!r} in custrelay.{module_name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m custrelay", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="dotted job name, for example plans.exports.country_rank")
    parser.add_argument("tables_dir", help="folder holding one <table>.parquet per table")
    parser.add_argument("out_dir", help="new folder for the result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master (default: the submitting environment's)")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    job = resolve(args.job)
    if args.master:
        spark = build_session(args.master, args.shuffle_partitions)
    else:
        spark = build_session_from_submit(args.shuffle_partitions)
    job(spark, args.tables_dir).write.mode("errorifexists").parquet(args.out_dir)


def build_session_from_submit(shuffle_partitions: int):
    """A session for a submitted application: the master comes from spark-submit."""
    from pyspark.sql import SparkSession

    from custrelay.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName("custrelay")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions)).getOrCreate()


if __name__ == "__main__":
    main()
