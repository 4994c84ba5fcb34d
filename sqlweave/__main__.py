"""Run one job from the command line.

    python -m sqlweave clicks.daily_id_frequency_split /data/tables --arg date=2024-03-07
    python -m sqlweave flags.match_flag_all_days /data/tables --output /data/out/flags --format parquet

The job is named as ``<module>.<function>`` inside ``sqlweave.jobs``. Without
``--output`` the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import ast
import importlib

from sqlweave.session import local_session


def resolve(name: str):
    module, _, function = name.rpartition(".")
    if not module:
        raise SystemExit(f"name a job as <module>.<function>, got {name!r}")
    return getattr(importlib.import_module(f"sqlweave.jobs.{module}"), function)


def value_of(text: str):
    """A keyword value: a Python literal when it parses as one, else the text."""
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def session(master: str | None):
    from pyspark.sql import SparkSession

    if master is None:
        return SparkSession.builder.getOrCreate()
    if master.startswith("local[") and master[6:-1].isdigit():
        return local_session(cores=int(master[6:-1]))
    return SparkSession.builder.master(master).getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sqlweave", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="<module>.<function> in sqlweave.jobs")
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("--arg", action="append", default=[], help="job keyword argument name=value")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", help="Spark master when no session is configured, e.g. local[8]")
    args = parser.parse_args(argv)

    kwargs = {k: value_of(v) for k, v in (item.split("=", 1) for item in args.arg)}
    spark = session(args.master)
    df = resolve(args.job)(spark, args.tables, **kwargs)
    if args.output:
        df.write.mode("overwrite").format(args.format).save(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
