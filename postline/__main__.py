"""Run one job from the command line.

    python -m postline dashboards.sentiment_summary /data/landed --out /data/reports/summary
    python -m postline graph_jobs.expand_mentions /data/landed --show 20

The job is ``<module>.<function>`` of postline.plans; it reads the landed
tables under the data folder and its result is written as Parquet (--out)
or printed (--show).
"""

from __future__ import annotations

import argparse
import importlib

from postline.session import build_session

MODULES = ("dashboards", "graph_jobs", "ingest_jobs", "model_jobs", "stream_jobs")


def resolve(name: str):
    module, _, function = name.partition(".")
    if module not in MODULES or not function:
        raise SystemExit(f"job must be one of <{'|'.join(MODULES)}>.<function>, got {name!r}")
    job = getattr(importlib.import_module(f"postline.plans.{module}"), function, None)
    if job is None or function.startswith("_"):
        raise SystemExit(f"no job {function!r} in postline.plans.{module}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m postline", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function>, e.g. dashboards.sentiment_summary")
    parser.add_argument("data_dir", help="folder holding the landed tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this path (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
