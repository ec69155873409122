"""Run one job from the command line.

    python -m qualitymart JOB TABLES_DIR [--out PATH] [--param NAME=VALUE ...]

JOB is a function of ``qualitymart.jobs``, ``qualitymart.runs`` or the modules of
``qualitymart.streaming`` that hold jobs.
With ``--out`` the result is written as Parquet to a new path; otherwise
its first rows are printed.  Jobs that write need ``spark.checkpoint.dir``
(``--conf spark.checkpoint.dir=...`` under spark-submit).
"""

from __future__ import annotations

import argparse
import sys

from qualitymart import jobs, runs
from qualitymart.session import build_session
from qualitymart.streaming import answers
from qualitymart.streaming import jobs as stream_jobs


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="qualitymart", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    fn = next((getattr(m, args.job) for m in (jobs, runs, stream_jobs, answers) if hasattr(m, args.job)), None)
    if fn is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job!r}")
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = _value(value)
    spark = build_session()
    result = fn(spark, args.tables_dir, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
