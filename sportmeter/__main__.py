"""Run one job from the command line: `python -m sportmeter <job> <input folder> [<output folder>]`.

Without an output folder the first rows are printed; with one the result is written there as
Parquet. Session settings (master, `spark.checkpoint.dir`, ...) come from `spark-submit --conf` or
the environment as usual.
"""

from __future__ import annotations

import argparse

from sportmeter.plans import jobs, refresh
from sportmeter.session import build_session
from sportmeter.streaming import jobs as stream_jobs


def find_job(name: str):
    for module in (jobs, refresh, stream_jobs):
        f = getattr(module, name, None)
        if callable(f) and not name.startswith("_"):
            return f
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sportmeter", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. activity_index or daily_refresh")
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", nargs="?", help="folder to write the result to (Parquet)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    spark = build_session(app=f"sportmeter-{args.job}")
    result = find_job(args.job)(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
