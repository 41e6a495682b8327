"""Run one job from the command line.

    python -m strata <job> <folder> [--output PATH] [--show N]

``folder`` holds the staged tables (one ``<table>.parquet`` each).  With
``--output`` the result is written there as Parquet; otherwise the first
rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from strata import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m strata", description="Run one strata job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder of staged tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"strata-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
