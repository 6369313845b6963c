"""Command line: run one job over a folder of landed tables.

    python -m paddock <job> <folder> [--show N] [--out PATH]

Without ``--out`` the first N rows are printed; with it the whole result is
written as Parquet to PATH (refusing an existing path).
"""

from __future__ import annotations

import argparse
import inspect

from paddock import jobs
from paddock.session import local_session


def job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if not n.startswith("_") and f.__module__ == jobs.__name__
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="paddock", description="Run a paddock job over landed tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding <table>.parquet for every landed table")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the whole result as Parquet here instead of printing")
    parser.add_argument("--cores", default="*", help="local cores when no cluster is configured")
    args = parser.parse_args(argv)
    spark = local_session(args.cores)
    df = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        df.write.mode("error").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
