"""Command line: run one named job over a table folder.

    python -m farebox --list
    python -m farebox JOB ROOT [--out DIR] [--rows N]

Jobs that write their own output (summary CSVs, the normalised table, the
quarantine split, stream state) write to ``--out`` when given. For other jobs
``--out`` saves the result as Parquet in a new folder; without it the first
``--rows`` rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from farebox.plans.catalog import JOBS
from farebox.session import get_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="farebox", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding the tables")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS or not args.root:
        parser.error("give a job from --list and a table folder")
    spark = get_session(f"farebox {args.job}")
    job = JOBS[args.job]
    writes_itself = "out_dir" in inspect.signature(job).parameters
    if writes_itself and args.out:
        result = job(spark, args.root, out_dir=args.out)
    else:
        result = job(spark, args.root)
    if args.out and not writes_itself:
        result.write.mode("errorifexists").parquet(args.out)
    elif not args.out:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
