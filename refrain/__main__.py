"""Run one job from the command line.

    python -m refrain JOB INPUT_DIR [--out PATH] [--show N]

INPUT_DIR holds the input tables as ``<name>.parquet``. With ``--out`` the
result is written there as Parquet; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse

from refrain.jobs import JOBS
from refrain.session import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="refrain", description="Run one refrain job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input_dir")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--cores", type=int, default=8, help="local cores (ignored on a cluster session)")
    args = parser.parse_args(argv)
    spark = local_session(cores=args.cores)
    result = JOBS[args.job](spark, args.input_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
