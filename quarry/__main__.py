"""Command line: ``python -m quarry JOB DATA_DIR [--out PATH] [--show N]``.

Runs one job from ``quarry.jobs.JOBS`` over the Parquet tables in DATA_DIR and either writes the result as
Parquet to PATH (replacing it) or prints the first rows.
"""

from __future__ import annotations

import argparse

from quarry.jobs import JOBS
from quarry.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="quarry")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args()
    spark = build_session(master=args.master)
    df = JOBS[args.job].run(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
