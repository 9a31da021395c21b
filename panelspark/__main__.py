"""Command line: ``python -m panelspark <job> <tables_dir> [--master local[8]] [--show N]``.

Runs one job over the input tables in ``tables_dir`` and prints its first rows.  Jobs that
write tables write under ``spark.checkpoint.dir``, which must be set (``--conf``).
"""

from __future__ import annotations

import argparse

from panelspark.plans.catalog import JOBS
from panelspark.session import build_session


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="panelspark")
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("tables_dir")
    ap.add_argument("--master", default=None)
    ap.add_argument("--show", type=int, default=20)
    ap.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    args = ap.parse_args(argv)
    conf = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(args.master, f"panelspark-{args.job}", conf)
    JOBS[args.job](spark, args.tables_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
