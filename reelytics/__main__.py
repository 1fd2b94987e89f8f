"""Command line: run one report or job over a folder of rental tables.

    python -m reelytics list
    python -m reelytics run top_revenue_category --input /data/rentals [--output /out/x] [--show 20]
    python -m reelytics nightly --input /data/rentals --output /reports/2027-01-10

``run`` writes the result as Parquet when ``--output`` is given, else prints
the first rows.  ``nightly`` runs and writes the seven standing reports.
"""

from __future__ import annotations

import argparse
import inspect

from . import jobs
from .plans.batch import nightly_report_batch
from .session import build_session
from .sources.tables import RentalTables


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelytics")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("--input", required=True, help="folder holding <table>.parquet")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20)
    nightly = sub.add_parser("nightly", help="run and write the seven standing reports")
    nightly.add_argument("--input", required=True)
    nightly.add_argument("--output", required=True)
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (inspect.getdoc(getattr(jobs, name)) or "").split("\n")[0]
            print(f"{name:45s} {doc}")
        return
    spark = build_session(master=args.master)
    if args.command == "run":
        df = getattr(jobs, args.job)(spark, args.input)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(args.show, truncate=False)
    else:
        nightly_report_batch(RentalTables.load(spark, args.input), args.output).show(truncate=False)


if __name__ == "__main__":
    main()
