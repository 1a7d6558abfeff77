"""Command-line entry points.

``python -m filmtally report --data <folder> --out <root>``
    Run every request of ``<folder>/report_requests.parquet`` against the
    tables of ``<folder>`` and store each result under ``<root>``; print the
    per-request report.

``python -m filmtally run --data <folder> --out <root> -search-year 1995 -list-watches 20 ...``
    Run report options on the tables of ``<folder>`` (CSV or Parquet), store
    each result under ``<root>``, and print how many rows each one has.

``python -m filmtally show <query> --data <folder> [--rows N]``
    Print the rows of one dataset-level query (a ``*_job`` function of
    :mod:`filmtally.plans`), e.g. ``top_by_watches`` or ``genre_catalog``.
"""

from __future__ import annotations

import argparse
import sys

from filmtally.plans import audiences, batched, catalog, datasets, quality, ratings, requests, sketches, tags, tastes, users
from filmtally.plans.command import run_options
from filmtally.plans.requests import OPTION_QUERIES
from filmtally.session import build_session

MODULES = (catalog, ratings, users, tags, quality, sketches, requests, batched, audiences, datasets, tastes)


def _jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_job"):
                found[name[: -len("_job")]] = getattr(module, name)
    return found


class Once(argparse.Action):
    """Keeps (option, value) pairs in the order given; an option given twice is an error."""

    def __call__(self, parser, namespace, value, option_string=None):
        pairs = getattr(namespace, self.dest) or []
        if option_string in dict(pairs):
            parser.error(f"{option_string} is given more than once")
        setattr(namespace, self.dest, [*pairs, (option_string, value)])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="filmtally")
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="run the request queue of a dataset and store every result")
    report.add_argument("--data", required=True, help="folder holding <table>.parquet")
    report.add_argument("--out", required=True, help="root folder for result folders")
    run = sub.add_parser("run", help="run report options and store each result", allow_abbrev=False)
    run.add_argument("--data", required=True, help="folder holding movies, ratings and tags, each as .csv or .parquet")
    run.add_argument("--out", required=True, help="root folder for result folders")
    for option, query in OPTION_QUERIES.items():
        run.add_argument(option, action=Once, dest="options", metavar="VALUE", help=query.replace("_", " "))
    show = sub.add_parser("show", help="print the rows of one query")
    show.add_argument("query", choices=sorted(_jobs()))
    show.add_argument("--data", required=True, help="folder holding <table>.parquet")
    show.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    if args.command == "run" and not args.options:
        run.error(f"give at least one of {', '.join(OPTION_QUERIES)}")

    spark = build_session()
    if args.command == "run":
        run_options(spark, args.data, args.options, args.out).show(len(args.options), truncate=False)
    elif args.command == "report":
        from filmtally.plans.reports import report_batch_job

        done = report_batch_job(spark, args.data, args.out)
        done.show(done.count(), truncate=False)
    else:
        _jobs()[args.query](spark, args.data).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
