"""Run a named query from the command line.

    python -m panelkit QUERY FOLDER [--show N] [--output PATH] [--explain] [--cores N]

QUERY is a function of :mod:`panelkit.catalog` (``python -m panelkit --list`` prints them) and
FOLDER holds the landed tables. The result is shown, written as Parquet to PATH, or, with
``--explain``, its formatted physical plan is printed instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from panelkit import catalog
from panelkit.session import local_session


def query_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if fn.__module__ == catalog.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "root"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m panelkit", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing")
    parser.add_argument("--explain", action="store_true", help="print the formatted plan instead")
    parser.add_argument("--cores", type=int, default=8, help="local cores when no cluster is configured")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(query_names()))
        return 0
    if args.query not in query_names() or not args.folder:
        parser.error(f"unknown query or missing folder: {args.query}")
    spark = local_session(args.cores)
    result = getattr(catalog, args.query)(spark, args.folder)
    if result is None:
        print("no table")
    elif args.explain:
        result.explain("formatted")
    elif args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
