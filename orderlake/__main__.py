"""Load the order exports and print the dashboard.

    python -m orderlake <raw folder> <store folder> [--format csv] [--master local[8]]

Under ``spark-submit``, leave ``--master`` out: the cluster's setting holds.
"""

from __future__ import annotations

import argparse

from orderlake.plans.etl import refresh_and_report
from orderlake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderlake", description="Load the order exports and print the dashboard.")
    parser.add_argument("raw", help="folder with the five raw tables")
    parser.add_argument("store", help="folder of the document store, replaced by this load")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="format of the raw tables")
    parser.add_argument("--master", help="Spark master, for runs outside spark-submit")
    args = parser.parse_args(argv)
    refresh_and_report(build_session(master=args.master), args.raw, args.store, args.format, show=True)


if __name__ == "__main__":
    main()
