"""Compute one corpus report and store it as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from parcelmart.llm.queries import REPORTS
from parcelmart.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    reports_help = "\n".join(
        f"{name}\n    {report.__doc__}" for name, report in REPORTS.items()
    )
    parser = ArgumentParser(
        prog="parcelmart.llm",
        description=__doc__,
        epilog=reports_help,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", metavar="NAME", choices=REPORTS, help="one of the reports below"
    )
    parser.add_argument(
        "--tables", metavar="FOLDER", required=True, help="the corpus tables"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", required=True, help="a new folder for the result"
    )
    args = parser.parse_args(argv)
    REPORTS[args.name](
        build_session(f"parcelmart {args.name}"), args.tables
    ).write.parquet(args.output)
    return 0
