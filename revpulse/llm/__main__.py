"""CLI entry point: ``python -m revpulse.llm JOB TABLES OUTPUT`` runs a corpus job and writes its result as Parquet."""

import argparse
from collections.abc import Sequence

from revpulse.llm.queries import JOBS
from revpulse.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="revpulse.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("tables", help="folder of corpus tables")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(get_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
