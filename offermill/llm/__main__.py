"""CLI entry point for the corpus jobs: ``python -m offermill.llm <job> --data <folder> --out <folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from offermill.llm import jobs
from offermill.session import build_session


def parse(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments. Each job is a subcommand, with its keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        prog="offermill.llm", description="Run one job over a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(
        jobs, lambda member: getattr(member, "__module__", None) == jobs.__name__
    ):
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "--data",
            required=True,
            metavar="FOLDER",
            help="folder that holds <table>.parquet",
        )
        subparser.add_argument(
            "--out", required=True, metavar="FOLDER", help="new folder for the result"
        )
        for option, default in (job.__kwdefaults__ or {}).items():
            subparser.add_argument(
                f"--{option}",
                type=str if default is None else type(default),
                default=default,
            )
        subparser.set_defaults(job=job)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and write its result as Parquet."""
    options = {name: getattr(args, name) for name in args.job.__kwdefaults__ or ()}
    args.job(spark, args.data, **options).write.parquet(args.out)


if __name__ == "__main__":
    chosen = parse()
    with build_session() as session:
        run(session, chosen)
