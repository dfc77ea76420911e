"""Command-line entry point: ``python -m riskloom.llm <job>`` runs one job and writes the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from riskloom.llm import jobs
from riskloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data-dir", required=True, help="folder of documents, embeddings and pages"
    )
    common_parser.add_argument(
        "--output", required=True, help="new folder for the result"
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    parser = argparse.ArgumentParser(
        prog="riskloom.llm", description="Training data for language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if (
            job.__module__ == jobs.__name__
            and "data_dir" in inspect.signature(job).parameters
        ):
            subparsers.add_parser(
                name, parents=[common_parser], help=inspect.getdoc(job).splitlines()[0]
            ).set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(args.master), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
