"""Command-line interface: ``riskloom workflow``, ``riskloom score`` and ``riskloom run <job>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import (
    cleaning,
    encoding,
    ensembles,
    features,
    intake,
    matrices,
    models,
    profiles,
    scoring,
    selection,
    workflow,
)
from riskloom.session import build_session
from riskloom.storage.store import Store
from riskloom.streaming import applications, scores, uploads

log = logging.getLogger(__name__)

_BATCH_MODULES = (
    profiles,
    intake,
    cleaning,
    features,
    encoding,
    matrices,
    selection,
    models,
    ensembles,
)
_STREAM_MODULES = (uploads, applications, scores)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the jobs for ``run``: public functions that take ``spark`` and ``data_dir`` first and return a DataFrame."""
    return {
        name: function
        for module in (*_BATCH_MODULES, workflow, scoring, *_STREAM_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    try:
        arguments.command(build_session(arguments.master), arguments).show()
    except Exception:
        log.exception("The command failed")
        return 1
    return 0


def _workflow(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return workflow.full_training_workflow(
        spark, arguments.data_dir, arguments.work_dir, arguments.skip or ()
    )


def _score(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return scoring.score_batch(
        spark, arguments.data_dir, arguments.work_dir, arguments.output
    )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[arguments.job]
    job_kwargs = (
        {"work_dir": arguments.work_dir}
        if "work_dir" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(spark, arguments.data_dir, **job_kwargs)
    return Store(spark, arguments.work_dir).write_table(
        f"results/{arguments.job}", result_df
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data-dir", required=True, help="folder of the source tables"
    )
    common_parser.add_argument(
        "--work-dir",
        required=True,
        help="folder of the stored tables, models and reports",
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )

    parser = argparse.ArgumentParser(
        prog="riskloom", description="Loan-default features, models and scoring."
    )
    subparsers = parser.add_subparsers(required=True)

    train_parser = subparsers.add_parser(
        "workflow", parents=[common_parser], help="train all models and blend them"
    )
    train_parser.set_defaults(command=_workflow)
    for step in workflow.STEPS:
        flag = f"--skip-{step.name.replace('_', '-')}"
        train_parser.add_argument(
            flag, dest="skip", action="append_const", const=step.name
        )

    score_parser = subparsers.add_parser(
        "score", parents=[common_parser], help="score applicants with the stored models"
    )
    score_parser.set_defaults(command=_score)
    score_parser.add_argument(
        "--output", required=True, help="folder for the submission"
    )

    run_parser = subparsers.add_parser(
        "run", help="run a single job and store what it returns under results/"
    )
    run_parser.set_defaults(command=_run)
    job_subparsers = run_parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs().items():
        job_subparsers.add_parser(
            name, parents=[common_parser], help=inspect.getdoc(job).splitlines()[0]
        )
    return parser
