"""Command-line interface. See ``python -m ledgersift --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from ledgersift.errors import DataCheckError, MissingInputError
from ledgersift.plans.catalog import all_jobs
from ledgersift.plans.full_run import run_training
from ledgersift.plans.scoring import run_scoring
from ledgersift.session import build_session
from ledgersift.settings import QUICK_SETTINGS, RunSettings
from ledgersift.sources.bundles import load_bundle, promote_bundle
from ledgersift.sources.inputs import require_paths
from ledgersift.sources.outputs import create_run_folder
from ledgersift.sources.tables import table_path


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with a message and status 1 if an input is missing or a data check fails."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in all_jobs().items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgersift").setLevel(logging.INFO)
    try:
        print(options.action(build_session(), options))
    except (MissingInputError, DataCheckError) as error:
        parser.exit(1, f"ledgersift: {error}\n")


def _train(spark: SparkSession, options: argparse.Namespace) -> str:
    inputs = (options.transfers, options.alerts, options.score_list)
    return run_training(
        spark,
        *inputs,
        options.output,
        options.settings or RunSettings(),
        options.resume_search,
    ).folder


def _score(spark: SparkSession, options: argparse.Namespace) -> str:
    inputs = (options.transfers, options.score_list, options.model)
    return run_scoring(spark, *inputs, options.output, options.threshold).folder


def _promote(spark: SparkSession, options: argparse.Namespace) -> str:
    require_paths(spark, options.model)
    model_id = promote_bundle(
        spark,
        load_bundle(spark, options.model),
        table_path(options.data, "saved_models"),
    )
    return f"model {model_id} is now the current model"


def _run(spark: SparkSession, options: argparse.Namespace) -> str:
    job = all_jobs()[options.job]
    optional_kwargs = {"output_dir": options.output, "settings": options.settings}
    kwargs = {
        name: value
        for name, value in optional_kwargs.items()
        if value and name in inspect.signature(job).parameters
    }
    result_df = job(spark, options.data, **kwargs)
    path = f"{create_run_folder(spark, f'{options.output}/results')}/{options.job}"
    result_df.write.parquet(path)
    return path


def _load_settings(source: str) -> RunSettings:
    try:
        return (
            QUICK_SETTINGS
            if source == "quick"
            else RunSettings.from_toml(Path(source).read_text(encoding="utf-8"))
        )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgersift", description="Find suspicious accounts in a transfer ledger."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    train = subparsers.add_parser(
        "train", help="tune, fit, save and apply a classifier"
    )
    score = subparsers.add_parser(
        "score", help="classify a score list with a saved model"
    )
    promote = subparsers.add_parser(
        "promote", help="make a trained model the current one of a data folder"
    )
    run = subparsers.add_parser(
        "run", help="run one job on a folder of Parquet tables and store its result"
    )
    subparsers.add_parser("list", help="list the jobs")

    for command in (train, score):
        command.add_argument(
            "--transfers",
            required=True,
            help="the ledger: a CSV file or folder, or *.parquet",
        )
        command.add_argument(
            "--score-list", required=True, help="the accounts to classify"
        )
    train.add_argument(
        "--alerts", required=True, help="the accounts known to be suspicious"
    )
    train.add_argument(
        "--resume-search",
        metavar="FOLDER",
        help="the search folder of a run that was stopped",
    )
    for command in (score, promote):
        command.add_argument(
            "--model",
            required=True,
            help="the model folder of a run, or a table of saved models",
        )
    score.add_argument(
        "--threshold",
        type=float,
        help="the least suspicious score, instead of the saved one",
    )
    run.add_argument(
        "job",
        choices=all_jobs(),
        metavar="job",
        help="a name that the list command prints",
    )
    for command in (promote, run):
        command.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
    for command in (train, run):
        command.add_argument(
            "--settings",
            type=_load_settings,
            help="a TOML file, or 'quick' for small budgets",
        )
    for command in (train, score, run):
        command.add_argument("--output", required=True, help="the folder to write to")
    for command, action in (
        (train, _train),
        (score, _score),
        (promote, _promote),
        (run, _run),
    ):
        command.set_defaults(action=action)
    return parser
