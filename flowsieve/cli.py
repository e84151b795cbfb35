"""Command-line interface: ``python -m flowsieve <command> --<option> ...``.

Each command maps to a job function, with options generated from its parameters and help text
from its docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from flowsieve.jobs import evaluation, preparation, scoring, training
from flowsieve.plans.catalog import get_named_queries
from flowsieve.session import build_session
from flowsieve.sources.reports import write_table
from flowsieve.streaming import jobs as streams

_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    Sequence[str]: {"nargs": "+"},
    int: {"type": int},
    int | None: {"type": int},
    bool: {"action": "store_true"},
}


def run_query(spark: SparkSession, name: str, data: str, output: str) -> DataFrame:
    """Run a named query on the standard tables and write the result to ``<output>/<name>``."""
    return write_table(get_named_queries()[name](spark, data), f"{output}/{name}")


COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "prepare": preparation.prepare,
    "quarantine": preparation.quarantine,
    "merge": preparation.merge_captures,
    "train": training.train_detector,
    "train-by-capture": training.train_by_capture,
    "compare": training.compare_classifiers,
    "roc": training.roc_report,
    "sweep": training.size_sweep,
    "rank-features": training.rank_features,
    "search": training.search_forest_size,
    "save-forest": training.save_forest,
    "release": training.release_forest,
    "score": scoring.score,
    "explain": scoring.explain,
    "evaluate": evaluation.evaluate,
    "export-csv": evaluation.export_csv,
    "import-csv": evaluation.import_csv,
    "stream-ingest": streams.ingest,
    "stream-clean": streams.clean,
    "stream-families": streams.count_families,
    "stream-scaler": streams.track_scaler,
    "stream-score": streams.score,
    "stream-targets": streams.count_targets,
    "stream-metrics": streams.track_metrics,
    "stream-label": streams.label,
    "stream-retrain": streams.retrain,
    "query": run_query,
}


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    type_hints = get_type_hints(job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        kwargs = dict(_ARGPARSE_KWARGS_BY_TYPE[type_hints[parameter.name]])
        if parameter.default is parameter.empty:
            kwargs.update(required=True)
        else:
            kwargs.update(default=parameter.default, help="default: %(default)s")
        if job is run_query and parameter.name == "name":
            kwargs.update(choices=list(get_named_queries()), metavar="NAME")
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
    parser.add_argument(
        "--show", type=int, default=10, help="rows of the result to print"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per entry in :data:`COMMANDS`."""
    parser = argparse.ArgumentParser(
        "flowsieve",
        description="Clean flow captures, train attack detectors and evaluate them.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job).replace("``", ""),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
    query_help = (
        f"  {name}\n      {_get_docstring_summary(query)}"
        for name, query in get_named_queries().items()
    )
    subparsers.choices["query"].epilog = "\n".join(["queries:", *query_help])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    n_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flowsieve").setLevel(logging.INFO)
    result = COMMANDS[command](build_session(f"flowsieve {command}"), **options)
    if n_rows:
        result.show(n_rows)
