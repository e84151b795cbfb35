"""Command-line interface: ``python -m flowsieve.llm <query> TABLES OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from flowsieve.llm import queries
from flowsieve.session import build_session

QUERIES = (
    queries.quality_scores,
    queries.exact_copies,
    queries.near_copies,
    queries.near_embeddings,
    queries.url_verdicts,
    queries.personal_data_spans,
    queries.token_round_trips,
    queries.token_length_histogram,
    queries.source_mix,
    queries.document_shards,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per query in :data:`QUERIES`."""
    parser = argparse.ArgumentParser(
        "flowsieve.llm",
        description="Run one corpus operator and store its result as Parquet.",
    )
    commands = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        doc = inspect.getdoc(query).replace("``", "")
        command = commands.add_parser(
            query.__name__, help=doc.splitlines()[0], description=doc
        )
        command.add_argument("tables", help="the folder of the standard tables")
        command.add_argument("output", help="a new folder for the result")
        command.set_defaults(query=query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write the result as Parquet. Fail if the output directory exists."""
    args = build_parser().parse_args(argv)
    spark = build_session(f"flowsieve {args.query.__name__}")
    args.query(spark, args.tables).write.parquet(args.output)
