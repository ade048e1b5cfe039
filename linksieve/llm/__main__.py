"""Command-line interface for the corpus operators: ``python -m linksieve.llm <job> <input> <output>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from linksieve.llm import queries
from linksieve.llm.derivatives import build_derivatives
from linksieve.session import build_session

_QUERIES = (
    queries.document_languages,
    queries.perplexity_quality,
    queries.document_licences,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.token_round_trip,
    queries.balanced_shards,
    queries.nearest_neighbours,
    queries.exact_neighbours,
    queries.whitened_embeddings,
    queries.conversation_prefixes,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="linksieve.llm", description="Prepare training text."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (build_derivatives, *_QUERIES):
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__
        )
        subparser.add_argument(
            "input",
            help=(
                "a data folder"
                if job in _QUERIES
                else "a WARC file or a folder of them"
            ),
        )
        subparser.add_argument("output", help="a new folder for the result")
        if job is build_derivatives:
            subparser.add_argument(
                "--streamed",
                action="store_true",
                help="read through Arrow, for files of any size",
            )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if args.job in _QUERIES:
        args.job(spark, args.input).write.parquet(args.output)
    else:
        args.job(spark, args.input, args.output, args.streamed)


if __name__ == "__main__":
    main()
