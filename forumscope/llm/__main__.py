"""Run a corpus query on a directory of tables and write the full result as a Parquet table."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from forumscope.llm import queries
from forumscope.session import create_session

QUERIES = (
    queries.benchmark_contamination,
    queries.pseudonymised_documents,
    queries.packed_sequences,
    queries.document_languages,
    queries.near_duplicate_groups,
    queries.document_likelihoods,
    queries.archived_pages,
    queries.toxicity_scores,
    queries.quality_verdicts,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m forumscope.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument("data_dir", help="the folder of the tables")
        subparser.add_argument("output", help="a new Parquet table")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or create_session(args.master)
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
