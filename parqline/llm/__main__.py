"""Run one corpus operator over a folder of tables: `python -m parqline.llm QUERY DATA_DIR OUTPUT`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from parqline.llm import queries
from parqline.session import build_session

QUERIES = (
    queries.page_texts,
    queries.language_model_scores,
    queries.repeated_passages,
    queries.secret_spans,
    queries.packed_pieces,
    queries.near_duplicate_components,
    queries.nearest_neighbours,
    queries.document_fingerprints,
    queries.token_round_trip,
    queries.toxicity_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m parqline.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="the folder with the tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.add_argument(
            "--master", help="a Spark master URL, if spark-submit gives none"
        )
    args = parser.parse_args(argv)
    args.query(
        SparkSession.getActiveSession() or build_session(args.master), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
