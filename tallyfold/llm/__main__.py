"""Run a corpus query against a data directory and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyfold.llm import queries
from tallyfold.queries.catalog import discover_queries
from tallyfold.session import build_session
from tallyfold.sources.outputs import publishing


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = discover_queries(queries)
    parser = argparse.ArgumentParser(
        prog="python -m tallyfold.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in queries_by_name.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.add_argument(
            "--data", required=True, help="folder of the Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(f"tallyfold {args.query}")
    with publishing(spark, args.output) as staging:
        queries_by_name[args.query](spark, args.data).write.parquet(staging.path)


if __name__ == "__main__":
    main()
