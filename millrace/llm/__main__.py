"""Run a built-in query on training data: ``python -m millrace.llm QUERY ...``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from millrace.llm.queries import QUERIES
from millrace.session import build_session


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Write a query's result to Parquet, creating a Spark session if none is provided."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m millrace.llm", description=main.__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data-dir", required=True, help="the folder with documents.parquet"
    )
    parser.add_argument("--target", required=True, help="a new folder for the result")
    args = parser.parse_args(arguments)
    spark = spark or build_session(f"millrace {args.query}")
    queries_by_name[args.query](spark, args.data_dir).write.parquet(args.target)


if __name__ == "__main__":
    main()
