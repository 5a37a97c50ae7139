"""Run a corpus query on a folder of corpus tables and write the full result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from curbflow.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__
        and function.__annotations__["return"] is DataFrame
    }
    parser = argparse.ArgumentParser(prog="python -m curbflow.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("folder", help="folder of corpus tables")
    parser.add_argument("output", help="new folder for the result")
    options = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    queries_by_name[options.query](spark, options.folder).write.parquet(options.output)


if __name__ == "__main__":
    main()
