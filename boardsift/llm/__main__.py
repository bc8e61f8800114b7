"""Apply one corpus operator to a whole table: `python -m boardsift.llm QUERY DATA OUTPUT`."""

import argparse
import inspect

from boardsift.llm import queries
from boardsift.session import build_session


def main() -> None:
    """Run the query given on the command line and write its result as Parquet."""
    available_queries = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        prog="python -m boardsift.llm", description=queries.__doc__
    )
    parser.add_argument("query", choices=available_queries)
    parser.add_argument(
        "data", help="the folder that holds documents.parquet or embeddings.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    available_queries[args.query](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
