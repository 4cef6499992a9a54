"""``python -m tallymill.llm QUERY DATASET OUTPUT`` runs a corpus query and writes its result as a Parquet table."""

import argparse
import inspect
import json

from tallymill import files
from tallymill.llm import queries
from tallymill.session import build_session
from tallymill.sinks.parquet import write_and_count

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: list[str] | None = None) -> None:
    """Run one query and print its row count as a line of JSON."""
    parser = argparse.ArgumentParser(
        "tallymill.llm", description="Operators for text corpora."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("data_dir")
        subparser.add_argument("output_path")
    args = parser.parse_args(argv)
    spark = build_session(f"tallymill {args.query}")
    files.require_paths_absent(spark, args.output_path)
    n_rows = write_and_count(
        QUERIES[args.query](spark, args.data_dir), args.output_path
    )
    print(json.dumps({"rows": n_rows}))


if __name__ == "__main__":
    main()
