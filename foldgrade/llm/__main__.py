"""``python -m foldgrade.llm QUERY --data FOLDER``: run one of the predefined corpus queries."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from foldgrade.llm import queries
from foldgrade.session import build_session
from foldgrade.sources.tables import Table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query and show its first rows, or write the full result as a table."""
    queries_by_name = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        prog="foldgrade.llm",
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name",
        choices=queries_by_name,
        metavar="QUERY",
        help="one of the queries below",
    )
    parser.add_argument(
        "--data", required=True, help="a folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", help="write all rows here instead of showing the first"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    result = queries_by_name[args.name](spark, args.data)
    if args.output:
        Table(spark, args.output).replace(result)
    else:
        result.show()


if __name__ == "__main__":
    main()
