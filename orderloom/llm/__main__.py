"""Run one corpus query: `python -m orderloom.llm <query> --data <folder> [--result <folder>]`."""

import logging
from argparse import ArgumentParser

from orderloom.llm.queries import QUERIES
from orderloom.session import build_session


def main() -> None:
    parser = ArgumentParser(
        prog="orderloom.llm", description="Run a query over a text corpus."
    )
    commands = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        command = commands.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        command.add_argument(
            "--data", required=True, help="the folder with the corpus tables"
        )
        command.add_argument(
            "--result", help="a new folder for all rows; else a few are shown"
        )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    result_df = QUERIES[args.query](build_session(args.query), args.data)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
