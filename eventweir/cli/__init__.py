"""Command-line interface. Run `python -m eventweir --help` for usage."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventweir.cli import batch, reports, streams
from eventweir.cli.arguments import PATH_HELP, Arguments, contract_file
from eventweir.operators.rules import DEFAULT_CONTRACT
from eventweir.session import get_session

MAX_DISPLAY_ROWS = 100


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "eventweir", description="Clean, store and analyse application events."
    )
    parser.add_argument(
        "--contract",
        type=contract_file,
        default=DEFAULT_CONTRACT,
        metavar="FILE",
        help="a JSON file that changes which events are valid",
    )
    parser.add_argument(
        "--result",
        metavar="PATH",
        help="store the command's whole result as Parquet in a new folder, instead of showing it",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler, paths, options in (
        *batch.COMMANDS,
        *streams.COMMANDS,
        *reports.COMMANDS,
    ):
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        path_options = {
            path: {"required": True, "help": PATH_HELP[path]} for path in paths
        }
        for option, kwargs in {**path_options, **options}.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv, Arguments())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("eventweir").setLevel(logging.INFO)
    args.spark = get_session(f"eventweir {args.command}")

    result = args.run(args)
    if isinstance(result, DataFrame) and args.result is not None:
        result.write.parquet(args.result)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=80)
        print(
            "This is a preview. To store the whole result, put --result PATH before the command."
        )
    elif result is not None:
        print(result)
