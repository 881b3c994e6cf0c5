"""Command-line interface: ``python -m crawlframe <job> <data_dir> [options]``.

Each query and job is exposed as a subcommand, with its keyword-only parameters as options.
"""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from crawlframe import streaming
from crawlframe.plans import api, crawl, jobs, prices, quotes, shops
from crawlframe.reporting import preview, report
from crawlframe.session import build_session
from crawlframe.sources.files import save_and_reload

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (crawl, shops, prices, jobs, quotes, api, streaming)
    for name in package.__all__
}

_OPTION_TYPES = {
    int: int,
    float: float,
    str: str,
    str | None: str,
    datetime | None: datetime.fromisoformat,
}


def build_parser(
    functions: Mapping[str, Callable[..., DataFrame]] = COMMANDS,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per query or job."""
    parser = argparse.ArgumentParser(
        prog="crawlframe", description="Run a query or job over stored tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in functions.items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        parameters = inspect.signature(function).parameters
        if "output_dir" in parameters:
            subparser.add_argument(
                "--output-dir",
                required=True,
                help="the folder that the job writes into",
            )
        else:
            subparser.add_argument(
                "--output-dir",
                help=f"save the result there as the Parquet table {name}",
            )
        for parameter in parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None,
    functions: Mapping[str, Callable[..., DataFrame]] = COMMANDS,
) -> None:
    """Run the requested command and preview the first rows of its result."""
    options = vars(build_parser(functions).parse_args(argv))
    name = options.pop("command")
    function = functions[name]
    output_dir = (
        None
        if "output_dir" in inspect.signature(function).parameters
        else options.pop("output_dir")
    )
    result_df = function(build_session(f"crawlframe {name}"), **options)
    if output_dir:
        result_df = save_and_reload(result_df, output_dir, name)
        report(f"Saved to {output_dir}/{name}.")
    preview("Result", result_df)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is bool:
        subparser.add_argument(flag, action="store_true")
    else:
        converter = _OPTION_TYPES[parameter.annotation]
        subparser.add_argument(
            flag, type=converter, default=parameter.default, help="default: %(default)s"
        )
