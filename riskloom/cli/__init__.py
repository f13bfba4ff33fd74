"""Command-line interface: ``python -m riskloom <command> ...``.

Every public function in ``batch`` and ``streams`` becomes a subcommand. Its docstring is the help text, and its
parameters after the Spark session become command-line options, as defined in ``options.OPTIONS``.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from riskloom.cli import batch, streams
from riskloom.cli.options import OPTIONS, get_docstring_summary
from riskloom.plans.catalog import get_public_functions
from riskloom.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Stroke-risk screening on Spark."
    )
    parser.add_argument("--conf", **OPTIONS["conf"])
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in get_public_functions(batch, streams).items():
        subparser = subparsers.add_parser(
            _to_kebab_case(name),
            help=get_docstring_summary(command),
            description=inspect.getdoc(command),
        )
        subparser.set_defaults(command=command)
        for option in list(inspect.signature(command).parameters)[1:]:
            subparser.add_argument(f"--{_to_kebab_case(option)}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if it needs one and none is provided."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    spark_conf = dict(options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = spark or build_session(
            f"riskloom {_to_kebab_case(command.__name__)}", spark_conf
        )
    command(**options)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
