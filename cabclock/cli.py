"""Train and serve taxi trip duration models on Spark."""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from inspect import Parameter, isfunction, signature
from types import ModuleType

from cabclock import commands
from cabclock.session import build_session

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    run_command(ArgumentParser(prog="cabclock", description=__doc__), commands, argv)


def run_command(
    parser: ArgumentParser, module: ModuleType, argv: Sequence[str] | None
) -> None:
    """Run one of the module's public functions and show the first rows of its report, if any."""
    arguments = vars(_add_subcommands(parser, module).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cabclock").setLevel(logging.INFO)
    spark = build_session(
        dict(setting.split("=", 1) for setting in arguments.pop("conf"))
    )
    report_df = arguments.pop("command")(spark, **arguments)
    if report_df is not None:
        report_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _add_subcommands(parser: ArgumentParser, module: ModuleType) -> ArgumentParser:
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in vars(module).items():
        if (
            isfunction(command)
            and command.__module__ == module.__name__
            and name[0] != "_"
        ):
            help_kwargs = {"help": command.__doc__, "description": command.__doc__}
            _add_command_arguments(
                subparsers.add_parser(name.replace("_", "-"), **help_kwargs), command
            )
    return parser


def _add_command_arguments(parser: ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    _, *parameters = signature(command).parameters.values()
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is Parameter.empty:
            parser.add_argument(parameter.name, metavar=parameter.name.upper())
        elif isinstance(default, bool):
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(option, type=type(default), default=default)
