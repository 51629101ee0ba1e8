"""Command-line interface: ``python -m ebbline NAME INPUT [OUTPUT] [--set NAME=VALUE ...]``."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from ebbline import jobs, plans
from ebbline.session import get_session
from ebbline.sources.tables import replace_table


def commands() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries and jobs by name: the public functions that require only a session and an input path."""
    functions_by_name = {}
    for package in (jobs, plans):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                required = [
                    p.name
                    for p in inspect.signature(function).parameters.values()
                    if p.default is p.empty
                ]
                is_public_definition = (
                    function.__module__ == module.name and not name.startswith("_")
                )
                if (
                    is_public_definition
                    and len(required) == 2
                    and required[0] == "spark"
                ):
                    functions_by_name[name] = function
    return dict(sorted(functions_by_name.items()))


def _parse_option(function: Callable, option: str) -> tuple[str, object]:
    """Parse a ``NAME=VALUE`` option. The value is decoded as JSON unless the parameter is annotated as a string."""
    name, _, value = option.partition("=")
    parameter = inspect.signature(function).parameters.get(name)
    if parameter is None or parameter.default is parameter.empty:
        raise argparse.ArgumentTypeError(f"{function.__name__} has no option {name!r}")
    return name, (
        value if parameter.annotation in (str, str | None) else json.loads(value)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ebbline", description="Run a churn query or job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="NAME", required=True)
    for name, function in commands().items():
        description = inspect.getdoc(function)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument("input", help="the folder to read")
        command.add_argument("output", nargs="?", help="the folder to write to")
        command.add_argument(
            "--set",
            action="append",
            default=[],
            type=lambda option, function=function: _parse_option(function, option),
            metavar="NAME=VALUE",
            help="one of: "
            + (", ".join(list(inspect.signature(function).parameters)[2:]) or "none"),
        )
        command.set_defaults(function=function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query or job and show its first rows. With OUTPUT, a query's result is saved as a table named after it."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("ebbline").setLevel(logging.INFO)
    function, options = args.function, dict(args.set)
    is_job = "output_dir" in inspect.signature(function).parameters
    if is_job:
        options.setdefault("output_dir", args.output)
    result = function(get_session(), args.input, **options)
    if args.output and not is_job:
        result = replace_table(result, args.output, function.__name__)
    result.show(truncate=40)
