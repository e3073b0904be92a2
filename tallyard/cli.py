"""Command-line interface: ``tallyard DOMAIN COMMAND FOLDER [options]``.

Every public function in a domain's ``jobs`` and ``queries`` modules is exposed as a command. Its
parameters become the command's options, and a settings dataclass expands to one option per field.
"""

from __future__ import annotations

import argparse
import dataclasses
import importlib.util
import inspect
import logging
import signal
import typing
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame

from tallyard.session import build_session

DOMAINS = ("shop", "market", "league")


def get_commands(domain: str) -> dict[str, Callable[..., DataFrame]]:
    """Return a domain's job and report functions, keyed by command name."""
    module_names = filter(
        importlib.util.find_spec,
        (f"tallyard.{domain}.jobs", f"tallyard.{domain}.queries"),
    )
    modules = [importlib.import_module(name) for name in module_names]
    return {
        name.replace("_", "-"): function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(offered: Sequence[str] = DOMAINS) -> argparse.ArgumentParser:
    """Build the argument parser with subcommands for the given domains."""
    parser = argparse.ArgumentParser(
        prog="tallyard", description="Run a job or a report on Spark."
    )
    domain_parsers = parser.add_subparsers(dest="domain", required=True)
    for domain in offered:
        summary = importlib.import_module(f"tallyard.{domain}").__doc__
        subparsers = domain_parsers.add_parser(domain, help=summary).add_subparsers(
            metavar="COMMAND", required=True
        )
        for name, function in get_commands(domain).items():
            doc = inspect.getdoc(function)
            epilog = inspect.getdoc(inspect.getmodule(function)).partition("\n\n")[2]
            command_parser = subparsers.add_parser(
                name, help=doc.splitlines()[0], description=doc, epilog=epilog
            )
            command_parser.add_argument(
                "folder", help="the folder that holds the input"
            )
            command_parser.add_argument(
                "--save", metavar="NEW_FOLDER", help="write the result there as Parquet"
            )
            _add_options(command_parser, function)
            command_parser.set_defaults(function=function)
    return parser


def main(argv: Sequence[str] | None = None, offered: Sequence[str] = DOMAINS) -> None:
    """Run a command and either save its result as Parquet or show the first rows."""
    options = build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyard").setLevel(logging.INFO)
    spark = build_session(f"tallyard {options.domain} {options.function.__name__}")
    if getattr(options, "live", False):
        # Shut down live jobs gracefully on either signal. PySpark's own handler would cancel running batches.
        for stop_signal in (signal.SIGINT, signal.SIGTERM):
            signal.signal(stop_signal, signal.default_int_handler)
    result = options.function(
        spark, options.folder, **_build_kwargs(options.function, options)
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)


def _iter_optional_params(target: Callable) -> Iterator[tuple[str, type, object]]:
    """Yield the name, type and default value of each parameter that has a default."""
    type_hints = typing.get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        if parameter.default is not parameter.empty:
            yield name, type_hints[name], parameter.default


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    is_settings = dataclasses.is_dataclass(target)
    group = (
        parser.add_argument_group(target.__name__, inspect.getdoc(target))
        if is_settings
        else parser
    )
    for name, param_type, default in _iter_optional_params(target):
        flag = f"--{name.replace('_', '-')}"
        common_kwargs = {"default": default, "help": f"default: {default!r}"}
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param_type is bool:
            group.add_argument(
                flag, action=argparse.BooleanOptionalAction, **common_kwargs
            )
        elif typing.get_origin(param_type) is Sequence:
            group.add_argument(flag, nargs="*", **common_kwargs)
        else:
            group.add_argument(
                flag, type=_get_option_parser(param_type), **common_kwargs
            )


def _get_option_parser(kind: type) -> Callable[[str], object]:
    """Return the argparse converter for a type. Optional types parse ``none`` as ``None``."""
    if not typing.get_args(kind):
        return kind

    def optional(text: str) -> object:
        return None if text == "none" else typing.get_args(kind)[0](text)

    return optional


def _build_kwargs(target: Callable, options: argparse.Namespace) -> dict[str, object]:
    return {
        name: (
            param_type(**_build_kwargs(param_type, options))
            if dataclasses.is_dataclass(param_type)
            else getattr(options, name)
        )
        for name, param_type, _ in _iter_optional_params(target)
    }
