"""Build argparse subcommands and options from a function's docstring and signature."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import datetime, timezone


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


# Keyword arguments for ``add_argument``, keyed by the parameter's type annotation.
_ARGPARSE_KWARGS_BY_TYPE = {
    "int": {"type": int},
    "float": {"type": float},
    "str": {"type": str},
    "datetime": {"type": instant},
    "Sequence[str]": {"nargs": "+"},
}


def add_command(subparsers, name: str, func: Callable) -> ArgumentParser:
    """Add a subcommand that uses the docstring of ``func`` as its help text."""
    description = inspect.getdoc(func).replace("``", "")
    return subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )


def add_multi_line_option(parser: ArgumentParser) -> None:
    help_text = (
        "quoted CSV cells may hold line breaks; each file is then read by a single task"
    )
    parser.add_argument("--multi-line", action="store_true", help=help_text)


def add_options_from_signature(parser: ArgumentParser, func: Callable) -> None:
    """Add an option for each parameter of ``func`` with a supported type, reusing its default."""
    for param in _get_cli_parameters(func):
        option = f"--{param.name.replace('_', '-')}"
        type_kwargs = _ARGPARSE_KWARGS_BY_TYPE[_get_type_name(param)]
        if param.default is param.empty:
            parser.add_argument(option, required=True, **type_kwargs)
        else:
            help_text = "default: %(default)s" if param.default else None
            parser.add_argument(
                option, default=param.default, help=help_text, **type_kwargs
            )


def get_option_kwargs(args: Namespace, func: Callable) -> dict:
    """Return the values of the options added by ``add_options_from_signature`` as kwargs."""
    return {
        param.name: getattr(args, param.name) for param in _get_cli_parameters(func)
    }


def _get_cli_parameters(func: Callable) -> list[inspect.Parameter]:
    params = inspect.signature(func).parameters.values()
    return [
        param for param in params if _get_type_name(param) in _ARGPARSE_KWARGS_BY_TYPE
    ]


def _get_type_name(param: inspect.Parameter) -> str:
    return param.annotation.removesuffix(" | None")
