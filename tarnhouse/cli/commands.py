"""CLI command registration. A command is a function that takes a session and parsed arguments."""

import argparse
import inspect
from collections.abc import Callable


class Argument:
    """A positional argument or option, with its help text and extra ``argparse`` settings."""

    def __init__(self, name: str, help_text: str, **settings: object):
        self.name = name
        self.settings = {"help": help_text, **settings}


class CommandGroup:
    """A group of subcommands. Omitted options fall back to the function's parameter defaults."""

    def __init__(self):
        self._declared: list[tuple[Callable, tuple[Argument, ...], str]] = []

    def add(
        self, *arguments: Argument, epilog: str = ""
    ) -> Callable[[Callable], Callable]:
        """Add the decorated function as a command of the same name, using its docstring as help."""

        def decorator(func: Callable) -> Callable:
            self._declared.append((func, arguments, epilog))
            return func

        return decorator

    def register(self, add_parser: Callable[..., argparse.ArgumentParser]) -> None:
        """Register a subparser for each command."""
        for func, arguments, epilog in self._declared:
            parser = add_parser(
                func.__name__.replace("_", "-"),
                help=inspect.getdoc(func),
                description=inspect.getdoc(func),
                epilog=epilog,
                argument_default=argparse.SUPPRESS,
                formatter_class=argparse.RawDescriptionHelpFormatter,
            )
            parser.set_defaults(command=func)
            for argument in arguments:
                parser.add_argument(argument.name, **argument.settings)


def name_and_value(text: str) -> tuple[str, str]:
    """Parse ``NAME=VALUE`` into a ``(name, value)`` tuple."""
    name, value = text.split("=", 1)
    return name.strip(), value


KEY_VALUE_SETTINGS = {"type": name_and_value, "metavar": "NAME=VALUE"}

EMPLOYEES_ARG = Argument("employees", "the staff, as Parquet")
REGIONS_ARG = Argument("regions", "the region rows, as Parquet")
LAKEHOUSE_OPTIONS = (
    Argument(
        "--root", "the folder for new databases (default: the session's warehouse)"
    ),
    Argument("--prefix", "text to put before the names raw, com and cur"),
)
