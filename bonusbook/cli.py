"""Run any job or query from the command line. Its parameters are exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from decimal import Decimal, InvalidOperation

from bonusbook.queries.listing import QUERIES
from bonusbook.rules import Rules
from bonusbook.session import build_session
from bonusbook.sources.reports import ReportUnavailableError

_MAX_DISPLAY_ROWS = 20


def _parse_decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"not a number: {text!r}") from None


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE: {text!r}")
    return name, value


# Keyword arguments for add_argument, by parameter type. Other types are parsed as strings.
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    Decimal: {"type": _parse_decimal},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[str]: {"nargs": "+"},
}


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is Rules:
        group = parser.add_argument_group("rates, limits and valid values")
        for rule in fields(Rules):
            help_text = f"{rule.metadata['meaning']} (default: %(default)s)"
            type_kwargs = _ARGPARSE_KWARGS_BY_TYPE[
                Decimal if rule.type is Decimal else Sequence[str]
            ]
            default = getattr(parameter.default, rule.name)
            group.add_argument(
                _to_cli_flag(rule.name), **type_kwargs, default=default, help=help_text
            )
        return
    if parameter.default is inspect.Parameter.empty:
        option_kwargs = {"required": True}
    else:
        option_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    type_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {})
    parser.add_argument(_to_cli_flag(parameter.name), **type_kwargs, **option_kwargs)


def _get_query_parameters(query_name: str) -> list[inspect.Parameter]:
    """Return a query's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(QUERIES[query_name]).parameters.values())[1:]


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each query."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    common_parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    common_parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    common_parser.add_argument(
        "--show", type=int, default=_MAX_DISPLAY_ROWS, help="how many rows to print"
    )

    parser = argparse.ArgumentParser(prog="bonusbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
        )
        for parameter in _get_query_parameters(name):
            _add_options(subparser, parameter)
    return parser


def _build_query_kwargs(args: argparse.Namespace) -> dict[str, object]:
    def resolve_value(parameter: inspect.Parameter) -> object:
        if parameter.annotation is Rules:
            return Rules(
                **{rule.name: getattr(args, rule.name) for rule in fields(Rules)}
            )
        return getattr(args, parameter.name)

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_query_parameters(args.query)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested query and print the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        query_kwargs = _build_query_kwargs(args)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("bonusbook").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    try:
        result_df = QUERIES[args.query](spark, **query_kwargs)
    except ReportUnavailableError as error:
        parser.exit(1, f"{error}\n")
    if args.save:
        result_df.write.parquet(args.save)
        result_df = spark.read.parquet(args.save)
    result_df.show(args.show, truncate=40)
