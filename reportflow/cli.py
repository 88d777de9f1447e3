"""Command-line interface: ``python -m reportflow JOB --input DIR --output DIR [options]``.

A job's options come from its function's keyword-only arguments, and its help text from the docstring.
"""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from reportflow.plans import (
    customers,
    files,
    headers,
    items,
    marketing,
    metadata,
    models,
    prices,
    products,
    publishing,
    routing,
    scheduled,
    sheets,
    spreads,
    staff,
    stock_refresh,
    stocks,
    trips,
    workbooks,
)
from reportflow.runtime.session import build_session
from reportflow.sources.stored import store
from reportflow.streaming import library, reports, returns

_JOB_MODULES = (
    *(staff, trips, customers, products, marketing),
    *(prices, stock_refresh, stocks, spreads, models),
    *(
        files,
        metadata,
        workbooks,
        sheets,
        routing,
        headers,
        items,
        publishing,
        scheduled,
    ),
    *(reports, returns, library),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> None:
    """Run one job. Unless the job writes its own output, save its result as a table named after the job."""
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reportflow").setLevel(logging.INFO)

    job = jobs[args.job]
    options = {
        name: _get_option_value(args, name, default)
        for name, default in _get_option_defaults(job).items()
    }
    spark = build_session(args.master)
    if _writes_output(job):
        result = job(spark, args.input, args.output, **options)
        if args.snapshot:
            result = store(result, f"{args.output}/{args.job}_snapshot")
    else:
        result = store(job(spark, args.input, **options), f"{args.output}/{args.job}")
    if args.show:
        result.show(args.show)


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reportflow", description="Run one report or load."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.partition("\n")[0].replace("%", "%%"),
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("--input", required=True, help="the folder to read from")
        subparser.add_argument("--output", required=True, help="the folder to write to")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--show", type=int, metavar="N", help="print N rows of the result"
        )
        if _writes_output(job):
            subparser.add_argument(
                "--snapshot",
                action="store_true",
                help="also store the result as plain Parquet",
            )
        for option, default in _get_option_defaults(job).items():
            _add_option(subparser, option, get_type_hints(job)[option], default)
    return parser


def _writes_output(job: Callable[..., DataFrame]) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def _get_option_defaults(job: Callable[..., DataFrame]) -> dict[str, object]:
    return inspect.getfullargspec(job).kwonlydefaults or {}


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: type, default: object
) -> None:
    if dataclasses.is_dataclass(default):
        for field, value in dataclasses.asdict(default).items():
            _add_option(parser, field, get_type_hints(type(default))[field], value)
        return
    value_type = next(iter(get_args(type_hint)), type_hint)
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=_get_value_parser(value_type),
        nargs="+" if get_origin(type_hint) is Sequence else None,
        default=default,
        help="default: %(default)s",
    )


def _get_value_parser(value_type: type) -> Callable[[str], object]:
    if dataclasses.is_dataclass(value_type):
        return lambda text: value_type(**json.loads(text))
    return date.fromisoformat if value_type is date else value_type


def _get_option_value(args: argparse.Namespace, name: str, default: object) -> object:
    if dataclasses.is_dataclass(default):
        return type(default)(
            **{field: getattr(args, field) for field in dataclasses.asdict(default)}
        )
    return getattr(args, name)
