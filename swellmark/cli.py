"""Command-line interface for importing an archive or running a job on a directory of tables."""

import argparse
import dataclasses
import inspect
import re
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from swellmark.jobs import find_jobs
from swellmark.operators.cleaning import CURRENT_RULES, OLDER_RULES, FillRules
from swellmark.session import build_session
from swellmark.sources.archive_import import import_archive

RULES = {"current": CURRENT_RULES, "older": OLDER_RULES}


def parse_range(text: str) -> tuple[int, ...]:
    """Parse ``2022`` or ``2022-2024`` into an inclusive, ascending range of integers."""
    if not re.fullmatch(r" *[0-9]{1,4} *(- *[0-9]{1,4} *)*", text):
        raise argparse.ArgumentTypeError(
            f"{text!r} is neither a number nor a range such as 1-12"
        )
    bounds = [int(bound) for bound in text.split("-")]
    return tuple(range(min(bounds), max(bounds) + 1))


def parse_rules(name: str) -> FillRules:
    """Look up fill rules by name."""
    if name not in RULES:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(RULES)}")
    return RULES[name]


# Value parser and help text for each job keyword argument and synthesis setting.
OPTIONS: dict[str, tuple[Callable[[str], Any], str]] = {
    "base": (
        str,
        "take only files under this base folder, as it stands in the tables' paths",
    ),
    "basis_year": (int, "the year to learn from"),
    "csv_folder": (str, "the folder of observation files within each month folder"),
    "files_per_batch": (int, "the most input files in one batch of the stream"),
    "first_load_end": (
        datetime.fromisoformat,
        "rows received before this UTC time form the first load",
    ),
    "freq_hours": (int, "hours between rows, 1 to 24"),
    "k": (int, "neighbours per station"),
    "leap_days": (bool, "give February 29 days in leap years"),
    "learn_before": (
        int,
        "learn from readings before these epoch seconds, and apply the model from then on",
    ),
    "link_km": (float, "the greatest distance of linked stations"),
    "max_delay_seconds": (
        int,
        "rows that arrive later than this after their time are set aside",
    ),
    "max_distinct": (
        int,
        "keep a field's distribution up to this many distinct values",
    ),
    "max_gap_seconds": (int, "a longer silence ends a session"),
    "max_stations": (int, "the most stations per month"),
    "months": (parse_range, "months, such as 1-12"),
    "n_buckets": (
        int,
        "the partitions of a new table of latest values; by default one per core",
    ),
    "n_clusters": (int, "the number of climate types"),
    "output_root": (
        str,
        "where files and tables go; by default a new folder in the checkpoint folder",
    ),
    "prefix": (str, "the start of the names of synthetic files"),
    "rules": (parse_rules, "fill rules: current or older"),
    "seed": (int, "the same seed gives the same draws"),
    "sigmas": (float, "standard deviations from the mean at which a value is far"),
    "threshold": (float, "the least Jaccard similarity"),
    "year": (int, "the year to make"),
    "years": (parse_range, "years, such as 2022-2023"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only argument."""
    parser = argparse.ArgumentParser(prog="swellmark", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    import_parser = subparsers.add_parser(
        "import_archive", **_parser_help_kwargs(import_archive)
    )
    import_parser.add_argument(
        "archive", help="the base folder, which holds the year folders"
    )
    import_parser.add_argument("data_dir", help="a new folder for the tables")
    import_parser.add_argument(
        "--csv-folder", default="csv", help=OPTIONS["csv_folder"][1]
    )
    import_parser.add_argument(
        "--binary", action="store_true", help="also decode the .nc files; needs netCDF4"
    )
    import_parser.add_argument(
        "--exemplar",
        help="with --binary: the name of the file that sets the standard layout",
    )

    for name, job in find_jobs().items():
        job_parser = subparsers.add_parser(name, **_parser_help_kwargs(job))
        job_parser.set_defaults(job=job)
        job_parser.add_argument("data_dir", help="the folder of the input tables")
        job_parser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for option, default in _get_job_defaults(job).items():
            arg_type, help_text = OPTIONS[option]
            option_kwargs = (
                {"action": "store_true"} if arg_type is bool else {"type": arg_type}
            )
            job_parser.add_argument(
                f"--{option.replace('_', '-')}",
                default=default,
                help=help_text,
                **option_kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Invalid settings are rejected before Spark starts."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "import_archive":
        if args.exemplar and not args.binary:
            parser.error("--exemplar needs --binary")
        kwargs = {
            name: getattr(args, name) for name in ("csv_folder", "binary", "exemplar")
        }
        import_archive(
            build_session(args.master), args.archive, args.data_dir, **kwargs
        )
        return
    try:
        kwargs = _build_job_kwargs(args.job, vars(args))
    except ValueError as error:
        parser.error(str(error))
    result_df = args.job(build_session(args.master), args.data_dir, **kwargs)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=60)


def _parser_help_kwargs(func: Callable) -> dict[str, str]:
    description = inspect.getdoc(func).replace("``", "")
    return {"help": description.splitlines()[0], "description": description}


def _get_job_defaults(job: Callable) -> dict[str, Any]:
    """Return a job's keyword-only defaults, with ``settings`` flattened into its fields."""
    defaults = dict(job.__kwdefaults__ or {})
    settings = defaults.pop("settings", None)
    return defaults | (dataclasses.asdict(settings) if settings else {})


def _build_job_kwargs(job: Callable, cli_args: dict[str, Any]) -> dict[str, Any]:
    kwargs = {}
    for name, default in (job.__kwdefaults__ or {}).items():
        if name == "settings":
            kwargs[name] = dataclasses.replace(
                default, **{field: cli_args[field] for field in vars(default)}
            )
        else:
            kwargs[name] = cli_args[name]
    return kwargs
