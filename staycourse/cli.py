"""Run any job by name: `python -m staycourse JOB DATA_DIR [NAME=VALUE ...]`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from staycourse.plans import (
    courses,
    embeddings,
    enrolments,
    ingestion,
    recommendations,
    scoring,
    search,
    streams,
    training,
)
from staycourse.session import build_session
from staycourse.settings import DEFAULTS

_MODULES = (
    ingestion,
    enrolments,
    training,
    scoring,
    courses,
    embeddings,
    search,
    recommendations,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def parse_job_options(
    assignments: Sequence[str], config: Path | None = None
) -> dict[str, Any]:
    """Parse NAME=VALUE pairs into job kwargs; a name such as `model.c` overrides a setting."""
    settings = (
        DEFAULTS.override(**tomllib.loads(config.read_text())) if config else DEFAULTS
    )
    options = {}
    for assignment in assignments:
        name, separator, raw_value = assignment.partition("=")
        if not separator:
            raise ValueError(f"expected NAME=VALUE, not {assignment!r}")
        section, _, field = name.partition(".")
        if field or hasattr(DEFAULTS, section):
            value = _parse_value(raw_value)
            settings = settings.override(
                **{section: {field: value} if field else value}
            )
        else:
            options[name] = _parse_value(raw_value)
    return options if settings == DEFAULTS else {**options, "settings": settings}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then show the first rows of its result or save it as Parquet."""
    parser = _build_parser()
    args = parser.parse_intermixed_args(argv)
    job = JOBS[args.job]
    try:
        options = parse_job_options(args.options, args.config)
        inspect.signature(job).bind(None, args.data_dir, **options)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = job(build_session(args.master), args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def _parse_value(raw_value: str) -> Any:
    try:
        return json.loads(raw_value)
    except json.JSONDecodeError:
        return raw_value


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="staycourse",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("data_dir", metavar="DATA_DIR", help="folder of input tables")
    parser.add_argument(
        "options",
        nargs="*",
        metavar="NAME=VALUE",
        help="such as output_dir=out or model.c=0.01",
    )
    parser.add_argument("--config", type=Path, help="TOML file of settings")
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    return parser
