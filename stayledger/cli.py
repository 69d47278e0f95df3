"""Command-line interface with one subcommand per job and arguments derived from the job's signature."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Mapping, Sequence
from datetime import date
from inspect import Parameter, getdoc, signature
from typing import get_args

from stayledger.bookings.validation import DEFAULT_LIMITS, ValidationLimits
from stayledger.jobs import JOBS, Job
from stayledger.plans.quality.gate import DataQualityError, require_passed
from stayledger.session import build_session
from stayledger.sources.tables import UnusableInputError

log = logging.getLogger("stayledger")

# Exit codes for non-retryable failures. Python exits with 1 on any other failure, which may be retryable.
EXIT_INVALID_INPUT = 2
EXIT_CHECK_FAILED = 3


def main(
    argv: Sequence[str] | None = None,
    *,
    jobs: Mapping[str, Job] = JOBS,
    program: str = "stayledger",
    about: str = "Clean, validate, price and report on hotel bookings.",
) -> int:
    """Run the selected job and return its exit code."""
    parser = ArgumentParser(prog=program, description=about)
    _add_commands(parser, jobs)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )
    job = jobs[options.job]
    try:
        result = job(
            spark,
            **{
                parameter.name: _get_argument_value(parameter, options)
                for parameter in _get_job_parameters(job)
            },
        )
        if options.save:
            result.write.parquet(options.save)
            result = spark.read.parquet(options.save)
        if options.show:
            result.show(options.show, truncate=60)
        if options.fail_if:
            require_passed(result, f"({options.fail_if}) IS NOT TRUE")
    except DataQualityError as error:
        log.error("%s", error)
        return EXIT_CHECK_FAILED
    except (UnusableInputError, FileNotFoundError, FileExistsError) as error:
        log.error("%s", error)
        return EXIT_INVALID_INPUT
    return 0


def _add_commands(parser: ArgumentParser, jobs: Mapping[str, Job]) -> None:
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        for parameter in _get_job_parameters(job):
            _add_argument(subparser, parameter)
        _add_common_options(subparser)


def _get_job_parameters(job: Job) -> list[Parameter]:
    return list(signature(job).parameters.values())[1:]


def _add_argument(parser: ArgumentParser, parameter: Parameter) -> None:
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    flag = "--" + parameter.name.replace("_", "-")
    default_help = "default: %(default)s"
    if param_type is ValidationLimits:
        parser.add_argument(
            "--max-nights",
            type=int,
            default=DEFAULT_LIMITS.max_nights,
            help=default_help,
        )
        parser.add_argument(
            "--max-guests",
            type=int,
            default=DEFAULT_LIMITS.max_guests,
            help=default_help,
        )
    elif parameter.default is Parameter.empty:
        parser.add_argument(parameter.name, type=param_type)
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        converter = date.fromisoformat if param_type is date else param_type
        parser.add_argument(
            flag, type=converter, default=parameter.default, help=default_help
        )


def _add_common_options(parser: ArgumentParser) -> None:
    common = parser.add_argument_group("options of every job")
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="print this many result rows",
    )
    common.add_argument(
        "--save", metavar="PATH", help="write the result as Parquet to a new folder"
    )
    common.add_argument(
        "--fail-if",
        metavar="CONDITION",
        help="exit with 3 if a result row meets this SQL condition",
    )
    common.add_argument("--master", help="Spark master URL, if not run by spark-submit")
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )


def _get_argument_value(parameter: Parameter, options: Namespace) -> object:
    if parameter.annotation is ValidationLimits:
        return ValidationLimits(options.max_nights, options.max_guests)
    return getattr(options, parameter.name)
