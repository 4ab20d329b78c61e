"""Run a dealer sales or incentive job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from forecourt.jobs import JOBS
from forecourt.programme import Programme
from forecourt.session import build_session
from forecourt.sources.inputs import Inputs
from forecourt.sources.schemas import SCHEMAS
from forecourt.sources.store import Store, Table
from forecourt.streaming.runner import TriggerConfig


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Expose the job's keyword-only parameters as command-line options."""
    for name, default in (job.__kwdefaults__ or {}).items():
        option = "--" + name.replace("_", "-")
        if isinstance(default, Programme):
            parser.add_argument(
                option, type=_read_programme, metavar="FILE", help="the terms, as TOML"
            )
        elif isinstance(default, TriggerConfig):
            parser.add_argument(
                "--files-per-batch", type=int, help="default: all that are waiting"
            )
            parser.add_argument(
                "--interval",
                help="keep running, like '5 minutes'; default: catch up and end",
            )
        elif name == "period":
            parser.add_argument(
                option, help="like 2024-12 or 2024-10..2024-12; default: all months"
            )
        elif isinstance(default, bool):
            parser.add_argument(
                option,
                action=argparse.BooleanOptionalAction,
                help=f"default: {default}",
            )
        elif isinstance(default, tuple):
            parser.add_argument(option, nargs="+", help=f"default: {' '.join(default)}")
        else:
            parser.add_argument(option, type=type(default), help=f"default: {default}")


def _read_programme(path: str) -> Programme:
    try:
        return Programme.from_toml(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        job_parser.add_argument(
            "--input",
            required=True,
            help="the folder of the tables, or catalog:DATABASE",
        )
        job_parser.add_argument(
            "--output",
            default=None,
            help="the folder to write to; without one, show rows",
        )
        _add_job_options(job_parser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_parser().parse_args(argv))
    job_name = options.pop("job")
    input_dir = options.pop("input")
    output_dir = options.pop("output")
    job = JOBS[job_name]
    parameters = inspect.signature(job).parameters
    if "pace" in parameters:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch", None), options.pop("interval", None)
        )
    if "output_dir" in parameters:
        options["output_dir"] = output_dir

    logging.basicConfig()
    logging.getLogger("forecourt").setLevel(logging.INFO)
    spark = build_session()
    inputs = Inputs(spark, input_dir)
    # Skip per-file validation here: the job validates every file in the tables and months it reads.
    inputs.check(
        (table for table in SCHEMAS if inputs.has(table) and not inputs.stored(table)),
        every_file=False,
    )
    result_df = job(spark, input_dir, **options)
    if not output_dir:
        result_df.show()
    elif "output_dir" not in parameters:
        Store(spark, output_dir).save(
            Table(job_name, result_df.schema.toNullable().toDDL()), result_df
        )
