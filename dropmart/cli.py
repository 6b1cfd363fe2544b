"""Command-line interface: ``python -m dropmart JOB DATA_DIR``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from dropmart.catalog import JOBS
from dropmart.plans.stored import export_warehouse, report_warehouse
from dropmart.session import get_session
from dropmart.sources.csv_files import write_csv

_COMMANDS = JOBS | {job.__name__: job for job in (report_warehouse, export_warehouse)}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either print its first rows or write the full result as CSV."""
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    csv_folder = options.pop("csv")
    num_rows = options.pop("show")
    result_df = _COMMANDS[job_name](get_session(), **options)
    if csv_folder:
        write_csv(result_df, csv_folder)
    else:
        result_df.show(num_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "dropmart", description="A delivery-performance warehouse."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in _COMMANDS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--csv", metavar="FOLDER", help="save the result in this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        default = parameter.default
        if name == "out_dir":
            parser.add_argument(
                "--out-dir", metavar="FOLDER", help="where to keep the tables"
            )
        elif name.endswith("_dir"):
            parser.add_argument(name, help="a folder")
        elif parameter.kind is parameter.KEYWORD_ONLY:
            arg_type = (
                date.fromisoformat if isinstance(default, date) else type(default)
            )
            parser.add_argument(
                f"--{name}", type=arg_type, default=default, help=f"[{default}]"
            )
