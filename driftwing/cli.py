"""Command-line interface: `python -m driftwing JOB DATA_DIR [options]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import get_args, get_origin

from driftwing.jobs import JOBS
from driftwing.session import build_session


class _KeyValueAction(argparse.Action):
    """Argparse action that parses `KEY=VALUE` arguments into a dictionary."""

    def __call__(self, parser, namespace, words, option_string=None):
        if not all("=" in pair for pair in words):
            parser.error(f"{option_string} takes words of the form KEY=VALUE")
        setattr(namespace, self.dest, dict(pair.split("=", 1) for pair in words))


def _get_argument_options(annotation: object) -> dict | None:
    """Return the `add_argument` options for a type annotation, or None if it is unsupported."""
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", "type": get_args(annotation)[0]}
    if annotation == Mapping[str, str]:
        return {"nargs": "+", "action": _KeyValueAction, "metavar": "KEY=VALUE"}
    return {"type": annotation} if annotation in (str, int, float) else None


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and options for its keyword-only parameters."""
    parser = argparse.ArgumentParser(
        prog="driftwing", description="Data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save", help="store the result here as Parquet; else print its top"
        )
        for parameter in inspect.signature(job).parameters.values():
            kwargs = _get_argument_options(parameter.annotation)
            if parameter.kind is parameter.KEYWORD_ONLY and kwargs:
                flag = f"--{parameter.name.replace('_', '-')}"
                # Without an explicit output directory, the job's output would be deleted on exit.
                required = parameter.name == "out_dir"
                subparser.add_argument(
                    flag, default=argparse.SUPPRESS, required=required, **kwargs
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("driftwing").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)
