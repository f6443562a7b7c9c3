"""Command-line interface: ``python -m riskloom JOB DATA_DIR [--out-dir OUT] [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from riskloom.errors import JobError
from riskloom.plans import (
    contest,
    drift,
    evaluation,
    features,
    ingest,
    lake,
    online,
    prepare,
    profile,
    release,
    rollout,
    scoring,
    traffic,
    training,
)
from riskloom.session import build_session, local_session
from riskloom.sources.workspace import FEATURES_DIR_SETTING

_DATA_JOBS = (ingest, lake, features, online, profile, prepare)
_MODEL_JOBS = (training, evaluation, rollout, contest, release, scoring, drift, traffic)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs: public functions in ``riskloom.plans`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in (*_DATA_JOBS, *_MODEL_JOBS)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Transaction-risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--result",
            help="write the job's result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--local",
            action="store_true",
            help="run on this machine, with settings that suit it",
        )
        subparser.add_argument(
            "--features-dir",
            help="read the history's features from this up-to-date table",
        )
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_argument_kwargs(parameter, type_hints[parameter.name]),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 0 on success, or 1 on a ``JobError`` such as a failed quality gate."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result")
    is_local = options.pop("local")
    features_dir = options.pop("features_dir")
    settings = {FEATURES_DIR_SETTING: features_dir} if features_dir else {}
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    try:
        result_df = job(
            (local_session if is_local else build_session)(settings=settings), **options
        )
    except JobError as error:
        logging.getLogger(__name__).error("%s stopped: %s", job.__name__, error)
        return 1
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()
    return 0


def _build_argument_kwargs(parameter: inspect.Parameter, type_hint: type) -> dict:
    if type_hint is bool:
        return {"action": "store_true"}
    kwargs = {"type": next(iter(typing.get_args(type_hint)), type_hint)}
    if typing.get_origin(type_hint) is Sequence:
        kwargs["nargs"] = "+"
    if parameter.default is inspect.Parameter.empty:
        return {**kwargs, "required": True}
    return {**kwargs, "default": parameter.default, "help": "default: %(default)s"}
