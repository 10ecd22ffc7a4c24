"""Run a job from the command line: ``python -m twinsight JOB DATA_DIR [--option VALUE ...]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import NoneType, UnionType
from typing import get_args, get_origin

from twinsight.operators.sampling import Quota, Quotas
from twinsight.plans.registry import JOBS
from twinsight.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = vars(_build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("twinsight").setLevel(logging.INFO)
    job = jobs[options.pop("job")]
    result_dir = options.pop("result_dir")
    spark = build_session(options.pop("master"), dict(options.pop("conf")))
    result_df = job(spark, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "twinsight", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="folder with the input tables or source folders"
        )
        subparser.add_argument(
            "--master", help="Spark master, such as local[8] or yarn"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="Spark setting: NAME=VALUE",
        )
        subparser.add_argument(
            "--result-dir", help="new folder for the result; else it is shown"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help=f"default: {json.dumps(parameter.default)}",
                **_get_argument_options(parameter.annotation),
            )
    return parser


def _get_argument_options(annotation) -> dict:
    """Return the ``add_argument`` keyword arguments for a parameter's type annotation."""
    if isinstance(annotation, UnionType):
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Sequence:
        return {"type": get_args(annotation)[0], "nargs": "*"}
    return {"type": _parse_quotas if annotation == Quotas else annotation}


def _parse_quotas(text: str) -> Quotas:
    try:
        return {
            split: Quota(*map(int, counts))
            for split, counts in json.loads(text).items()
        }
    except (AttributeError, TypeError, ValueError):
        raise argparse.ArgumentTypeError(
            'expected {"split": [positives, negatives]}'
        ) from None


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


if __name__ == "__main__":
    main()
