"""Run any job from the command line: ``python -m coppice JOB INPUT_FOLDER [OUTPUT_FOLDER]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from coppice import plans
from coppice.session import build_session
from coppice.sources.tables import TableStore


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in :mod:`coppice.plans` that require only ``spark`` and ``source``."""
    jobs_by_name = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            parameters = inspect.signature(function).parameters.values()
            required = [
                parameter.name
                for parameter in parameters
                if parameter.default is parameter.empty
            ]
            if required == ["spark", "source"] and not name.startswith("_"):
                jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = jobs()
    job_help = "\n".join(
        f"  {name:28}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs_by_name.items()
    )
    parser = argparse.ArgumentParser(
        "coppice",
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="job")
    parser.add_argument("source", help="folder of input tables")
    parser.add_argument(
        "output",
        nargs="?",
        help="folder for all results; without it the first rows are shown",
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coppice").setLevel(logging.INFO)
    spark = build_session()
    job = jobs_by_name[args.job]
    accepts_output = "output" in inspect.signature(job).parameters
    result_df = (
        job(spark, args.source, args.output)
        if accepts_output
        else job(spark, args.source)
    )
    if args.output:
        TableStore(spark, args.output).section("results").write(args.job, result_df)
    else:
        result_df.show(truncate=False)
