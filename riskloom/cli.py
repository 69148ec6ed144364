"""Command-line interface to list jobs, run a job, or export a published table as CSV."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from riskloom.plans import (
    encoding,
    end_to_end,
    evaluation,
    explanation,
    exploration,
    ingestion,
    preparation,
    profiling,
    review,
    sampling,
    scoring,
    selection,
    stages,
    studies,
    training,
)
from riskloom.runtime import build_session
from riskloom.sources.exports import write_csv
from riskloom.sources.outputs import get_published, publishing
from riskloom.streaming import applications, monitors

_JOB_MODULES = (
    ingestion,
    profiling,
    exploration,
    preparation,
    encoding,
    selection,
    sampling,
    training,
    stages,
    studies,
    scoring,
    explanation,
    evaluation,
    review,
    end_to_end,
    applications,
    monitors,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores instead of the configured cluster",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the jobs and say what they do")

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument(
        "--data-dir", required=True, help="the folder with the input tables"
    )
    run_parser.add_argument(
        "--output-dir", required=True, help="the folder to publish the outputs in"
    )
    run_parser.add_argument(
        "--model-dir", help="where the model was published, for jobs that load one"
    )
    run_parser.add_argument(
        "--seed", type=int, help="the seed, for jobs that draw at random"
    )
    run_parser.add_argument(
        "--trees",
        type=int,
        help="the length of boosted models, for jobs that train them",
    )

    export_parser = subparsers.add_parser(
        "export", help="write a published table as CSV"
    )
    export_parser.add_argument("output_dir", help="the folder that a job published in")
    export_parser.add_argument("table", help="the table's name there")
    export_parser.add_argument("target", help="a new folder for the CSV files")
    return parser


def _run_job(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    signature = inspect.signature(job)
    options = {
        name: value
        for name in ("model_dir", "seed", "trees")
        if (value := getattr(args, name)) is not None
    }
    if "output_dir" in signature.parameters:
        options["output_dir"] = args.output_dir
    try:
        signature.bind(None, args.data_dir, **options)
    except TypeError as exc:
        parser.error(f"{args.job}: {exc}")

    spark = build_session(args.cores)
    result_df = job(spark, args.data_dir, **options)
    if "output_dir" not in options:
        with publishing(spark, args.output_dir) as output:
            result_df = output.write("result", result_df)
    result_df.show()


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    if args.command == "run":
        _run_job(parser, args)
    elif args.command == "export":
        write_csv(
            get_published(build_session(args.cores), args.output_dir).read(args.table),
            args.target,
        )
    else:
        for name, job in discover_jobs().items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
