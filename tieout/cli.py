"""Command-line interface: reconcile the table pairs in a config file, or run a built-in job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from tieout import jobs
from tieout.errors import SchemaError
from tieout.operators.reports import reconcile_tables
from tieout.plans.config import read_table_pairs
from tieout.session import build_session
from tieout.sources.stored import StoredTable

EXIT_DIFFERENCES = 1
EXIT_ERROR = 2


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Map names to the public ``tieout.jobs`` functions that require only ``(spark, data_dir)``."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [p.name for p in parameters if p.default is p.empty]
            if required == ["spark", "data_dir"] and not name.startswith("_"):
                jobs_by_name[name] = function
    return jobs_by_name


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 0 on success, 1 if tables differ and 2 on any error."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tieout").setLevel(logging.INFO)
    try:
        return options.command(options)
    except (SchemaError, argparse.ArgumentError) as error:
        parser.error(str(error))
    except Exception:
        # An uncaught exception exits with 1, which a scheduler would treat as a completed run.
        logging.getLogger(__name__).exception("the run did not finish")
        return EXIT_ERROR


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tieout", description=__doc__)
    commands = parser.add_subparsers(required=True)

    reconcile = commands.add_parser(
        "reconcile", help="reconcile the table pairs of a JSON file"
    )
    reconcile.add_argument("config", help="the JSON file that lists the pairs")
    reconcile.add_argument(
        "--output-dir", required=True, help="where the reports are stored"
    )
    reconcile.add_argument(
        "--num-partitions",
        type=int,
        default=0,
        help="for the pairs that do not set their own",
    )
    reconcile.set_defaults(command=_reconcile)

    run = commands.add_parser("run", help="run one job of the card migration")
    run.add_argument("job", choices=sorted(available_jobs()), metavar="job")
    run.add_argument("data_dir", help="the folder that holds the tables")
    run.add_argument("--output-dir", help="store the result here, and resume from here")
    run.add_argument(
        "--num-partitions", type=int, help="for the jobs that take a partition count"
    )
    run.add_argument(
        "--through", type=date.fromisoformat, help="the last day to revalidate"
    )
    run.set_defaults(command=_run)

    superseded = commands.add_parser(
        "superseded", help="list a stored table's unneeded folders"
    )
    superseded.add_argument("table", help="the folder of the table")
    superseded.set_defaults(command=_list_superseded)

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _reconcile(options: argparse.Namespace) -> int:
    pairs = [
        replace(pair, num_partitions=pair.num_partitions or options.num_partitions)
        for pair in read_table_pairs(options.config)
    ]
    summary = reconcile_tables(build_session(), pairs, options.output_dir)
    failures = summary.filter("n_failed > 0").collect()
    for pair in pairs:
        pair_failures = [row for row in failures if row.table_pair == pair.name]
        print(f"{pair.name}: {'failed' if pair_failures else 'passed'}")
        for row in pair_failures:
            print(f"  {row.stage} {row.check_name}: {row.n_failed} of {row.n_checked}")
    return EXIT_DIFFERENCES if failures else 0


def _run(options: argparse.Namespace) -> int:
    job = available_jobs()[options.job]
    job_params = inspect.signature(job).parameters
    cli_args = {"num_partitions": options.num_partitions, "through": options.through}
    job_kwargs = {name: value for name, value in cli_args.items() if value is not None}
    for name in job_kwargs.keys() - job_params.keys():
        raise argparse.ArgumentError(
            None, f"{options.job} takes no --{name.replace('_', '-')}"
        )
    if "output_dir" in job_params:
        job_kwargs["output_dir"] = options.output_dir

    spark = build_session()
    result = job(spark, options.data_dir, **job_kwargs)
    if options.output_dir:
        table = StoredTable(spark, f"{options.output_dir}/result")
        result = table.replace(result)
        print(f"The whole result is in {table.folders()[0]}")
    result.show()
    return 0


def _list_superseded(options: argparse.Namespace) -> int:
    for folder in StoredTable(build_session(), options.table).superseded_folders():
        print(folder)
    return 0


def _list_jobs(_: argparse.Namespace) -> int:
    for name, job in available_jobs().items():
        print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
    return 0
