"""The command line: list and run jobs, build the datasets from the web, and look at stored tables."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from sheetpanel import plans, streaming
from sheetpanel.plans.publishing import WorkbookBuild, get_table_name
from sheetpanel.presets import RELEASE_WEEKS, ons_layouts, ons_publishers
from sheetpanel.session import build_session
from sheetpanel.sources.fetch import WebFetcher
from sheetpanel.sources.landing import reset_downloads
from sheetpanel.sources.tables import read_table
from sheetpanel.sources.warehouse import Warehouse


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: functions in `plans` and `streaming` that take `spark` and `data_dir` first."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sheetpanel").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sheetpanel", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    run_parser = subparsers.add_parser(
        "run", help="run a job on a folder of input tables"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--warehouse", help="where the job keeps its tables, if it stores any"
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, a preview is shown",
    )
    run_parser.add_argument(
        "--set", **_key_value_option("NAME=JSON"), help="a further parameter of the job"
    )
    run_parser.set_defaults(command=_run)

    download_parser = subparsers.add_parser(
        "download", help="download the workbooks and publish the three datasets"
    )
    download_parser.add_argument(
        "--warehouse", required=True, help="where the tables are published"
    )
    download_parser.add_argument(
        "--data", help="a folder with `publishers` and `layouts`; by default, the ONS"
    )
    download_parser.add_argument(
        "--release-week",
        **_key_value_option("DATASET=WEEK"),
        help="the current year's release to use",
    )
    download_parser.add_argument(
        "--strict",
        action="store_true",
        help="publish nothing if any workbook is unusable",
    )
    download_parser.add_argument(
        "--again",
        action="store_true",
        help="also fetch the workbooks that have landed before",
    )
    download_parser.add_argument(
        "--allow-files", action="store_true", help="also follow `file:` addresses"
    )
    download_parser.set_defaults(command=_download)

    show_parser = subparsers.add_parser("show", help="preview a stored table")
    show_parser.add_argument("table")
    show_parser.add_argument("--warehouse", required=True)
    show_parser.set_defaults(command=_show)
    return parser


def _key_value_option(metavar: str) -> dict:
    """Return `add_argument` kwargs for a repeatable key-value option with JSON values."""

    def parse_key_value(text: str) -> tuple[str, object]:
        key, _, value = text.partition("=")
        return key, json.loads(value)

    return {
        "action": "append",
        "type": parse_key_value,
        "default": [],
        "metavar": metavar,
    }


def _list(_: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:26}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in discover_jobs().items()
        )
    )


def _run(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    job_kwargs = dict(options.set)
    if "warehouse_dir" in inspect.signature(job).parameters:
        job_kwargs["warehouse_dir"] = options.warehouse
    result_df = job(build_session(), options.data, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _download(options: argparse.Namespace) -> None:
    spark = build_session()
    if options.data:
        publishers_df, layouts_df = (
            read_table(spark, options.data, name) for name in ("publishers", "layouts")
        )
    else:
        publishers_df = ons_publishers(spark)
        layouts_df = ons_layouts(spark)
    warehouse = Warehouse(spark, options.warehouse)
    release_weeks = RELEASE_WEEKS | dict(options.release_week)
    if options.again:
        reset_downloads(warehouse)
    fetcher = WebFetcher(allow_files=options.allow_files)
    tables = WorkbookBuild(publishers_df, layouts_df, fetcher, warehouse).publish(
        release_weeks, options.strict
    )
    for dataset, df in tables.items():
        skipped_df = warehouse.load(f"{get_table_name(dataset)}_skipped")
        print(
            f"{get_table_name(dataset)}: {df.count()} rows, {skipped_df.count()} workbooks skipped"
        )


def _show(options: argparse.Namespace) -> None:
    Warehouse(build_session(), options.warehouse).load(options.table).show()
