"""Command-line interface with one subcommand per job and options derived from its parameters."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coursecast.operators.dashboard import Selection
from coursecast.plans import (
    audit,
    continuous,
    dashboard,
    exploration,
    ingest,
    launch,
    modeling,
    preparation,
    refresh,
    reports,
    study,
    training,
)
from coursecast.session import build_session
from coursecast.sources.schemas import MissingColumnError, MissingTableError
from coursecast.sources.store import publish
from coursecast.streaming.batches import FILES_PER_BATCH, Inbox

QUERY_MODULES = (
    audit,
    dashboard,
    exploration,
    ingest,
    launch,
    modeling,
    preparation,
    reports,
    training,
)

OPTIONS = {
    "name": ("--name", "the query, by the name of its function in coursecast.plans"),
    "data_dir": ("--input", "folder with the input tables"),
    "output_dir": ("--output", "folder that receives the job's tables"),
    "bundle_dir": ("--bundle", "folder of the model bundle"),
    "proposals_path": (
        "--proposals",
        "Parquet proposals, if not those in the input folder",
    ),
    "workbooks_dir": ("--workbooks", "folder of workbooks, if not the input folder"),
    "batch_path": ("--batch", "Parquet transactions to merge"),
    "batch_name": ("--batch-name", "name by which a repeated delivery is recognized"),
    "inbox": ("--inbox", "folder in which new files arrive"),
    "every": (
        "--every",
        "keep running and look for files this often, such as '1 minute'",
    ),
}
OPTIONAL_PARAMS = ("proposals_path", "workbooks_dir", "every")

MAX_DISPLAY_ROWS = 50


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find the `coursecast.plans` functions that return a DataFrame and take no `output_dir`."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(function)
    }


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Run a single query and write its result to a table of the same name."""
    query = discover_queries()[name]
    kwargs = (
        {"bundle_dir": bundle_dir}
        if "bundle_dir" in _get_parameter_names(query)
        else {}
    )
    return publish(spark, output_dir, {name: query(spark, data_dir, **kwargs)})[name]


COMMANDS = {
    "ingest-workbooks": ingest.ingest_workbooks,
    "import-csv": ingest.import_csv_tables,
    "upsert-catalog": ingest.workbook_catalog_upsert,
    "refresh": refresh.refresh_from_workbooks,
    "intake": reports.audit_and_merge,
    "audit": audit.data_quality_audit,
    "report": reports.build_reporting_tables,
    "dashboard": dashboard.dashboard_refresh,
    "select": dashboard.answer_selection,
    "explore": exploration.exploration_report,
    "prepare": preparation.build_training_matrix,
    "inspect-matrix": preparation.model_matrix_report,
    "study": study.full_catalog_study,
    "train": training.train_and_save_models,
    "score": launch.score_proposals,
    "score-current": launch.score_with_current_benchmarks,
    "backtest": launch.launch_advice_backtest,
    "query": run_query,
    "merge-batch": continuous.merge_transaction_batch,
    "follow-courses": continuous.follow_course_summary,
    "follow-revenue": continuous.follow_daily_revenue,
    "follow-quality": continuous.follow_data_quality,
    "follow-proposals": continuous.follow_proposals,
    "follow-workbooks": continuous.follow_workbooks,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "coursecast", description="Course catalog analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in _get_parameter_names(job)[1:]:
            _add_option(subparser, job, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print the first rows of its result, or await a streaming query."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = COMMANDS[options.pop("command")]
    spark = build_session(options.pop("master"))
    if "inbox" in options:
        inbox_options = {
            name: options.pop(name) for name in ("files_per_batch", "text_ids")
        }
        options["inbox"] = Inbox(options["inbox"], **inbox_options)
    if "categories" in options:
        options["selection"] = Selection(*map(options.pop, Selection._fields))
    try:
        result = job(spark, **options)
    except (MissingTableError, MissingColumnError) as error:
        parser.exit(1, f"coursecast: {error}\n")
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=60)


def _add_option(parser: argparse.ArgumentParser, job: Callable, parameter: str) -> None:
    if parameter in OPTIONS:
        flag, help_text = OPTIONS[parameter]
        optional = parameter in OPTIONAL_PARAMS or (
            job is run_query and parameter == "bundle_dir"
        )
        parser.add_argument(
            flag,
            dest=parameter,
            metavar=flag.lstrip("-").upper(),
            required=not optional,
            choices=sorted(discover_queries()) if parameter == "name" else None,
            help=help_text,
        )
    if parameter in ("text_ids", "inbox"):
        parser.add_argument(
            "--text-ids", action="store_true", help="ids are codes, not numbers"
        )
    if parameter == "inbox":
        parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    if parameter == "multi_line":
        parser.add_argument(
            "--multi-line",
            nargs="*",
            choices=ingest.CSV_TABLES,
            default=ingest.CSV_TABLES,
            help="the only tables with line breaks inside fields; files of the others are split",
        )
    if parameter == "selection":
        for flag in ("--categories", "--levels", "--types"):
            parser.add_argument(
                flag, nargs="*", help="the ticked values; all if left out"
            )
        for flag in ("--price-min", "--price-max"):
            parser.add_argument(flag, type=float, help="included; open if left out")


def _is_query(function: Callable) -> bool:
    parameters = _get_parameter_names(function)
    return (
        not function.__name__.startswith("_")
        and function.__annotations__.get("return") == "DataFrame"
        and parameters[:2] == ["spark", "data_dir"]
        and "output_dir" not in parameters
    )


def _get_parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)
