"""Command-line interface: `python -m orderloom <plan> --data <folder> [options]`.

A plan's keyword-only parameters become its options, with dataclasses expanded to one option per
field. Two additional commands inspect a job's output: `view` and `unused_folders`.
"""

import dataclasses
import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs.views import VIEWS, read_view
from orderloom.operators.loadtests import every_run_passed
from orderloom.plans import PRESENT, StreamTime
from orderloom.plans.loadtests import load_test_report
from orderloom.plans.registry import PLANS, Plan
from orderloom.session import build_session
from orderloom.sources.store import Store

# Plans with a pass/fail check on their result, which determines the exit status.
RESULT_CHECKS = {load_test_report: every_run_passed}

_OPTION_HELP = {
    "output": "where the job keeps its tables; given the same folder again, it carries on",
    "now": "the moment against which ages and deadlines are judged",
    "retention_hours": "how long outbox rows are kept",
    "progress": "the stream's checkpoint folder, if it is not to lie inside the output",
    "batch_size": "the most files, or Kafka records, in one micro-batch",
    "poll_seconds": "keep running and look for new input this often",
    "kafka_servers": "brokers to use for the topics instead of files",
    "kafka_start": "where a new job begins in the topics: earliest, latest or offsets as JSON",
    "also_follow": "the output folders of further jobs whose outboxes are to be relayed",
    "letters_of": "the output folders of jobs whose dead letters are to be included",
    "max_lateness_days": "how long deliveries are remembered, so that late ones can correct them",
    "order_ids": "only these orders",
    "orders_url": "the JDBC address of the order service's database, instead of files",
    "payments_url": "the JDBC address of the payment service's database, instead of files",
    "connections": "how many connections read a database table side by side",
    "partitions": "the new number of partitions of every topic",
    "failure_rate": "a payment attempt succeeds if its draw is above this",
    "max_attempts": "how often a payment is attempted before its order fails",
    "delay_ms": "the wait between two attempts",
    "max_p95_ms": "the 95th percentile of the durations must stay below this",
    "max_failure_rate": "the share of failed requests must stay below this",
    "from_version": "the envelope version to migrate from",
    "removed_fields": "payload fields that the next version lacks",
    "text_fields": "payload fields that are strings in the next version",
    "split": "only orders before this moment are learnt from",
    "train": "train a new model instead of using the stored one",
}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == PRESENT else datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_stream_time(text: str) -> StreamTime:
    """Parse a timestamp, leaving `PRESENT` unresolved so each micro-batch uses the current time."""
    return text if text == PRESENT else _parse_timestamp(text)


def _add_option(
    parser: ArgumentParser, name: str, annotation: type, default: object
) -> None:
    base_type = (
        annotation
        if get_origin(annotation) in (None, tuple)
        else get_args(annotation)[0]
    )
    if get_origin(base_type) is tuple:
        kwargs = {"type": get_args(base_type)[0], "nargs": "*"}
    elif base_type is bool:
        kwargs = {"action": BooleanOptionalAction}
    elif base_type is datetime:
        parse_time = _parse_timestamp if annotation is datetime else _parse_stream_time
        kwargs = {"type": parse_time, "metavar": f"ISO_TIME|{PRESENT}"}
    else:
        kwargs = {"type": base_type}
    help_text = _OPTION_HELP[name] + (
        "" if default is None else " (default: %(default)s)"
    )
    parser.add_argument(
        "--" + name.replace("_", "-"), default=default, help=help_text, **kwargs
    )


def _get_plan_options(plan: Plan) -> list[inspect.Parameter]:
    parameters = inspect.signature(plan).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _get_option_value(arguments: Namespace, name: str, annotation: type) -> object:
    if dataclasses.is_dataclass(annotation):
        return annotation(
            *(
                _get_option_value(arguments, f.name, f.type)
                for f in dataclasses.fields(annotation)
            )
        )
    value = getattr(arguments, name)
    return tuple(value) if isinstance(value, list) else value


def _output_result(result: DataFrame, arguments: Namespace) -> None:
    if arguments.result:
        result.write.parquet(arguments.result)
    else:
        result.show(truncate=60)


def _run_plan(spark: SparkSession, arguments: Namespace) -> int:
    plan = PLANS[arguments.command]
    options = {
        o.name: _get_option_value(arguments, o.name, o.annotation)
        for o in _get_plan_options(plan)
    }
    result = plan(spark, arguments.data, **options)
    _output_result(result, arguments)
    if plan not in RESULT_CHECKS:
        return 0
    passed = RESULT_CHECKS[plan](result)
    print("passed" if passed else "failed")
    return 0 if passed else 1


def _show_view(spark: SparkSession, arguments: Namespace) -> int:
    """Read one of the four live views, even while the job that maintains them is running."""
    _output_result(
        read_view(Store(spark, arguments.store), arguments.name, arguments.now),
        arguments,
    )
    return 0


def _list_unused_folders(spark: SparkSession, arguments: Namespace) -> int:
    """List the folders in a job's output that are no longer referenced by any table."""
    for folder in Store(spark, arguments.store).unused_folders():
        print(folder)
    return 0


def build_parser() -> ArgumentParser:
    result_parser = ArgumentParser(add_help=False)
    store_parser = ArgumentParser(add_help=False)
    result_parser.add_argument(
        "--result", help="a new folder for all rows; otherwise a few are shown"
    )
    store_parser.add_argument(
        "--store", required=True, help="the output folder of the job"
    )

    parser = ArgumentParser(prog="orderloom", description="Run a query or a job.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, plan in PLANS.items():
        summary = plan.__doc__.splitlines()[0]
        description = plan.__doc__
        plan_parser = subparsers.add_parser(
            name, help=summary, description=description, parents=[result_parser]
        )
        plan_parser.add_argument(
            "--data", required=True, help="the folder with the input tables"
        )
        plan_parser.set_defaults(run=_run_plan)
        for option in _get_plan_options(plan):
            if dataclasses.is_dataclass(option.annotation):
                for field in dataclasses.fields(option.annotation):
                    _add_option(plan_parser, field.name, field.type, field.default)
            else:
                _add_option(plan_parser, option.name, option.annotation, option.default)

    view_parser = subparsers.add_parser(
        "view", help=_show_view.__doc__, parents=[store_parser, result_parser]
    )
    view_parser.add_argument("name", choices=list(VIEWS))
    _add_option(view_parser, "now", datetime, PRESENT)
    view_parser.set_defaults(run=_show_view)
    unused_folders_parser = subparsers.add_parser(
        "unused_folders", help=_list_unused_folders.__doc__, parents=[store_parser]
    )
    unused_folders_parser.set_defaults(run=_list_unused_folders)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"orderloom {arguments.command}"
    )
    return arguments.run(spark, arguments)
