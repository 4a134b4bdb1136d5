"""Command-line interface, generated from the function signatures in ``millrace.commands``."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.commands import COMMANDS, Command, get_configured_broker
from millrace.session import build_session
from millrace.sources.kafka import Broker, drop_replays
from millrace.sources.topics import Declaration
from millrace.streaming.job import Job


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


def declaration(text: str) -> tuple[str, Declaration]:
    """Parse a TOPIC=NAME:PARTITIONS override into the default topic name and its new spec."""
    default_name, spec = text.split("=")
    name, partitions = spec.split(":")
    return default_name, Declaration(name, int(partitions))


PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: seconds,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if none is provided."""
    logging.basicConfig(level=logging.WARNING)
    args = build_parser().parse_args(argv)
    command = COMMANDS[args.command]
    if spark is None:
        settings = dict(setting.split("=", 1) for setting in args.conf)
        spark = build_session(f"millrace {args.command}", settings=settings)
    parameters = inspect.signature(command.run).parameters
    arg_values = {**vars(args), "spark": spark}
    if "job" in parameters:
        arg_values["job"] = _job(spark, args)
    if command.source is not None:
        arg_values["source"] = _read_source(
            spark, command, args, is_stream="job" in parameters
        )
    result_df = command.run(**{name: arg_values[name] for name in parameters})
    if arg_values.get("export"):
        result_df.write.parquet(args.export)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="millrace", description="Event-stream jobs on Spark."
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        doc = inspect.getdoc(command.run)
        _add_command_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc),
            command,
        )
    return parser


def _add_command_options(parser: argparse.ArgumentParser, command: Command) -> None:
    signature = inspect.signature(command.run, eval_str=True)
    parameters = signature.parameters
    if command.source is not None:
        source_help = f"a Parquet file or folder of {command.source.name}"
        parser.add_argument(
            "--source", required="job" not in parameters, help=source_help
        )
    if command.source is not None and "job" in parameters:
        parser.add_argument(
            "--topic", nargs="+", help="topics of the source or the broker"
        )
        parser.add_argument(
            "--max-files", type=int, help="the most source files in one batch"
        )
        parser.add_argument(
            "--drop-replays",
            action="store_true",
            help="read a broker's resent messages only once",
        )
    if "job" in parameters:
        parser.add_argument("--target", required=True, help="the folder for results")
        parser.add_argument(
            "--state", required=True, help="the folder for progress and state"
        )
        parser.add_argument(
            "--follow", action="store_true", help="keep waiting for input"
        )
        parser.add_argument(
            "--every", type=seconds, default=Job.every, help="seconds per batch"
        )
        parser.add_argument(
            "--declare",
            type=declaration,
            nargs="+",
            default=[],
            metavar="TOPIC=NAME:PARTITIONS",
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--export", help="a new folder for the resulting rows as plain Parquet"
        )
    for name, parameter in parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(
                f"--{name.replace('_', '-')}", **_get_argument_kwargs(parameter)
            )


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict:
    arg_type = parameter.annotation
    if arg_type is bool:
        return {"action": "store_true"}
    kwargs = {"required": True}
    if parameter.default is not parameter.empty:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if get_origin(arg_type) is Sequence:
        kwargs["nargs"], [arg_type] = "+", get_args(arg_type)
    return {**kwargs, "type": PARSERS.get(arg_type, arg_type)}


def _job(spark: SparkSession, args: argparse.Namespace) -> Job:
    paths = (args.target, args.state)
    broker = get_configured_broker(spark)
    job = Job(spark, *paths, args.follow, broker, args.every, topics=dict(args.declare))
    if job.follow:
        signal.signal(signal.SIGTERM, lambda *_: job.stop.set())
    return job


def _read_source(
    spark: SparkSession, command: Command, args: argparse.Namespace, is_stream: bool
) -> DataFrame:
    table = command.source
    if not is_stream:
        return table.read(spark, args.source)
    if args.source is not None:
        stream_df = table.stream(spark, args.source, args.max_files, command.in_order)
        filter_by_topic = args.topic and "topic" in table.columns
        return (
            stream_df.filter(col("topic").isin(args.topic))
            if filter_by_topic
            else stream_df
        )
    broker = Broker.configured(spark)
    if broker is None or not args.topic or "msg_value" not in table.columns:
        raise SystemExit(
            "give --source, or for messages --topic and spark.millrace.broker.servers"
        )
    messages_df = broker.stream(spark, args.topic, since=getattr(args, "since", None))
    return (drop_replays(messages_df) if args.drop_replays else messages_df).select(
        *table.columns
    )
