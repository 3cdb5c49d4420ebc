"""Command-line interface: one subcommand per job, with the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any
from urllib.parse import urlsplit

from cartpulse.registry import Job, get_all_jobs
from cartpulse.session import build_session
from cartpulse.sources.database import Database
from cartpulse.sources.topics import FolderTopic, KafkaTopic, Topic
from cartpulse.streaming.runs import StreamSource

PASSWORD_VARIABLE = "CARTPULSE_DATABASE_PASSWORD"


def _get_optional_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters after ``spark`` and ``data_dir``."""
    return list(inspect.signature(job).parameters.values())[2:]


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    kwargs = {
        "type": _parse_setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    if parameter.name == "source":
        parser.add_argument(
            "--topic",
            help="kafka://SERVERS/NAME or a folder (default: replay the message archive)",
        )
        parser.add_argument(
            "--kafka-option", help="an option of the Kafka connector", **kwargs
        )
        parser.add_argument(
            "--interval",
            help="run until stopped, with a batch every so often, e.g. '10 seconds'",
        )
    elif parameter.name == "topic":
        parser.add_argument(flag, help="kafka://SERVERS/NAME or a folder to publish to")
        parser.add_argument(
            "--kafka-option", help="an option of the Kafka connector", **kwargs
        )
    elif parameter.name == "database":
        parser.add_argument(
            flag, help=f"a JDBC address; the password is ${PASSWORD_VARIABLE}"
        )
        parser.add_argument(
            "--database-option", help="a JDBC option, e.g. user=shop", **kwargs
        )
    elif parameter.name == "output_dir":
        parser.add_argument(
            flag, help="where to write (default: inside spark.checkpoint.dir)"
        )
    elif default is None:
        parser.add_argument(flag)
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="+", default=default, help=f"default: {' '.join(default)}"
        )
    else:
        parse = date.fromisoformat if isinstance(default, date) else type(default)
        parser.add_argument(
            flag, type=parse, default=default, help="default: %(default)s"
        )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for ``jobs``, defaulting to all registered jobs."""
    parser = argparse.ArgumentParser(
        prog="cartpulse", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or get_all_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.split("\n")[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        for parameter in _get_optional_parameters(job):
            _add_option(subparser, parameter)
    return parser


def _build_topic(args: argparse.Namespace) -> Topic | None:
    if args.topic is None:
        return None
    url = urlsplit(args.topic)
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.lstrip("/"), dict(args.kafka_option))
    return FolderTopic(args.topic)


def _build_database(args: argparse.Namespace) -> Database | None:
    if args.database is None:
        return None
    jdbc_options = dict(args.database_option)
    if PASSWORD_VARIABLE in os.environ:
        jdbc_options["password"] = os.environ[PASSWORD_VARIABLE]
    return Database(args.database, jdbc_options)


def build_job_arguments(args: argparse.Namespace) -> dict[str, Any]:
    """Convert parsed command-line arguments into keyword arguments for the job."""

    def resolve_argument(name: str) -> Any:
        if name == "source":
            return StreamSource(_build_topic(args), args.interval)
        if name == "topic":
            return _build_topic(args)
        return _build_database(args) if name == "database" else getattr(args, name)

    return {
        p.name: resolve_argument(p.name) for p in _get_optional_parameters(args.job)
    }


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job named on the command line."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cartpulse").setLevel(logging.INFO)
    result_df = args.job(build_session(), args.data_dir, **build_job_arguments(args))
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)
