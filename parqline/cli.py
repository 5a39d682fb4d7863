"""Command-line interface: `python -m parqline COMMAND ...`."""

import argparse
import inspect
import pkgutil
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

import parqline.queries
from parqline.functions.sql import text
from parqline.operators.job_views import find_jobs, list_jobs, create_job_ids_df
from parqline.plans import conversion, delivery, intake, maintenance
from parqline.session import build_session
from parqline.sources.folders import qualify_path
from parqline.sources.job_log import JobLog
from parqline.sources.parquet import scan_parquet
from parqline.sources.tables import SCHEMAS
from parqline.streaming.alerts import Notifications, TimeoutAlerts
from parqline.streaming.base import (
    FIVE_SECOND_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    read_parquet_stream,
)
from parqline.streaming.dashboard import HourlyActivity, LiveJobs, StatusTotals

LOG_CONSUMERS = {
    "jobs": LiveJobs,
    "totals": StatusTotals,
    "activity": HourlyActivity,
    "notifications": Notifications,
    "timeouts": TimeoutAlerts,
}

_ARGUMENTS = {
    "job_id": {},
    "job_ids": {"nargs": "+", "metavar": "job_id"},
    "input_path": {"help": "a Parquet file, or a folder of them"},
    "file_name": {"help": "the name of the file that will be uploaded"},
    "file_size": {"type": int, "help": "its size in bytes"},
    "file": {"help": "the Parquet file"},
    "landing": {"help": "the folder in which files arrive"},
    "work_root": {"help": "the folder for the job log, the outputs and the downloads"},
    "destination": {"help": "the folder to write to"},
    "view": {"choices": LOG_CONSUMERS},
    "name": {"help": "one of the names that `queries` prints"},
    "data_dir": {"help": "the folder with the service's tables"},
    "--log": {"required": True, "help": "the folder of the job log"},
    "--input-root": {
        "required": True,
        "help": "the folder that input keys are relative to",
    },
    "--output-root": {
        "required": True,
        "help": "the folder that output keys are relative to",
    },
    "--job": {
        "action": "append",
        "metavar": "JOB_ID",
        "help": "only this job; can be repeated",
    },
    "--to": {
        "metavar": "FOLDER",
        "help": "where a query that writes files is to keep them",
    },
    "--first-part-only": {
        "action": "store_true",
        "help": "leave out all parts but the first",
    },
    "--drain": {"action": "store_true", "help": "stop once the log has been consumed"},
}


def convert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert one Parquet dataset to JSON Lines."""
    return conversion.convert_dataset(
        args.job_id, args.input_path, args.output_root, JobLog(spark, args.log)
    )


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Register, convert and export every file in a landing folder."""
    return intake.process_landing(spark, args.landing, args.work_root)


def register(spark: SparkSession, args: Namespace) -> None:
    """Create a PENDING job for an upcoming upload and print its ID."""
    request_sql = f"SELECT 1L, now(), {text(args.file_name)}, {args.file_size}L"
    requests_df = spark.sql(request_sql).toDF(
        "request_id", "requested_at", "file_name", "file_size"
    )
    registration = intake.register_uploads(requests_df, JobLog(spark, args.log)).first()
    if registration.rejection:
        raise conversion.ConversionError(
            f"{args.file_name} is refused: {registration.rejection}"
        )
    print(registration.job_id)


def upload(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store a registered job's file under its input key."""
    upload_df = create_job_ids_df(spark, args.job_id).selectExpr(
        "*", f"{text(qualify_path(spark, args.file))} AS source"
    )
    return _raise_on_error(
        intake.store_uploads(upload_df, args.input_root, JobLog(spark, args.log))
    )


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run registered conversion jobs. With a single job ID, the command fails if that job fails."""
    log = JobLog(spark, args.log)
    if len(args.job_ids) == 1:
        return conversion.convert_job(
            args.job_ids[0], args.input_root, args.output_root, log
        )
    return conversion.convert_jobs(
        create_job_ids_df(spark, *args.job_ids), args.input_root, args.output_root, log
    )


def resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run conversion jobs that are PENDING or were left RUNNING."""
    return conversion.convert_unfinished(
        args.input_root, args.output_root, JobLog(spark, args.log)
    )


def jobs(spark: SparkSession, args: Namespace) -> DataFrame:
    """List jobs."""
    return list_jobs(_select_jobs(spark, args))


def preview(spark: SparkSession, args: Namespace) -> None:
    """Print the first lines of a job's output."""
    job_ids_df = create_job_ids_df(spark, args.job_id)
    job_df = find_jobs(JobLog(spark, args.log).jobs(), args.job_id)
    result = delivery.preview_outputs(
        job_ids_df, job_df, delivery.list_outputs(job_df, args.output_root)
    ).first()
    if result.error:
        raise FileNotFoundError(result.error)
    print(result.content)


def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write each completed job's output as a single file."""
    jobs_df = _select_jobs(spark, args)
    pieces_df = delivery.files_as_pieces(
        delivery.list_outputs(jobs_df, args.output_root)
    )
    return delivery.export_outputs(
        jobs_df, pieces_df, args.destination, args.first_part_only
    )


def download(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a job's full output to a file named after its input."""
    job_df = find_jobs(JobLog(spark, args.log).jobs(), args.job_id)
    job_ids_df = create_job_ids_df(spark, args.job_id)
    return _raise_on_error(
        delivery.download_outputs(
            job_ids_df, job_df, args.output_root, args.destination
        )
    )


def sweep(spark: SparkSession, args: Namespace) -> DataFrame:
    """Mark timed-out runs as FAILED."""
    return maintenance.sweep_timeouts(JobLog(spark, args.log))


def repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Restore terminal statuses overwritten by a late RUNNING event."""
    return maintenance.repair_statuses(JobLog(spark, args.log))


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a compacted copy of the job log without superseded events."""
    return maintenance.write_compacted_log(
        JobLog(spark, args.log).events(), args.destination
    ).events()


def follow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain a streaming view of the job log, resuming from the last checkpoint."""
    consumer = LOG_CONSUMERS[args.view](spark, args.destination)
    events_df = read_parquet_stream(spark, args.log, SCHEMAS["job_events"])
    consumer.start(
        events_df, trigger=AVAILABLE_NOW_TRIGGER if args.drain else FIVE_SECOND_TRIGGER
    ).awaitTermination()
    return consumer.read()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over the service's tables."""
    return discover_queries()[args.name](
        spark, args.data_dir, **({"destination": args.to} if args.to else {})
    )


COMMANDS = {
    convert: ("job_id", "input_path", "--output-root", "--log"),
    ingest: ("landing", "work_root"),
    register: ("file_name", "file_size", "--log"),
    upload: ("job_id", "file", "--input-root", "--log"),
    run: ("job_ids", "--input-root", "--output-root", "--log"),
    resume: ("--input-root", "--output-root", "--log"),
    jobs: ("--log", "--job"),
    preview: ("job_id", "--output-root", "--log"),
    export: ("destination", "--output-root", "--log", "--job", "--first-part-only"),
    download: ("job_id", "destination", "--output-root", "--log"),
    sweep: ("--log",),
    repair: ("--log",),
    compact: ("destination", "--log"),
    follow: ("view", "destination", "--log", "--drain"),
    query: ("name", "data_dir", "--to"),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the `parqline.queries` modules, keyed by name."""
    modules = (
        import_module(f"parqline.queries.{info.name}")
        for info in pkgutil.iter_modules(parqline.queries.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command is None:
        for name, function in sorted(discover_queries().items()):
            print(f"{name:28}{function.__doc__}")
        return 0
    if args.command is query and args.name not in discover_queries():
        parser.error(f"there is no query called {args.name}")
    if args.command is query and args.to:
        if (
            "destination"
            not in inspect.signature(discover_queries()[args.name]).parameters
        ):
            parser.error(f"{args.name} has no files to keep; --save stores its result")

    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        result_df = args.command(spark, args)
    except (conversion.ConversionError, OSError) as error:
        print(f"parqline: {error}", file=sys.stderr)
        return 1
    if result_df is not None:
        _output_result(result_df, args)
    return 0


def _output_result(result_df: DataFrame, args: Namespace) -> None:
    if args.save:
        result_df.write.parquet(args.save)
        result_df = scan_parquet(result_df.sparkSession, args.save)
    result_df.show(args.rows, truncate=80)


def _raise_on_error(result_df: DataFrame) -> DataFrame:
    if error := result_df.first().error:
        raise OSError(error)
    return result_df.drop("error")


def _select_jobs(spark: SparkSession, args: Namespace) -> DataFrame:
    jobs_df = JobLog(spark, args.log).jobs()
    return find_jobs(jobs_df, *args.job) if args.job else jobs_df


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="parqline", description=parqline.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
        subparser.add_argument(
            "--master", help="a Spark master URL, if spark-submit gives none"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="store the whole result as Parquet in this new folder",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows of the result to print"
        )
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser
