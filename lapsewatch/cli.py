"""Command-line interface: ``python -m lapsewatch COMMAND``. Exits with 1 on an unknown version or invalid input."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.feature_sets import DEFAULT_VERSION
from lapsewatch.plans import (
    audits,
    churn,
    comparison,
    evaluation,
    features,
    ingestion,
    profiling,
    ranking,
    sampling,
    signals,
    training,
)
from lapsewatch.schema import CUTOFF, InputError
from lapsewatch.session import build_session
from lapsewatch.sources.csv_tables import write_csv
from lapsewatch.sources.tables import DataFolder, load_table
from lapsewatch.streaming.activity import track_daily_activity, track_listeners
from lapsewatch.streaming.inbox import Inbox
from lapsewatch.streaming.payments import load_exports, track_payment_history

_JOB_MODULES = (
    ingestion,
    profiling,
    audits,
    features,
    signals,
    sampling,
    training,
    comparison,
    churn,
    evaluation,
    ranking,
)
_STREAMING_JOBS = {
    "listeners": track_listeners,
    "daily-activity": track_daily_activity,
    "payment-history": track_payment_history,
    "payment-exports": load_exports,
}
_DATA_FOLDER_HELP = "folder with <table>.csv or <table>.parquet"
_PREVIEW_ROWS = 50


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that require only a Spark session and a data folder, keyed by name."""
    return {
        name: func
        for module in _JOB_MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and _is_job(func)
    }


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    is_public = not func.__name__.startswith("_")
    return (
        is_public
        and required == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _table_path(option: str) -> tuple[str, str]:
    table, _, path = option.partition("=")
    if not path:
        raise argparse.ArgumentTypeError(f"expected TABLE=PATH, not {option}")
    return table, path


def _get_data_folder(args: argparse.Namespace) -> DataFolder:
    return DataFolder(args.input, dict(args.table), args.multi_line)


def _build_features(spark: SparkSession, args: argparse.Namespace) -> None:
    features.build_features(
        spark,
        _get_data_folder(args),
        args.output,
        version=args.version,
        cutoff=args.cutoff,
    )


def _rank(spark: SparkSession, args: argparse.Namespace) -> None:
    churn.churn_ranking(
        spark,
        _get_data_folder(args),
        args.output,
        cutoff=args.cutoff,
        resume=args.resume,
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    write_csv(
        churn.score_with_saved_model(spark, _get_data_folder(args), args.model),
        f"{args.output}/member_scores",
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    start_query = _STREAMING_JOBS[args.stream]
    needs_labels = "labels" in inspect.signature(start_query).parameters
    if needs_labels and not args.labels:
        raise InputError(f"the stream {args.stream} needs --labels")
    label_kwargs = (
        {"labels": load_table(spark, args.labels, "churn_labels")}
        if needs_labels
        else {}
    )
    source = Inbox(
        args.input, args.format, interval=args.interval, multi_line=args.multi_line
    )
    start_query(spark, source, out_dir=args.output, **label_kwargs).awaitTermination()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = jobs()[args.job]
    writes_tables = "out_dir" in inspect.signature(job).parameters
    result = (
        job(spark, _get_data_folder(args), args.output)
        if writes_tables
        else job(spark, _get_data_folder(args))
    )
    if args.output:
        write_csv(result, f"{args.output}/{args.job}")
    else:
        result.show(_PREVIEW_ROWS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lapsewatch", description="Subscription churn analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        action: Callable,
        summary: str,
        input_help: str = _DATA_FOLDER_HELP,
        output_required: bool = True,
        **kwargs,
    ):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, **kwargs
        )
        subparser.add_argument("--input", required=True, help=input_help)
        subparser.add_argument(
            "--output",
            required=output_required,
            help="folder to write into; it is created if need be",
        )
        subparser.set_defaults(action=action)
        return subparser

    build = add_command(
        "build-features",
        _build_features,
        "write a feature table for the labelled users",
    )
    build.add_argument(
        "--version",
        type=int,
        default=DEFAULT_VERSION,
        help="1 for 26 features (default), 2 for 44",
    )

    rank = add_command(
        "rank", _rank, "train the final model and export the contact ranking"
    )
    rank.add_argument(
        "--resume",
        action="store_true",
        help="start from the feature table staged by an earlier run",
    )

    for command_parser in (build, rank):
        command_parser.add_argument(
            "--cutoff",
            type=date.fromisoformat,
            default=CUTOFF,
            help="last day whose payments count",
        )

    score = add_command("score", _score, "score the members without a label")
    score.add_argument(
        "--model", required=True, help="the model folder that 'rank' saved"
    )

    stream = add_command(
        "stream",
        _stream,
        "keep a table current as files arrive",
        input_help="folder in which files arrive",
    )
    stream.add_argument("stream", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="of the arriving files",
    )
    stream.add_argument(
        "--labels",
        help="folder with the table churn_labels, for the streams that use it",
    )
    stream.add_argument(
        "--interval",
        help="such as '5 minutes', to keep running instead of ending once caught up",
    )
    stream.add_argument(
        "--multi-line", action="store_true", help="quoted CSV values may span lines"
    )

    jobs_help = "\n".join(
        f"  {name:30} {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs().items()
    )
    run = add_command(
        "run",
        _run,
        "run one job; write its result as CSV, or show it if there is no --output",
        output_required=False,
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run.add_argument("job", choices=jobs(), metavar="JOB")

    for batch_parser in (build, rank, score, run):
        add_repeatable = partial(batch_parser.add_argument, action="append", default=[])
        add_repeatable(
            "--table",
            type=_table_path,
            metavar="TABLE=PATH",
            help="a table under another name or elsewhere",
        )
        add_repeatable(
            "--multi-line",
            metavar="TABLE",
            help="a CSV table in which quoted values may span lines",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status, reusing the ``spark`` session if one is given."""
    args = _build_parser().parse_args(argv)
    try:
        args.action(spark or build_session(), args)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def console() -> None:
    """Run the CLI with INFO logging enabled, so that writes are logged, and exit with its status."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lapsewatch").setLevel(logging.INFO)
    sys.exit(main())
