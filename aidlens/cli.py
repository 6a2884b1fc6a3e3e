"""Command-line interface: one subcommand per job, plus ``query`` for the predefined analyses."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aidlens.ml.classifier import Learner
from aidlens.plans.case_feed import ingest_case_feed, merge_delivery
from aidlens.plans.export import describe_csv, export_table, list_unused, preview_table
from aidlens.plans.hashing import run_feature_hashing
from aidlens.plans.message_etl import run_message_etl
from aidlens.plans.publishing import publish_tables
from aidlens.plans.regional_etl import run_regional_etl
from aidlens.plans.routing import run_routing
from aidlens.plans.scoring import LAYOUTS, classify_text, run_scoring
from aidlens.plans.study import run_outcome_study
from aidlens.plans.training import run_model_selection, run_recall_tuning, run_training
from aidlens.queries import (
    evaluation,
    measures,
    messages,
    models,
    outcomes,
    regression,
    series,
    text,
)
from aidlens.session import build_session
from aidlens.sources.store import StoredFolder, StoredTable
from aidlens.streaming.counties import start_county_outcomes
from aidlens.streaming.messages import start_corpus_overview, start_message_etl
from aidlens.streaming.requests import start_classifying, start_topic_volume
from aidlens.streaming.runner import Arrivals

JOBS = {
    "clean-messages": run_message_etl,
    "train": run_training,
    "select-model": run_model_selection,
    "tune-recall": run_recall_tuning,
    "score": run_scoring,
    "classify": classify_text,
    "route": run_routing,
    "hash-features": run_feature_hashing,
    "ingest-cases": ingest_case_feed,
    "merge-cases": merge_delivery,
    "build-outcomes": run_regional_etl,
    "study": run_outcome_study,
    "publish": publish_tables,
    "stream-messages": start_message_etl,
    "stream-overview": start_corpus_overview,
    "stream-classify": start_classifying,
    "stream-volume": start_topic_volume,
    "stream-outcomes": start_county_outcomes,
    "show": preview_table,
    "export": export_table,
    "describe-csv": describe_csv,
    "list-unused": list_unused,
}

QUERIES = {
    query.__name__: query
    for module in (
        messages,
        text,
        evaluation,
        models,
        measures,
        series,
        outcomes,
        regression,
    )
    for query in module.QUERIES
}

# argparse settings for optional job parameters. An omitted option falls back to the job's own default.
_OPTIONS = {
    "labels": {
        "nargs": "*",
        "help": "the packed labels in order; in batch jobs, give none to discover them",
    },
    "measures": {
        "nargs": "*",
        "help": "the measures that get a column; give none to take all",
    },
    "stray_quotes": {
        "action": "store_true",
        "help": "allow quotes in unquoted CSV values; one task reads each file",
    },
    "learners": {"nargs": "+", "choices": [*map(str, Learner)]},
    "layout": {"choices": [*LAYOUTS]},
    "folder": {"help": "where the tables' files go, instead of the warehouse"},
    "keep": {"type": int, "help": "how many of the last versions must stay readable"},
    "buckets": {
        "type": int,
        "help": "the slices that stored rows are kept in; a batch opens only its own",
    },
    "part": {"help": "such as coefficients in a study, or reports/averages in a model"},
    "kind": {"choices": ["parquet", "csv", "catalog"]},
    "target_recall": {"type": float},
    "max_delay": {"help": 'forget request ids after this long, as in "7 days"'},
    "params": {
        "type": json.loads,
        "help": 'classifier parameters, as in {"numTrees": 50}',
    },
    "files_per_batch": {"type": int},
    "interval": {"help": 'keep looking for new files this often, as in "1 minute"'},
    "state_partitions": {"type": int},
}
_STREAMING_OPTIONS = ("files_per_batch", "interval", "state_partitions")

_MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    spark = build_session(f"aidlens {command}")
    result = (
        _run_query(spark, **options)
        if command == "query"
        else _run_job(spark, JOBS[command], options)
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif isinstance(result, StoredFolder):
        print(
            "Stored at",
            result.path if isinstance(result, StoredTable) else result.location(),
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aidlens")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        _add_job_arguments(job_parser, job)
    query = subparsers.add_parser(
        "query",
        help="Run a ready-made analysis on a folder of the input tables in Parquet.",
    )
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output",
        help="a new folder for the whole result in Parquet; without it, a preview is shown",
    )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add an argument or option for each job parameter after the Spark session."""
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        for name in [
            parameter.name,
            *(_STREAMING_OPTIONS if parameter.annotation is Arrivals else ()),
        ]:
            if name in _OPTIONS:
                parser.add_argument(f"--{name.replace('_', '-')}", **_OPTIONS[name])
            else:
                parser.add_argument(name)


def _run_job(spark: SparkSession, job: Callable, options: dict) -> object:
    streaming_options = {
        name: options.pop(name) for name in _STREAMING_OPTIONS if name in options
    }
    classifier_params = options.pop("params", {})
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is Arrivals:
            options[name] = Arrivals(options[name], **streaming_options)
    return job(spark, **options, **classifier_params)


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> DataFrame | None:
    result = QUERIES[name](spark, data_dir)
    return result.write.parquet(output) if output else result
