"""Command-line interface with one subcommand per job. Each prints its report as JSON."""

import argparse
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from prepcast.config import N_SEARCH_TRIALS, N_FOLDS
from prepcast.errors import ModelError, PrepcastError
from prepcast.jobs.evaluate import DIMENSIONS, evaluate_model
from prepcast.jobs.explore import explore_orders
from prepcast.jobs.ingest import OrderHistory
from prepcast.jobs.prepare import prepare_data
from prepcast.jobs.retrain import retrain
from prepcast.jobs.score import score_orders
from prepcast.jobs.train import (
    train_best_of,
    train_model,
    train_with_early_stopping,
    tune_model,
)
from prepcast.models.catalog import DEFAULT_MODEL_TYPE, LEARNERS, get_learner
from prepcast.models.early_stopping import PATIENCE
from prepcast.models.registry import ModelRegistry
from prepcast.models.tuning import Search
from prepcast.operators.cleaning import clean_orders, valid_orders
from prepcast.plans.catalog import QUERIES
from prepcast.plans.streams import stream_score_orders
from prepcast.session import build_session
from prepcast.sources.folders import Folder
from prepcast.sources.order_files import read_landed_files
from prepcast.sources.orders import FORMATS, read_orders
from prepcast.sources.schemas import ORDER_FIELDS, SCORING_FIELDS
from prepcast.sources.scratch import cleanup_scratch_dir


def _load_orders(
    spark: SparkSession, options: Namespace, required: tuple[str, ...] = ORDER_FIELDS
) -> DataFrame:
    return read_orders(spark, options.orders, required, options.format)


def _prepare(spark: SparkSession, options: Namespace) -> object:
    """Clean raw orders and store the train, val and test splits."""
    return prepare_data(spark, _load_orders(spark, options), options.output).report


def _explore(spark: SparkSession, options: Namespace) -> object:
    """Report the key findings about raw orders."""
    return explore_orders(
        _load_orders(spark, options), Folder(spark, options.output)
    ).findings


def _train(spark: SparkSession, options: Namespace) -> object:
    """Train a model on raw orders and save it as a new version."""
    if options.compare and options.settings:
        raise ModelError(
            "--settings belong to one kind of model and cannot go with --compare"
        )
    learner = get_learner(options.model, **options.settings)
    kwargs = {
        "spark": spark,
        "source": _load_orders(spark, options),
        "output": options.output,
        "save": options.save,
    }
    if options.compare:
        run = train_best_of(**kwargs)
    elif options.tune:
        run = tune_model(
            **kwargs, model_type=learner, search=Search(options.folds, options.draws)
        )
    elif options.stop_early:
        run = train_with_early_stopping(
            **kwargs, learner=learner, patience=options.patience
        )
    else:
        run = train_model(**kwargs, model_type=learner)
    return {
        "model_type": run.model.model_type,
        "version": run.version and run.version.number,
        **run.reports,
    }


def _predict(spark: SparkSession, options: Namespace) -> object:
    """Quote new orders with a saved model."""
    orders = _load_orders(spark, options, SCORING_FIELDS)
    result = score_orders(
        spark, orders, options.models, options.output, options.version, options.clip
    )
    if not options.output:
        result.rows.show(truncate=False)
    return result.report


def _evaluate(spark: SparkSession, options: Namespace) -> object:
    """Measure a saved model on labelled orders, overall and by group."""
    dimensions = {column: column for column in options.by} if options.by else DIMENSIONS
    orders = (clean_orders if options.clean else valid_orders)(
        _load_orders(spark, options)
    )
    result = evaluate_model(options.models, orders, dimensions, version=options.version)
    if options.output:
        result.rows.write.parquet(options.output)
    return result.report


def _load_history(spark: SparkSession, options: Namespace) -> OrderHistory:
    history = OrderHistory(Folder(spark, options.history))
    if options.start_from and not history.runs():
        history.start_from(read_orders(spark, options.start_from))
    return history


def _ingest(spark: SparkSession, options: Namespace) -> object:
    """Merge the JSON files that have landed since the last run into the stored history."""
    return _load_history(spark, options).merge(
        read_landed_files(spark, options.files), strict=options.strict
    )


def _retrain(spark: SparkSession, options: Namespace) -> object:
    """Ingest, retrain the model in service, and promote the result if it is better."""
    registry = ModelRegistry(Folder(spark, options.models))
    return retrain(
        _load_history(spark, options), read_landed_files(spark, options.files), registry
    )


def _versions(spark: SparkSession, options: Namespace) -> object:
    """List the saved versions, or change which of them is in service."""
    registry = ModelRegistry(Folder(spark, options.models))
    if options.promote is not None:
        registry.promote(options.promote)
    if options.roll_back:
        registry.roll_back()
    return {"in_service": registry.in_service(), "versions": registry.versions()}


def _query(spark: SparkSession, options: Namespace) -> object:
    """Run a named query on a folder of tables."""
    result = QUERIES[options.name](spark, options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)
    return {"query": options.name, "columns": result.columns}


def _stream(spark: SparkSession, options: Namespace) -> object:
    """Bring a live job up to date with the files that have arrived since it last ran."""
    job = QUERIES[options.name]
    if options.models:
        if job is not stream_score_orders:
            raise ModelError(f"{options.name} takes no saved model")
        job = partial(job, models=options.models)
    return {
        "job": options.name,
        "n_rows": job(spark, options.tables, options.output).count(),
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="prepcast",
        description="Analyse kitchen orders and predict their duration.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, **path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option, help_text in path_args.items():
            subparser.add_argument(
                f"--{option}", required=True, metavar="PATH", help=help_text
            )
        if "orders" in path_args:
            subparser.add_argument(
                "--format",
                choices=FORMATS,
                help="of the orders; by default told by the suffix",
            )
        if "history" in path_args:
            subparser.add_argument(
                "--start-from",
                metavar="PATH",
                help="raw orders that a new history begins with",
            )
        return subparser

    labelled_args = {
        "orders": "raw orders with labels",
        "output": "the folder for the results",
    }
    ingest_args = {
        "files": "the folder in which JSON files land",
        "history": "the folder of the stored history",
    }
    model_args = {"models": "the output folder of a training run"}
    add_command("prepare", _prepare, **labelled_args)
    add_command("explore", _explore, **labelled_args)

    train = add_command("train", _train, **labelled_args)
    train.add_argument("--model", choices=LEARNERS, default=DEFAULT_MODEL_TYPE)
    train.add_argument(
        "--settings",
        type=json.loads,
        default={},
        help="as JSON, such as '{\"n_trees\": 100}'",
    )
    mode_group = train.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--tune", action="store_true", help="search for the best settings first"
    )
    mode_group.add_argument(
        "--compare",
        action="store_true",
        help="keep the best of ridge, forest and boosted trees",
    )
    mode_group.add_argument(
        "--stop-early",
        action="store_true",
        help="stop boosting when the val error no longer falls",
    )
    train.add_argument(
        "--folds", type=int, default=N_FOLDS, help="time-ordered folds of --tune"
    )
    train.add_argument(
        "--draws", type=int, default=N_SEARCH_TRIALS, help="settings that --tune tries"
    )
    train.add_argument(
        "--patience",
        type=int,
        default=PATIENCE,
        help="trees without gain that end --stop-early",
    )
    train.add_argument(
        "--no-save",
        dest="save",
        action="store_false",
        help="only report; save no model",
    )

    predict = add_command(
        "predict", _predict, orders="raw orders to predict", **model_args
    )
    predict.add_argument(
        "--version", type=int, help="by default that in service, or else the latest"
    )
    predict.add_argument(
        "--output",
        metavar="PATH",
        help="a new folder for JSON lines; by default a few are shown",
    )
    predict.add_argument(
        "--no-clip",
        dest="clip",
        action="store_false",
        help="keep unbelievable predictions",
    )

    evaluate = add_command(
        "evaluate", _evaluate, orders=labelled_args["orders"], **model_args
    )
    evaluate.add_argument(
        "--version", type=int, help="by default that in service, or else the latest"
    )
    evaluate.add_argument(
        "--by",
        nargs="+",
        metavar="COLUMN",
        help="by default kitchen_id, hour and num_items",
    )
    evaluate.add_argument(
        "--any-label",
        dest="clean",
        action="store_false",
        help="keep unbelievable labels too",
    )
    evaluate.add_argument(
        "--output", metavar="PATH", help="a new folder for the metrics of every group"
    )

    add_command("ingest", _ingest, **ingest_args).add_argument(
        "--strict", action="store_true", help="fail on an unusable file"
    )
    add_command("retrain", _retrain, **ingest_args, **model_args)

    version_group = add_command(
        "versions", _versions, **model_args
    ).add_mutually_exclusive_group()
    version_group.add_argument(
        "--promote", type=int, metavar="VERSION", help="put this version in service"
    )
    version_group.add_argument(
        "--roll-back",
        action="store_true",
        help="return to the version that served before",
    )

    table_args = {"tables": "the folder of the input tables"}
    stream = add_command(
        "stream",
        _stream,
        **table_args,
        output="the job's own folder, for its results and its progress",
    )
    stream.add_argument(
        "name", choices=[name for name in QUERIES if name.startswith("stream_")]
    )
    stream.add_argument(
        "--models",
        metavar="PATH",
        help="the saved model that stream_score_orders quotes with",
    )

    query = add_command("query", _query, **table_args)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument(
        "--output",
        metavar="PATH",
        help="a new folder for Parquet; by default a few rows are shown",
    )
    return parser


def run(spark: SparkSession, options: Namespace) -> int:
    """Run the selected job and return the exit code."""
    try:
        print(json.dumps(options.job(spark, options), indent=1, default=str))
    except PrepcastError as error:
        print(f"prepcast: {error}", file=sys.stderr)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("prepcast").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            return run(spark, options)
        finally:
            cleanup_scratch_dir(spark)
