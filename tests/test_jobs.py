"""End-to-end tests for job outputs, reports, failure handling and recovery."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from prepcast import cli
from prepcast.errors import InputError
from prepcast.jobs.ingest import OrderHistory, load_files
from prepcast.models.per_kitchen import KitchenModels
from prepcast.models.registry import ModelRegistry
from prepcast.plans import intake_sql
from prepcast.plans.inputs import (
    load_history_examples,
    load_landed_files,
    new_orders,
    load_raw_history,
)
from prepcast.sources.folders import Folder
from prepcast.sources.journal import JournalEntry
from tests.made_up import order
from tests.support import assert_same_rows, collect_rows, run_sql


class SimulatedCrash(Exception):
    """Raised to simulate a job crashing mid-run."""


def stop(*_, **__):
    raise SimulatedCrash


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("training")


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args):
        exit_code = cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))
        captured = capsys.readouterr()
        return captured.err if exit_code else json.loads(captured.out)

    return run_cli


def test_kitchen_models_are_saved_with_global_model(spark, odd_dir, folder):
    models = KitchenModels.fit(load_history_examples(spark, odd_dir), min_orders=20)
    orders_df = new_orders(spark, odd_dir)
    models.save(ModelRegistry(folder))
    assert_same_rows(
        KitchenModels.load(ModelRegistry(folder)).predict(orders_df),
        collect_rows(models.predict(orders_df)),
    )


def test_invalid_files_are_quarantined_or_raise_in_strict_mode(spark, odd_dir, folder):
    files_df = load_landed_files(spark, odd_dir)
    rejected = run_sql(
        odd_dir,
        f"FROM ({intake_sql.ORDER_FILE_AUDIT}) WHERE status <> 'ok' ORDER BY file_id",
    )
    with pytest.raises(InputError, match=rejected[0]["file_name"]):
        load_files(files_df, folder, strict=True)
    load_files(files_df, folder)
    assert_same_rows((folder / "rejected").read_table(), rejected)


def test_merge_resumes_after_crash_and_skips_processed_files(
    spark, odd_dir, folder, monkeypatch
):
    history = OrderHistory(folder)
    files_df = load_landed_files(spark, odd_dir)
    history.start_from(load_raw_history(spark, odd_dir))
    history.merge(files_df.filter(col("file_id") < 40))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(JournalEntry, "commit", stop)
        history.merge(files_df)
    history.start_from(load_raw_history(spark, odd_dir))
    assert len(history.merge(files_df, n_runs=2)) == 2
    assert history.merge(files_df) == []
    assert_same_rows(history.orders(), run_sql(odd_dir, intake_sql.MERGE_ORDER_FILES))
    assert_same_rows(history.files(), run_sql(odd_dir, intake_sql.ORDER_FILE_AUDIT))
    n_records = sum(run["n_inserted"] + run["n_ignored"] for run in history.runs()[1:])
    assert n_records == len(run_sql(odd_dir, intake_sql.LOAD_ORDER_FILES))


def test_cli_runs_end_to_end_from_json_to_predictions(spark, command, tmp_path):
    orders = [
        order(f"{n:02}", subtotal=n % 7, prep_time_seconds=300 + 60 * (n % 7))
        for n in range(40)
    ]
    (source := tmp_path / "orders.json").write_text(json.dumps(orders))
    models_dir = tmp_path / "models"
    predictions_dir = tmp_path / "quotes"
    ridge_args = ("--model", "ridge", "--settings", '{"alpha": 0.1}')
    train_report = command(
        "train", "--orders", source, "--output", models_dir, *ridge_args
    )
    assert train_report["version"] == 1
    assert train_report["metrics"]["test"]["mae"] < 5
    assert (
        command("versions", "--models", models_dir, "--promote", 1)["in_service"] == 1
    )
    assert (
        command(
            "predict",
            "--orders",
            source,
            "--models",
            models_dir,
            "--output",
            predictions_dir,
        )["input"]["n_orders"]
        == 40
    )
    assert spark.read.json(str(predictions_dir)).count() == 40
    assert "no complete model" in command(
        "predict", "--orders", source, "--models", tmp_path / "nowhere"
    )
    assert (
        command("ingest", "--files", source, "--history", tmp_path / "history")[0][
            "n_inserted"
        ]
        == 40
    )
    assert command("ingest", "--files", source, "--history", tmp_path / "history") == []
    assert (
        command("explore", "--orders", source, "--output", tmp_path / "findings")[
            "busiest_hour"
        ]
        == 12
    )


def test_cli_runs_named_queries(spark, command, small_dir, tmp_path):
    command(
        "query",
        "cleaning_report",
        "--tables",
        small_dir,
        "--output",
        tmp_path / "report",
    )
    assert Folder.at(spark, tmp_path / "report").read_table().count() == 6


def test_cli_resumes_streaming_job(command, small_dir, tmp_path):
    args = (
        "stream",
        "stream_kitchen_volume",
        "--tables",
        small_dir,
        "--output",
        tmp_path,
    )
    assert command(*args) == command(*args)
    assert len(list((tmp_path / "volume").iterdir())) == 1


def test_strict_ingest_reports_invalid_files_and_commits_nothing(
    spark, command, tmp_path
):
    (landing_dir := tmp_path / "new files").mkdir()
    # The truncated file is synthetic test data.
    for name, body in {
        "good.json": json.dumps(order()),
        "cut.json": '{"order_id"',
        "no bytes.json": "",
    }.items():
        (landing_dir / name).write_text(body)
    args = ("ingest", "--files", landing_dir, "--history", tmp_path / "history")
    history_dir = tmp_path / "history"
    stderr = command(*args, "--strict")
    assert "cut.json (malformed)" in stderr and "bytes.json (empty)" in stderr
    assert OrderHistory(Folder.at(spark, history_dir)).runs() == []
    assert command(*args) == [
        {"n_files": 3, "n_rejected_files": 2, "n_inserted": 1, "n_ignored": 0}
    ]
    assert command(*args) == []
