"""Tests that final streaming results are unaffected by batching, input order, duplicates and restarts."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from prepcast.models.model import PrepTimeModel
from prepcast.models.registry import ModelRegistry
from prepcast.models.trees import Boosted
from prepcast.plans import streams_sql
from prepcast.plans.inputs import load_clean_history, load_history_examples, new_orders
from prepcast.sources.folders import Folder
from prepcast.sources.journal import JournalEntry
from prepcast.sources.schemas import (
    ORDER_FEED_SCHEMA,
    PLACEMENT_FIELDS,
    PREDICTION_COL,
    PREDICTION_LOG_SCHEMA,
)
from prepcast.sources.scratch import materialize
from prepcast.sources.tables import read_table, read_table_stream
from prepcast.streaming.accuracy import monitor_accuracy
from prepcast.streaming.feed import get_first_messages, parse_valid_messages
from prepcast.streaming.kitchens import track_kitchen_means, track_queues, track_volume
from prepcast.streaming.learning import start_online_training, initialize_online_model
from prepcast.streaming.orders import (
    keep_orders_current,
    rejected_table,
    score_live_orders,
)
from tests.brute_force import ReferenceRidge
from tests.support import assert_same_rows, collect_column_by_key, run_sql

SCHEMAS = {"order_feed": ORDER_FEED_SCHEMA, "prediction_log": PREDICTION_LOG_SCHEMA}


class FailureInjector:
    """Fails a job right after each write of its second micro-batch, before the stream checkpoints its progress."""

    def __init__(self):
        self.armed = set()
        self._commit = JournalEntry.commit

    def commit(self, entry, **manifest):
        self._commit(entry, **manifest)
        if any(entry.folder.path.startswith(path) for path in tuple(self.armed)):
            raise OSError("made-up outage")


def run_in_pieces(spark, source_dir, work_dir, outages, table, start_job):
    """Stream an unordered table as three files, restarting the job for each file and after each injected failure."""
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    landing_dir = work_dir / f"{table}.parquet"
    output = Folder.at(spark, work_dir / "output")
    chunk_size = len(rows) // 3 + 1
    landing_dir.mkdir()

    def write_chunk(index):
        pq.write_table(
            rows.slice(index * chunk_size, chunk_size), landing_dir / f"{index}.parquet"
        )

    def process_available():
        return start_job(
            read_table_stream(spark, work_dir, table, SCHEMAS[table]), output
        ).wait()

    write_chunk(0)
    process_available()
    write_chunk(1)
    outages.armed.add(output.path)
    for n_failures in range(5):
        try:
            process_available()
            break
        except StreamingQueryException as error:
            assert "made-up outage" in str(error)
    assert 1 <= n_failures < 4
    outages.armed.remove(output.path)
    write_chunk(2)
    return process_available(), output


@pytest.fixture(scope="module")
def examples(spark, odd_dir):
    return load_history_examples(spark, odd_dir)


@pytest.fixture(scope="module")
def trees(examples):
    return PrepTimeModel.fit(examples, Boosted(n_trees=2, max_depth=3))


@pytest.fixture(scope="module")
def ends(spark, odd_dir, examples, trees, tmp_path_factory):
    """Run the jobs concurrently and map each job name to a future of its final result and output folder."""
    history_df = materialize(load_clean_history(spark, odd_dir))
    injector = FailureInjector()
    model_folder = (
        ModelRegistry(Folder.at(spark, tmp_path_factory.mktemp("model")))
        .save(trees)
        .folder
    )

    def start_training(feed, output):
        if not ModelRegistry(output).latest():
            initialize_online_model(examples, output)
        return start_online_training(feed, history_df, output)

    jobs = {
        "orders": ("order_feed", keep_orders_current),
        "scores": (
            "order_feed",
            lambda feed, output: score_live_orders(feed, model_folder, output),
        ),
        "volume": ("order_feed", track_volume),
        "queues": ("order_feed", track_queues),
        "means": (
            "order_feed",
            lambda feed, output: track_kitchen_means(feed, history_df, output),
        ),
        "model": ("order_feed", start_training),
        "accuracy": (
            "prediction_log",
            lambda log, output: monitor_accuracy(log, history_df, output),
        ),
    }
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(len(jobs)) as pool:
        patch.setattr(
            JournalEntry,
            "commit",
            lambda entry, **manifest: injector.commit(entry, **manifest),
        )
        return {
            name: pool.submit(
                run_in_pieces,
                spark,
                odd_dir,
                tmp_path_factory.mktemp(name),
                injector,
                *job,
            )
            for name, job in jobs.items()
        }


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param("orders", streams_sql.STREAM_ORDER_UPSERT, id="orders"),
        pytest.param("volume", streams_sql.STREAM_KITCHEN_VOLUME, id="volume"),
        pytest.param("queues", streams_sql.STREAM_OPEN_ORDERS, id="queues"),
        pytest.param("means", streams_sql.STREAM_KITCHEN_MEANS, id="means"),
        pytest.param("accuracy", streams_sql.STREAM_ACCURACY_MONITOR, id="accuracy"),
    ],
)
def test_streaming_output_matches_batch_query(ends, odd_dir, job, statement):
    stored_df, _ = ends[job].result()
    assert_same_rows(stored_df, run_sql(odd_dir, statement))


def test_tree_model_streaming_predictions_match_batch_predictions(
    spark, ends, odd_dir, trees
):
    stored_df, _ = ends["scores"].result()
    batch_df = trees.quote(
        get_first_messages(
            parse_valid_messages(read_table(spark, odd_dir, "order_feed")),
            PLACEMENT_FIELDS,
        )
    )
    assert collect_column_by_key(
        stored_df, "order_id", PREDICTION_COL
    ) == collect_column_by_key(batch_df, "order_id", PREDICTION_COL)


def test_online_training_counts_orders_once_and_retracts_superseded_versions(
    spark, ends, odd_dir, plain
):
    model, _ = ends["model"].result()
    reference_model = ReferenceRidge(
        plain.train + run_sql(odd_dir, f"WITH {streams_sql.LIVE_CTE} FROM live"),
        plain.features,
    )
    predictions = collect_column_by_key(
        model.quote(new_orders(spark, odd_dir)), "order_id", PREDICTION_COL
    )
    assert predictions == pytest.approx(reference_model.quotes(plain.new), rel=1e-7)


@pytest.mark.parametrize("job", ["orders", "scores"])
def test_invalid_messages_are_quarantined_once_with_reason(ends, odd_dir, job):
    _, output = ends[job].result()
    reasons = collect_column_by_key(
        rejected_table(output).read(), "message_seq", "reason"
    )
    invalid_sql = (
        "SELECT message_seq FROM order_feed EXCEPT SELECT message_seq FROM messages"
    )
    assert reasons.keys() == {
        row["message_seq"]
        for row in run_sql(odd_dir, f"WITH {streams_sql.MESSAGES_CTE} {invalid_sql}")
    }
    assert set(reasons.values()) == {
        "empty",
        "malformed",
        "missing_order_id",
        "missing_kitchen_id",
    }


def test_job_with_processing_time_trigger_runs_until_stopped(spark, odd_dir, folder):
    job = track_volume(
        read_table_stream(spark, odd_dir, "order_feed", ORDER_FEED_SCHEMA),
        folder,
        every="100 milliseconds",
    )
    try:
        job.queries[0].processAllAvailable()
        assert job.queries[0].isActive
        assert_same_rows(
            job.read(), run_sql(odd_dir, streams_sql.STREAM_KITCHEN_VOLUME)
        )
    finally:
        job.stop()
