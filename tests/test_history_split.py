"""Tests for splitting the stored order history."""

from prepcast.jobs.ingest import OrderHistory
from prepcast.plans.inputs import load_raw_history
from tests.support import collect_column_by_key


def test_split_reads_history_files_without_copying(spark, folder, odd_dir, plain):
    history = OrderHistory(folder)
    history.start_from(load_raw_history(spark, odd_dir))
    split_df = history.split()
    assert set(split_df.inputFiles()) == set(history.orders().inputFiles())
    assert collect_column_by_key(
        split_df, "order_id", "split"
    ) == collect_column_by_key(plain.orders, "order_id", "split")
