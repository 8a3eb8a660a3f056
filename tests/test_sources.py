"""Tests for reading orders from files, tables and Python objects, and for the storage layer."""

import json
from pathlib import Path

import pytest

from prepcast.errors import InputError
from prepcast.operators.cleaning import valid_orders
from prepcast.sources import keyed_table
from prepcast.sources.folders import Folder
from prepcast.sources.journal import Journal
from prepcast.sources.keyed_table import KeyedTable
from prepcast.sources.orders import read_orders
from prepcast.sources.scratch import materialize, stored_step, temporary_table
from prepcast.sources.tables import create_small_df
from tests.made_up import order, make_raw_orders_df
from tests.support import collect_column_by_key

ORDERS = [order("a", subtotal=1.0), order("b", subtotal=2.0), order("a", subtotal=3.0)]
JSON_LINES = "\n".join(map(json.dumps, ORDERS))


def read_first_subtotals(spark, source, **options):
    return collect_column_by_key(
        valid_orders(read_orders(spark, source, **options)), "order_id", "subtotal"
    )


@pytest.mark.parametrize(
    ("name", "body"),
    [
        ("a.json", json.dumps(ORDERS, indent=2)),
        ("a.json", JSON_LINES),
        ("a.jsonl", JSON_LINES + "\n\n"),
    ],
)
def test_deduplication_keeps_first_record_in_every_file_layout(
    spark, tmp_path, name, body
):
    (tmp_path / name).write_text(body)
    assert read_first_subtotals(spark, tmp_path / name) == {"a": 1.0, "b": 2.0}


def test_single_object_files_are_read_in_filename_order(spark, tmp_path):
    for i, record in enumerate(ORDERS):
        (tmp_path / f"{i}.json").write_text(json.dumps(record, indent=2))
    assert read_first_subtotals(spark, tmp_path) == {"a": 1.0, "b": 2.0}


def test_tables_without_ingest_seq_fall_back_to_row_order(spark, tmp_path):
    orders_df = make_raw_orders_df(spark, ORDERS).drop("ingest_seq").coalesce(1)
    orders_df.write.parquet(str(tmp_path / "orders"))
    assert read_first_subtotals(spark, orders_df) == {"a": 1.0, "b": 2.0}
    assert read_first_subtotals(spark, tmp_path / "orders", file_format="parquet") == {
        "a": 1.0,
        "b": 2.0,
    }


def test_reads_orders_from_python_objects(spark):
    assert read_first_subtotals(spark, ORDERS) == {"a": 1.0, "b": 2.0}
    assert read_first_subtotals(spark, order("c", subtotal=float("nan"))) == {"c": None}


# The invalid files are synthetic test data.
@pytest.mark.parametrize(
    ("name", "body", "complaint"),
    [
        ("a.json", "[]", r"a\.json \(empty\)"),
        ("a.json", "", r"a\.json \(empty\)"),
        ("a.json", JSON_LINES[:-1], r"a\.json \(malformed\)"),
        (
            "a.json",
            JSON_LINES.replace("kitchen_id", "kitchen"),
            "missing_fields kitchen_id",
        ),
        ("a.jsonl", "\n", "holds no orders"),
        ("a.jsonl", JSON_LINES[:-1], r"a\.jsonl \(malformed\)"),
        (
            "a.jsonl",
            JSON_LINES.replace("kitchen_id", "kitchen"),
            "missing required columns: kitchen_id",
        ),
    ],
)
def test_invalid_files_raise_descriptive_error(spark, tmp_path, name, body, complaint):
    (tmp_path / name).write_text(body)
    with pytest.raises(InputError, match=complaint):
        read_orders(spark, tmp_path / name)


def test_errors_report_missing_paths_and_columns(spark, tmp_path):
    with pytest.raises(InputError, match="no orders found at .*nowhere"):
        read_orders(spark, tmp_path / "nowhere")
    with pytest.raises(
        InputError, match="missing required columns: kitchen_id, subtotal"
    ):
        read_orders(
            spark, make_raw_orders_df(spark, ORDERS).drop("subtotal", "kitchen_id")
        )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(checkpoint_dir) in file for file in materialize(spark.range(3)).inputFiles()
    )
    with temporary_table(spark, spark.range(3)) as temp_df:
        file = Path(temp_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists()


def test_stored_step_deletes_intermediate_files(spark):
    intermediate_files = []

    @stored_step
    def double_rows(df, times):
        df = materialize(df.union(df))
        intermediate_files.extend(
            Path(file.removeprefix("file://")) for file in df.inputFiles()
        )
        return double_rows(df, times - 1) if times > 1 else df

    input_df = materialize(spark.range(3))
    assert (double_rows(input_df, 2).count(), input_df.count()) == (12, 3)
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


def test_journal_lists_only_committed_entries(folder):
    journal = Journal(folder)
    journal.begin().commit(note="first")
    journal.begin().folder.write_json("half-done.json", {})
    assert journal.latest().manifest()["note"] == "first"
    journal.begin().commit(note="second")
    assert [entry.number for entry in journal.newest_first()] == [2, 1]
    with pytest.raises(FileExistsError):
        journal.latest().commit(note="again")


def test_keyed_table_upserts_deletes_and_is_idempotent_on_replay(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(keyed_table, "VERSIONS_PER_MERGE", 2)
    table = KeyedTable(folder, ["key"], "key STRING, n BIGINT", exists="n > 0")

    def upsert(version, **rows):
        return table.upsert_and_diff(
            create_small_df(spark, rows.items(), table.schema), version
        )

    assert table.read().isEmpty()
    upsert(1, a=1, b=1, c=1)
    upsert(2, a=2, b=0)
    upsert(3, a=3, d=1)
    replayed_df = upsert(3, a=99)
    assert sorted(map(tuple, replayed_df.collect())) == [
        ("a", 2, -1),
        ("a", 3, 1),
        ("d", 1, 1),
    ]
    assert collect_column_by_key(table.read(), "key", "n") == {"a": 3, "c": 1, "d": 1}
    assert collect_column_by_key(table.read(before=2), "key", "n") == {
        "a": 1,
        "b": 1,
        "c": 1,
    }
    assert not any("/000001-" in file for file in table.read().inputFiles())
    with pytest.raises(ValueError, match="ahead of its stream"):
        upsert(1, a=1)


def count_scanned_rows(df):
    """Run the query and return the total rows output by its Parquet scans. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(i)
        for i in range(leaves.size())
        if "parquet" in leaves.apply(i).nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_small_batch_scans_only_matching_buckets_of_large_table(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = KeyedTable(Folder.at(session, tmp_path), ["key"], "key STRING, n BIGINT")
    table.upsert(
        session.range(400_000, numPartitions=1).selectExpr(
            "string(id) AS key", "id AS n"
        ),
        1,
    )
    batch_df = create_small_df(
        session, [(str(n), 0) for n in range(0, 400_000, 20_000)], table.schema
    )
    changes_df = table.upsert_and_diff(batch_df, 2)
    assert 20 < count_scanned_rows(changes_df) < 25_000
    assert sorted(row.n for row in changes_df.collect() if row.sign < 0) == list(
        range(0, 400_000, 20_000)
    )
    for n_keys in (0, 500, 5000):
        assert (
            table.read(
                keys_of=session.range(n_keys).selectExpr("string(id) AS key")
            ).count()
            == n_keys
        )


def test_compaction_rewrites_only_recent_changes_and_retires_old_versions(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(keyed_table, "VERSIONS_PER_MERGE", 2)
    table = KeyedTable(folder, ["key"], "key STRING, n BIGINT", exists="n > 0")
    for version, (key, n) in enumerate(
        [("seed", 1), ("a", 1), ("b", 1), ("c", 1), ("b", 2), ("a", 0), ("d", 1)]
    ):
        table.upsert(create_small_df(spark, [(key, n)], table.schema), version)
    assert collect_column_by_key(table.read(), "key", "n") == {
        "seed": 1,
        "b": 2,
        "c": 1,
        "d": 1,
    }
    assert collect_column_by_key(
        (Journal(folder).latest().folder / "merged").read_table(), "key", "n"
    ) == {"a": 0, "d": 1}
    assert [entry.number for entry in Journal(folder).newest_first()] == [6, 5, 4]
    assert len((folder / "retired").names()) == 4
