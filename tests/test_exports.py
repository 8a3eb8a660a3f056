"""Tests for reading large JSON exports split across multiple tasks. The malformed files are synthetic."""

import json
from pathlib import Path

import pytest

from prepcast.errors import InputError
from prepcast.jobs.ingest import OrderHistory, load_export
from prepcast.sources import json_objects, order_exports
from prepcast.sources.folders import Folder
from prepcast.sources.order_files import audit_files, read_landed_files
from prepcast.sources.schemas import RAW_ITEMS_COL
from tests.made_up import order
from tests.support import collect_rows
from tests.test_parsing import generate_mutations

EDGE_CASE_STRINGS = ["}", '"},{"', "\\", '\\"}', "}\n{", "é🔥{{", "]", "}" * 3000]
ORDERS = [
    order(
        f"{n} {EDGE_CASE_STRINGS[n % 7]}",
        note={"nested": [{}, {"a": "}"}]},
        **{RAW_ITEMS_COL: EDGE_CASE_STRINGS[: n % 9]},
    )
    for n in range(40)
]


@pytest.fixture
def in_small_splits(spark, monkeypatch):
    monkeypatch.setattr(json_objects, "BLOCK_BYTES", 700)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2500)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    return session


@pytest.mark.parametrize(
    "body",
    [
        json.dumps(ORDERS, ensure_ascii=False),
        json.dumps(ORDERS, indent=1),
        "\r\n".join(map(json.dumps, ORDERS)),
    ],
    ids=["array", "indented", "lines"],
)
def test_handles_split_boundaries_inside_strings_and_nested_objects(
    in_small_splits, tmp_path, body
):
    (path := tmp_path / "export.json").write_bytes(body.encode())
    assert in_small_splits.read.text(str(path)).rdd.getNumPartitions() > 8
    rows = collect_rows(load_export(in_small_splits, str(path)).orderBy("record_no"))
    expected = [
        (record_no, record["order_id"], record[RAW_ITEMS_COL])
        for record_no, record in enumerate(ORDERS, start=1)
    ]
    assert [
        (row["record_no"], row["order_id"], row["items"]) for row in rows
    ] == expected


def test_split_read_validation_matches_whole_file_validation(
    spark, tmp_path, monkeypatch
):
    record = '{"subtotal": 1, "order_id": ["a"], "x": {"y": "}"}}'
    required_fields = ("order_id", "subtotal")
    bodies = [
        "",
        " \n",
        "[ ]",
        "{}",
        "[{}]",
        "{}\n{}",
        "}",
        "\ufeff" + record,
        record[:-1],
        record + "}",
        record + record,
    ]
    bodies += [
        f"[[{record}]]",
        f"[{record}]\n[{record}]",
        f"[{record}, 1]",
        f"[{record},]",
        json.dumps([record]),
        record.replace(" ", "\n"),
    ]
    for template in ("{0}", "[{0}, {0}]", "{0}\n{0}\n"):
        bodies += generate_mutations(template.format(record), 100)
    for i, body in enumerate(bodies):
        (tmp_path / f"{i}.json").write_bytes(body.encode())

    def collect_errors(rejected_df):
        return {
            bodies[int(Path(row.file_name).stem)]: (row.status, row.missing_fields)
            for row in rejected_df.collect()
        }

    rejected_dfs = []
    monkeypatch.setattr(order_exports, "refuse_files", rejected_dfs.append)
    order_exports.read_exports(spark, str(tmp_path), required_fields)
    whole_file_audit_df = audit_files(
        read_landed_files(spark, str(tmp_path)), required_fields
    )
    assert collect_errors(*rejected_dfs) == collect_errors(
        whole_file_audit_df.filter("status <> 'ok'")
    )


@pytest.fixture
def landing(tmp_path):
    bodies = {
        "large [1] 50% é.json": json.dumps(ORDERS),
        "cut off.json": json.dumps(ORDERS)[:-20],
        "partial.json": json.dumps([{"order_id": "x" * 100}] * 30),
        "small.json": json.dumps(order("small")),
        "failed.json": "",
    }
    (tmp_path / "landing").mkdir()
    for name, body in bodies.items():
        (tmp_path / "landing" / name).write_bytes(body.encode())
    return str(tmp_path / "landing")


def test_large_files_merge_like_small_files_without_whole_file_reads(
    spark, in_small_splits, landing, tmp_path, monkeypatch
):
    whole_file_result = order_exports.unpack_files(read_landed_files(spark, landing))
    monkeypatch.setattr(order_exports, "WHOLE_FILE_BYTES", 2000)
    in_small_splits.conf.set("spark.sql.sources.binaryFile.maxLength", 2000)
    files_df = read_landed_files(in_small_splits, landing)
    split_result = order_exports.unpack_files(files_df)
    assert sorted(split_result.audit.collect()) == sorted(
        whole_file_result.audit.collect()
    )
    assert sorted(split_result.records.collect()) == sorted(
        whole_file_result.records.collect()
    )
    history = OrderHistory(Folder.at(in_small_splits, tmp_path / "history"))
    assert history.merge(files_df) == [
        {"n_files": 5, "n_rejected_files": 3, "n_inserted": 41, "n_ignored": 0}
    ]
    assert history.merge(files_df) == []


def test_missing_export_error_includes_file_name(spark, tmp_path):
    with pytest.raises(InputError, match="nowhere.json"):
        load_export(spark, str(tmp_path / "nowhere.json"))
