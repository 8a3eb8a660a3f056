"""Synthetic orders, files, messages and predictions for tests, many of them intentionally malformed."""

import json
import random
from collections.abc import Mapping
from datetime import datetime, timedelta
from math import inf, isfinite, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from prepcast.sources.schemas import (
    COMPLETED_AT_COL,
    LABEL_COL,
    ORDER_FIELDS,
    PLACED_AT_COL,
    PLACED_AT_LOCAL_COL,
    RAW_ITEMS_COL,
)

_TEXT = pa.string()
_NUMBER = pa.float64()
_SEQ = pa.int64()
_TIME = pa.timestamp("us")
_ID_AND_TIME_TYPES = {"ingest_seq": _SEQ, **dict.fromkeys(ORDER_FIELDS[:6], _TEXT)}

SCHEMAS = {
    "kitchen_orders": {
        **_ID_AND_TIME_TYPES,
        RAW_ITEMS_COL: _TEXT,
        "subtotal": _NUMBER,
        LABEL_COL: _NUMBER,
    },
    "new_orders": {
        **_ID_AND_TIME_TYPES,
        RAW_ITEMS_COL: pa.list_(_TEXT),
        "subtotal": _NUMBER,
    },
    "order_files": {
        "file_id": _SEQ,
        "file_name": _TEXT,
        "landed_at": _TIME,
        "body": _TEXT,
    },
    "order_feed": {"message_seq": _SEQ, "received_at": _TIME, "payload": _TEXT},
    "prediction_log": {
        "log_seq": _SEQ,
        "order_id": _TEXT,
        "model_version": _TEXT,
        "predicted_at": _TIME,
        "predicted_prep_time_seconds": _NUMBER,
    },
    "saved_models": {
        "model_version": _TEXT,
        "model_type": _TEXT,
        "saved_at": _TIME,
        "val_metrics": pa.struct(dict.fromkeys(("mae", "rmse", "r2"), _NUMBER)),
    },
}

# The night daylight saving time started in the United States.
START_TIME = datetime(2025, 3, 8, 20)

_DISHES = [
    "Chicken Wings",
    "chicken wings",
    "VEGAN Bowl",
    "Brûlée Tart",
    "豆腐 Pot 🔥",
    "Tea",
    "Rye Bun 2",
    "A B",
]
_EDGE_CASE_NAMES = [
    "",
    " ",
    "None",
    None,
    "Tea ",
    "ﬁsh stew\twith_dill",
    "￮",
    "🔥",
    'Pie 12"',
    "long note " * 300,
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2025-02-30 10:00:00",
    "2025-03-09T02:30:00",
    "2025-03-09 24:00:00",
    "2025-03-09",
]
_EDGE_CASE_ITEMS = [
    None,
    "",
    "[]",
    '["Tea"',
    "['Tea']",
    '{"a": 1}',
    '"Tea"',
    '["Tea"] x',
    '[7, true, ["a", 1], {"b": null}]',
]


def order(order_id: str | None = "a", **fields: object) -> dict:
    """Build a raw order from valid defaults, overriding the given fields."""
    defaults = {
        "order_id": order_id,
        PLACED_AT_COL: "2025-03-04 20:30:00.000",
        PLACED_AT_LOCAL_COL: "2025-03-04 12:30:00.000",
        COMPLETED_AT_COL: None,
        "import_source": "web",
        "kitchen_id": "north",
        RAW_ITEMS_COL: '["Chicken Wings", "Tea"]',
        "subtotal": 25.0,
        LABEL_COL: 600.0,
    }
    return defaults | fields


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))


def make_raw_orders_df(spark: SparkSession, orders: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table("kitchen_orders", _add_sequence_numbers(orders, "ingest_seq"))
    )


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all six input tables as Parquet. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _add_sequence_numbers(rows: list[dict], seq_col: str) -> list[dict]:
    return [{**row, seq_col: 3 * i - 10} for i, row in enumerate(rows)]


class _RandomDataGenerator(random.Random):
    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.1
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def shuffled(self, rows: list[dict], repeats: int = 0) -> list[dict]:
        rows = rows + self.choices(rows, k=repeats)
        return self.sample(rows, len(rows))

    def moment(self) -> datetime:
        """Return a random timestamp on a 30-minute grid, so many values tie or are exactly an hour or a day apart."""
        return START_TIME + timedelta(
            minutes=30 * self.randrange(110), microseconds=self.mostly(0, [1, 999_999])
        )

    def names(self) -> list[str | None]:
        if self.random() < 0.01:
            return [f"Tray {self.randrange(5000)}" for _ in range(75)] + _DISHES
        return [
            self.mostly(self.choice(_DISHES), _EDGE_CASE_NAMES)
            for _ in range(self.randrange(1, 6))
        ]

    def order(self, order_id: str) -> dict:
        placed_at = self.moment()
        item_names = self.names()
        kitchen_id = self.choice(
            ["hot", "hot", "hot", "north", "North", "south", "", "🔥", "￮"]
        )
        prep_seconds = float(
            200
            + 90 * min(len(item_names), 9)
            + 60 * len(kitchen_id)
            + 10 * self.randrange(30)
        )
        duration = timedelta(
            minutes=self.mostly(self.choice([0, 10, 30, 60]), [-5, 24 * 60, 40 * 60])
        )
        return {
            "order_id": self.mostly(order_id, [None, order_id.upper(), ""], 0.04),
            PLACED_AT_COL: self.mostly(str(placed_at), _EDGE_CASE_TIMESTAMPS, 0.06),
            PLACED_AT_LOCAL_COL: self.mostly(
                str(placed_at - timedelta(hours=8)), _EDGE_CASE_TIMESTAMPS
            ),
            COMPLETED_AT_COL: self.mostly(
                str(placed_at + duration), _EDGE_CASE_TIMESTAMPS
            ),
            "import_source": self.mostly(
                self.choice(["web", "app"]), [None, "", "Web", "app ", "None"]
            ),
            "kitchen_id": self.mostly(kitchen_id, [None, f"only {order_id}"], 0.06),
            RAW_ITEMS_COL: self.mostly(
                json.dumps(item_names, ensure_ascii=self.random() < 0.5),
                _EDGE_CASE_ITEMS,
            ),
            "subtotal": self.mostly(
                self.randrange(20, 200) / 4,
                [None, nan, inf, 0.0, -0.5, -1.0, -30.0, 1e5],
            ),
            LABEL_COL: self.mostly(
                prep_seconds,
                [None, nan, -inf, 0.0, -3.0, 59.5, 60.0, 7200.0, 7200.5, 333.25],
                0.15,
            ),
        }

    def ids(self, prefix: str, count: int) -> list[str]:
        """Generate skewed IDs: about a third are one hot key, some others repeat, and a few match historical orders."""
        return [
            self.mostly(
                self.mostly(f"{prefix}{self.randrange(count)}", [f"h{i}"]),
                [f"{prefix}-hot"],
                1 / 3,
            )
            for i in range(count)
        ]

    def json_order(self, order_id: str) -> dict:
        raw_order = self.order(order_id)
        fields = {
            name: value
            for name, value in raw_order.items()
            if not isinstance(value, float) or isfinite(value)
        }
        overrides = [
            {"subtotal": "12.5"},
            {LABEL_COL: "600"},
            {LABEL_COL: 700},
            {"kitchen_id": 17},
            {"Order_Id": "x"},
        ]
        return (
            fields
            | self.mostly({}, [{RAW_ITEMS_COL: self.names()}], 0.5)
            | self.mostly({}, overrides, 0.2)
        )

    def file_body(self) -> str | None:
        orders = [
            self.json_order(order_id)
            for order_id in self.ids("f", 150)[: self.randrange(1, 9)]
        ]
        jsonl = "\r\n\n".join(map(json.dumps, orders))
        missing_subtotal = json.dumps(
            [
                {name: record[name] for name in record if name != "subtotal"}
                for record in orders
            ]
        )
        valid_body = self.choice(
            [
                json.dumps(orders[0], indent=2),
                json.dumps(orders),
                json.dumps(orders, indent=1),
                jsonl,
            ]
        )
        invalid_bodies = [
            None,
            " \n",
            "[]",
            "{}",
            "[{}]",
            "[{}, {}]",
            "[1]",
            "null",
            "hi",
            jsonl[:-2],
            jsonl + " x",
            missing_subtotal,
        ]
        return self.mostly(valid_body, invalid_bodies, 0.4)

    def payload(self, order_id: str) -> str | None:
        fields = self.json_order(order_id)
        omitted_fields = self.choice(
            [
                (),
                (COMPLETED_AT_COL, LABEL_COL),
                (COMPLETED_AT_COL, LABEL_COL),
                (LABEL_COL,),
                (COMPLETED_AT_COL,),
            ]
        )
        text = json.dumps(
            {
                name: value
                for name, value in fields.items()
                if name not in omitted_fields
            }
        )
        return self.mostly(
            text, [None, "", text[:-1], f"[{text}]", text + text, '{"ping": 1}']
        )

    def prediction(self, order_id: str) -> dict:
        edge_cases = [None, nan, inf, -61.0, 59.9, 60.0, 7200.0, 9000.0]
        return {
            "order_id": order_id,
            "model_version": self.choice(["v1", "v1", "v2", "V2", "v3", "lost"]),
            "predicted_at": self.moment(),
            "predicted_prep_time_seconds": self.mostly(
                10.0 * self.randrange(40, 110), edge_cases
            ),
        }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small, unordered tables with nulls, ties, duplicates, skewed keys and malformed values."""
    rng = _RandomDataGenerator(seed)
    history = [rng.order(order_id) for order_id in rng.ids("h", 1000)]
    new_orders = [
        rng.order(order_id) | {RAW_ITEMS_COL: rng.mostly(rng.names(), [None, []])}
        for order_id in rng.ids("n", 120)
    ]
    new_orders.append(
        order("n-unseen", import_source="kiosk", kitchen_id="new")
        | {RAW_ITEMS_COL: ["Quince"]}
    )
    files = [
        {
            "file_name": f"{i % 70}.json",
            "landed_at": START_TIME,
            "body": rng.file_body(),
        }
        for i in range(90)
    ]
    feed = [
        {"received_at": START_TIME, "payload": rng.payload(order_id)}
        for order_id in rng.ids("m", 150) * 3
    ]
    predictions = [rng.prediction(order_id) for order_id in rng.ids("h", 400) * 4]
    metrics_by_version = {
        "v1": {"mae": 150.0},
        "v2": {"mae": nan},
        "V2": None,
        "v3": {"mae": 0.0},
        "unused": {"mae": 99.0},
    }
    return {
        "kitchen_orders": rng.shuffled(_add_sequence_numbers(history, "ingest_seq")),
        "new_orders": rng.shuffled(_add_sequence_numbers(new_orders, "ingest_seq")),
        "order_files": rng.shuffled(_add_sequence_numbers(files, "file_id")),
        "order_feed": rng.shuffled(
            _add_sequence_numbers(feed, "message_seq"), repeats=60
        ),
        "prediction_log": rng.shuffled(
            _add_sequence_numbers(predictions, "log_seq"), repeats=100
        ),
        "saved_models": [
            {
                "model_version": version,
                "model_type": "ridge",
                "saved_at": START_TIME,
                "val_metrics": metrics,
            }
            for version, metrics in metrics_by_version.items()
        ],
    }
