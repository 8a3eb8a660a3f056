"""Row-by-row Python reference implementations of the features and ridge model, used to verify the Spark jobs."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from prepcast.plans.inputs_sql import SPLIT_CTE, VALID_NEW_CTE
from prepcast.sources.schemas import LABEL_COL, PLACED_AT_LOCAL_COL
from tests.support import run_sql


def get_labels(orders: list[dict]) -> np.ndarray:
    return np.array([order[LABEL_COL] for order in orders])


def index_by_order_id(orders: list[dict], values: np.ndarray) -> dict:
    return {
        order["order_id"]: value for order, value in zip(orders, values, strict=True)
    }


def _extract_terms(order: dict) -> list[str]:
    tokens = re.findall(r"\w{2,}", " ".join(order["items"]).lower())
    return tokens + [" ".join(bigram) for bigram in pairwise(tokens)]


def _time_features(order: dict) -> list[float]:
    time = order[PLACED_AT_LOCAL_COL]
    if time is None:
        return [math.nan, math.nan, 0, 0, 0, 0, math.nan, math.nan]
    hour, weekday = time.hour, time.weekday()
    flags = [
        weekday > 4,
        11 <= hour <= 13 or 17 <= hour <= 20,
        11 <= hour <= 14,
        17 <= hour <= 21,
    ]
    return [
        hour,
        weekday,
        *flags,
        (time - time.replace(hour=0, minute=0, second=0)).seconds,
        math.ceil(time.day / 7),
    ]


def _item_features(items: list[str]) -> list[float]:
    if not items:
        return [0] * 6
    lengths = [len(name) for name in items]
    word_counts = [len(name.split()) for name in items]
    return [
        len(items),
        sum(lengths),
        np.mean(lengths),
        len(set(items)),
        len(set(items)) / len(items),
        np.mean(word_counts),
    ]


class ReferenceFeatures:
    def __init__(self, train: list[dict], extra_cols: Sequence[str] = ()):
        self.extra = extra_cols
        term_counts = Counter(term for order in train for term in _extract_terms(order))
        doc_freqs = Counter(
            term for order in train for term in set(_extract_terms(order))
        )
        ranked_terms = sorted(
            (-term_counts[term], term)
            for term in term_counts
            if 2 <= doc_freqs[term] <= 0.95 * len(train)
        )
        vocabulary = sorted(term for _, term in ranked_terms[:150])
        self.idf = {
            term: math.log((1 + len(train)) / (1 + doc_freqs[term])) + 1
            for term in vocabulary
        }
        self.quartiles = np.percentile(
            [order["subtotal"] for order in train if order["subtotal"] is not None],
            [25, 75],
        )
        labels_by_kitchen = defaultdict(list)
        self.overall = get_labels(train).mean()
        for order in train:
            labels_by_kitchen[order["kitchen_id"]].append(order[LABEL_COL])
        self.kitchens = {
            kitchen_id: np.mean(labels)
            for kitchen_id, labels in labels_by_kitchen.items()
        }
        self.sources = sorted(
            {order["import_source"] for order in train},
            key=lambda source: (source is None, source),
        )
        raw = self.raw(train)
        self.means = np.nanmean(raw, axis=0)
        self.scales = np.where(
            np.nanmin(raw, axis=0) < np.nanmax(raw, axis=0), np.nanstd(raw, axis=0), 1.0
        )

    def _value_features(self, order: dict) -> list[float]:
        subtotal, (q1, q3) = order["subtotal"], self.quartiles
        if subtotal is None:
            return [math.nan] * 3 + [0] * 3
        log_subtotal = math.log(1 + subtotal) if subtotal > -1 else math.nan
        bins = [subtotal <= q1, q1 < subtotal <= q3, subtotal > q3]
        return [subtotal, log_subtotal, subtotal / (len(order["items"]) or 1), *bins]

    def _row(self, order: dict) -> list[float]:
        term_counts = Counter(_extract_terms(order))
        tfidf = np.array([term_counts[term] * idf for term, idf in self.idf.items()])
        return [
            *_time_features(order),
            *_item_features(order["items"]),
            *tfidf / (np.linalg.norm(tfidf) or 1),
            *self._value_features(order),
            self.kitchens.get(order["kitchen_id"], self.overall),
            *(order["import_source"] == source for source in self.sources),
            *(order[name] for name in self.extra),
        ]

    def raw(self, orders: list[dict]) -> np.ndarray:
        return np.array([self._row(order) for order in orders], dtype=float)

    def scaled(self, orders: list[dict]) -> np.ndarray:
        return np.nan_to_num((self.raw(orders) - self.means) / self.scales)


class ReferenceRidge:
    """Ridge regression via least squares on a design matrix augmented with one L2 penalty row per weight."""

    def __init__(
        self,
        train: list[dict],
        features: ReferenceFeatures | None = None,
        alpha: float = 1.0,
    ):
        self.features = features or ReferenceFeatures(train)
        design_matrix = np.column_stack(
            [np.ones(len(train)), self.features.scaled(train)]
        )
        penalties = math.sqrt(alpha) * np.eye(design_matrix.shape[1])[1:]
        targets = np.concatenate([get_labels(train), np.zeros(len(penalties))])
        solution = np.linalg.lstsq(np.vstack([design_matrix, penalties]), targets)[0]
        self.intercept = solution[0]
        self.weights = solution[1:]

    def predict(self, orders: list[dict]) -> np.ndarray:
        return self.intercept + self.features.scaled(orders) @ self.weights

    def quotes(self, orders: list[dict]) -> dict:
        return index_by_order_id(orders, self.predict(orders).clip(60, 7200))

    def errors(self, orders: list[dict]) -> dict:
        residuals = self.predict(orders) - get_labels(orders)
        return {
            "mae": float(np.abs(residuals).mean()),
            "rmse": math.sqrt((residuals**2).mean()),
        }


class ReferenceHistory:
    """A data directory's clean orders with their splits, its valid new orders, and a ridge model fitted on the train split."""

    def __init__(self, data_dir: str):
        self.orders = run_sql(
            data_dir, f"WITH {SPLIT_CTE} SELECT * FROM divided ORDER BY time_rank"
        )
        self.new = run_sql(data_dir, f"WITH {VALID_NEW_CTE} SELECT * FROM valid_new")
        self.train = self.only("train")
        self.ridge = ReferenceRidge(self.train)
        self.features = self.ridge.features

    def only(self, *splits: str) -> list[dict]:
        return [order for order in self.orders if order["split"] in splits]
