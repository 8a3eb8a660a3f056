"""Exploratory data analysis job that computes summary statistics from raw orders."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hour,
    isnotnull,
    min_by,
    size,
    stddev_samp,
    struct,
)

from prepcast.concurrency import map_concurrently
from prepcast.functions.statistics import correlation
from prepcast.functions.values import finite_or_null, alias_columns
from prepcast.operators.cleaning import clean_orders
from prepcast.operators.quantiles import compute_global_quantiles
from prepcast.operators.summaries import summarise_by_source, aggregate_volume_and_mean
from prepcast.sources.folders import Folder
from prepcast.sources.journal import Journal
from prepcast.sources.schemas import LABEL_COL, PLACED_AT_LOCAL_COL
from prepcast.sources.scratch import materialize

log = logging.getLogger(__name__)

FINDINGS_SCHEMA = """
    n_orders BIGINT, n_kitchens BIGINT, first_date DATE, last_date DATE,
    mean_minutes DOUBLE, median_minutes DOUBLE, std_minutes DOUBLE, min_minutes DOUBLE, max_minutes DOUBLE,
    peak_hour INT, busiest_hour INT, busiest_hour_orders BIGINT,
    fastest_kitchen STRING, fastest_minutes DOUBLE, slowest_kitchen STRING, slowest_minutes DOUBLE,
    mean_items DOUBLE, max_items INT, mean_subtotal DOUBLE, corr_items DOUBLE, corr_subtotal DOUBLE
"""


@dataclass(frozen=True)
class Exploration:
    """Summary statistics matching ``FINDINGS_SCHEMA``, and a table of order counts and mean minutes per source."""

    findings: dict
    sources: DataFrame


def _collect_aggregates(df: DataFrame, **aggregates: Column) -> dict:
    return df.agg(*alias_columns(aggregates)).first().asDict()


def _argmin(key: str, metric: Column) -> Column:
    """Return the key with the lowest ``metric`` in a group, breaking ties by ascending key."""
    return min_by(key, struct(metric, key))


def _summarise_overall(orders: DataFrame) -> dict:
    return _collect_aggregates(
        orders,
        n_orders=count("*"),
        first_date=F.min(PLACED_AT_LOCAL_COL).cast("date"),
        last_date=F.max(PLACED_AT_LOCAL_COL).cast("date"),
        mean_minutes=avg(LABEL_COL) / 60,
        std_minutes=stddev_samp(LABEL_COL) / 60,
        min_minutes=F.min(LABEL_COL) / 60,
        max_minutes=F.max(LABEL_COL) / 60,
        mean_items=avg("num_items"),
        max_items=F.max("num_items"),
        mean_subtotal=finite_or_null(avg("subtotal")),
        corr_items=correlation("num_items", LABEL_COL),
        corr_subtotal=correlation("subtotal", LABEL_COL),
    )


def _compute_median(orders: DataFrame) -> dict:
    return {
        "median_minutes": compute_global_quantiles(orders, col(LABEL_COL) / 60, [0.5])[
            0
        ]
    }


def _summarise_hours(orders: DataFrame) -> dict:
    return _collect_aggregates(
        aggregate_volume_and_mean(
            orders.filter(isnotnull(PLACED_AT_LOCAL_COL)),
            hour(PLACED_AT_LOCAL_COL).alias("hour"),
        ),
        peak_hour=_argmin("hour", -col("mean_seconds")),
        busiest_hour=_argmin("hour", -col("n_orders")),
        busiest_hour_orders=F.max("n_orders"),
    )


def _summarise_kitchens(orders: DataFrame) -> dict:
    return _collect_aggregates(
        aggregate_volume_and_mean(orders, "kitchen_id"),
        n_kitchens=count("*"),
        fastest_kitchen=_argmin("kitchen_id", col("mean_seconds")),
        fastest_minutes=F.min("mean_minutes"),
        slowest_kitchen=_argmin("kitchen_id", -col("mean_seconds")),
        slowest_minutes=F.max("mean_minutes"),
    )


def explore_orders(raw_orders: DataFrame, output: Folder) -> Exploration:
    """Clean the orders once and write the findings and per-source summary to a new journal entry under ``output``."""
    columns = [
        PLACED_AT_LOCAL_COL,
        "import_source",
        "kitchen_id",
        size("items").alias("num_items"),
        "subtotal",
        LABEL_COL,
    ]
    orders = materialize(clean_orders(raw_orders).select(*columns))
    summaries = map_concurrently(
        output.spark,
        lambda summarise: summarise(orders),
        [_summarise_overall, _compute_median, _summarise_hours, _summarise_kitchens],
    )
    findings = {name: value for summary in summaries for name, value in summary.items()}
    entry = Journal(output).begin()
    source_summary = (entry.folder / "sources").write_table(summarise_by_source(orders))
    entry.commit(**findings)
    log.info("explored the orders: %s", findings)
    return Exploration(findings, source_summary)
