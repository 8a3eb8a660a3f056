"""Data quality reports on raw orders and the rows that cleaning removes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    isnull,
    least,
    lit,
    min_by,
    sha2,
    size,
    to_json,
    unhex,
    when,
)

from prepcast.functions.values import (
    finite_or_null,
    alias_columns,
    percent,
    build_struct,
)
from prepcast.operators.cleaning import (
    completed_before_placed,
    has_keys,
    label_in_range,
    parse_orders,
)
from prepcast.sources.orders import require_columns
from prepcast.sources.schemas import (
    INGEST_SEQ_COL,
    COMPLETED_AT_COL,
    LABEL_COL,
    NUMERIC_FIELDS,
    ORDER_FIELDS,
    PARSED_FIELDS,
    PLACED_AT_COL,
    PLACED_AT_LOCAL_COL,
)

# Cleaning rules in the order they are applied. The last entry covers rows that pass every rule.
CLEANING_RULES = (
    "null_key",
    "duplicate",
    "nonpositive_prep",
    "prep_out_of_range",
    "completed_before_activated",
    "kept",
)
_STEP_BY_RULE = {rule: step for step, rule in enumerate(CLEANING_RULES, start=1)}


def _normalise_raw_value(name: str) -> Column:
    """Return a raw field with NaN and infinities replaced by null, and -0.0 by 0.0."""
    return finite_or_null(name) + 0.0 if name in NUMERIC_FIELDS else col(name)


def count_nulls(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count missing values in each required column of the raw data, in a single pass."""
    require_columns(raw.columns, columns)
    counts = [
        build_struct(
            column_name=lit(name), n_null=count_if(_normalise_raw_value(name).isNull())
        )
        for name in columns
    ]
    return (
        raw.agg(F.count("*").alias("n_rows"), array(*counts).alias("counts"))
        .select("n_rows", inline("counts"))
        .select(
            "column_name",
            "n_rows",
            "n_null",
            percent(col("n_null"), col("n_rows")).alias("null_pct"),
        )
    )


def profile_columns(orders: DataFrame) -> DataFrame:
    """Return null and exact distinct counts for each parsed order field, listed under its exported name."""
    counts = [
        build_struct(
            column_name=lit(exported_name),
            n_present=F.count(name),
            n_distinct=count_distinct(name),
        )
        for exported_name, name in zip(ORDER_FIELDS, PARSED_FIELDS)
    ]
    n_null = col("n_rows") - col("n_present")
    return (
        orders.agg(F.count("*").alias("n_rows"), array(*counts).alias("counts"))
        .select("n_rows", inline("counts"))
        .select(
            "column_name",
            n_null.alias("n_null"),
            percent(n_null, col("n_rows")).alias("null_pct"),
            "n_distinct",
        )
    )


def find_duplicates(raw: DataFrame) -> DataFrame:
    """Find orders ingested more than once. ``n_variants`` above 1 means that the duplicates conflict.

    Duplicates are compared by a SHA-256 digest of their fields to avoid shuffling long strings.
    """
    row_json = to_json(
        build_struct(**{name: _normalise_raw_value(name) for name in ORDER_FIELDS})
    )
    variants = (
        raw.filter(has_keys())
        .groupBy("order_id", "kitchen_id", unhex(sha2(row_json, 256)))
        .agg(
            F.count("*").alias("copies"),
            F.min(INGEST_SEQ_COL).alias("first"),
            F.max(INGEST_SEQ_COL).alias("last"),
        )
    )
    order_aggs = {
        "kitchen_id": min_by("kitchen_id", "first"),
        "n_rows": F.sum("copies"),
        "kept_seq": F.min("first"),
        "last_seq": F.max("last"),
        "n_variants": F.count("*"),
    }
    return (
        variants.groupBy("order_id")
        .agg(*alias_columns(order_aggs))
        .filter(col("n_rows") > 1)
    )


def quality_warning_aggregates() -> dict[str, Column]:
    """Return aggregates over valid orders that count warning-level issues, which do not cause rows to be dropped."""
    return {
        "n_orders": F.count("*"),
        "n_empty_items": count_if(size("items") == 0),
        "n_nonpositive_subtotal": count_if(col("subtotal") <= 0),
        "n_bad_activated_at": count_if(isnull(PLACED_AT_COL)),
        "n_bad_activated_at_local": count_if(isnull(PLACED_AT_LOCAL_COL)),
        "n_bad_completed_at": count_if(isnull(COMPLETED_AT_COL)),
    }


def count_quality_warnings(orders: DataFrame) -> DataFrame:
    return orders.agg(*alias_columns(quality_warning_aggregates()))


def _first_failed_step() -> Column:
    """Return the 1-based step of the first rule a parsed row fails, or the ``kept`` step. Skips the duplicate rule."""
    return (
        when(~has_keys(), _STEP_BY_RULE["null_key"])
        .when(
            isnull(LABEL_COL) | (col(LABEL_COL) <= 0), _STEP_BY_RULE["nonpositive_prep"]
        )
        .when(~label_in_range(), _STEP_BY_RULE["prep_out_of_range"])
        .when(completed_before_placed(), _STEP_BY_RULE["completed_before_activated"])
        .otherwise(_STEP_BY_RULE["kept"])
    )


def count_rows_by_rule(raw: DataFrame, valid: DataFrame) -> dict[str, int]:
    """Count rows per cleaning rule using precomputed ``valid`` orders. Only partial counts are shuffled."""
    valid_steps = valid.select(_first_failed_step().alias("step"))
    raw_steps = raw.select(
        when(has_keys(), _STEP_BY_RULE["duplicate"]).otherwise(
            _STEP_BY_RULE["null_key"]
        )
    )
    counts_by_step = dict(
        valid_steps.union(raw_steps).groupBy("step").count().collect()
    )
    counts = {rule: counts_by_step.get(step, 0) for rule, step in _STEP_BY_RULE.items()}
    counts["duplicate"] -= sum(
        count
        for step, count in counts_by_step.items()
        if step > _STEP_BY_RULE["duplicate"]
    )
    return counts


def count_removals(raw: DataFrame) -> DataFrame:
    """Count the rows removed by each cleaning rule and the rows remaining after it.

    Rules are evaluated map-side, so only the order id and the result are shuffled.
    """
    require_columns(raw.columns, (INGEST_SEQ_COL, *ORDER_FIELDS))
    # Rows missing either id form one group, in which every row is removed by the first rule.
    groups = (
        parse_orders(raw)
        .groupBy(when(has_keys(), col("order_id")))
        .agg(
            min_by(_first_failed_step(), INGEST_SEQ_COL).alias("first"),
            (F.count("*") - 1).alias("n_later"),
        )
        .withColumn("later", least("first", lit(_STEP_BY_RULE["duplicate"])))
    )

    def count_rows_where(predicate) -> Column:
        row_count = predicate(col("first")).cast("long") + predicate(col("later")).cast(
            "long"
        ) * col("n_later")
        return coalesce(F.sum(row_count), lit(0))

    def build_rule_summary(rule: str) -> Column:
        return build_struct(
            step=lit(_STEP_BY_RULE[rule]),
            rule=lit(rule),
            n_rows=count_rows_where(lambda step: step == _STEP_BY_RULE[rule]),
            n_left=count_rows_where(
                lambda step: step >= min(_STEP_BY_RULE[rule] + 1, _STEP_BY_RULE["kept"])
            ),
        )

    return groups.agg(
        array(*map(build_rule_summary, CLEANING_RULES)).alias("lines")
    ).select(inline("lines"))
