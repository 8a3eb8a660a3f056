"""Correlations between order measures, and a t-test of preparation time between two import sources."""

from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    hour,
    inline,
    least,
    lit,
    regr_count,
    sqrt,
    var_pop,
    weekday,
    when,
)

from prepcast.functions.statistics import (
    correlation,
    two_sided_p_value,
    is_non_constant,
)
from prepcast.functions.values import alias_columns, build_struct
from prepcast.operators.distributions import order_measures
from prepcast.sources.schemas import LABEL_COL, PLACED_AT_LOCAL_COL
from prepcast.sources.tables import create_small_df

SIGNIFICANCE_LEVEL = 0.05

# Smaller p-values are reported as 0.
MIN_P_VALUE = 1e-12


def compute_correlations(orders: DataFrame) -> DataFrame:
    """Compute the Pearson correlation matrix of six measures in one pass, using pairwise-complete observations."""
    measures = {
        **order_measures(),
        "hour": hour(PLACED_AT_LOCAL_COL),
        "day_of_week": weekday(PLACED_AT_LOCAL_COL),
    }
    pairs = list(combinations_with_replacement(sorted(measures), 2))
    pair_stats = (
        build_struct(
            pair=lit(i), n_orders=regr_count(a, b), correlation=correlation(a, b)
        )
        for i, (a, b) in enumerate(pairs)
    )
    correlations_df = (
        orders.select(
            *alias_columns(
                {name: column.cast("double") for name, column in measures.items()}
            )
        )
        .agg(array(*pair_stats).alias("lines"))
        .select(inline("lines"))
    )
    cells = [
        (a, b, pairs.index((min(a, b), max(a, b))))
        for a, b in product(measures, repeat=2)
    ]
    matrix_df = create_small_df(
        orders.sparkSession, cells, "measure_a STRING, measure_b STRING, pair INT"
    )
    return matrix_df.join(correlations_df, "pair").drop("pair")


def compare_sources(
    orders: DataFrame, source_a: str = "web", source_b: str = "app"
) -> DataFrame:
    """Run a two-sided, pooled-variance Student's t-test on mean preparation time (``source_a`` minus ``source_b``).

    The test statistics are null if either source has no orders, or if both have zero variance.
    """

    def build_source_stats(source: str) -> Column:
        seconds = when(col("import_source") == source, col(LABEL_COL))
        sum_squares = when(
            is_non_constant(seconds), var_pop(seconds) * count(seconds)
        ).otherwise(0.0)
        return build_struct(n=count(seconds), mean=avg(seconds), squares=sum_squares)

    a, b, dof, t, p = map(col, ("a", "b", "degrees_of_freedom", "t_statistic", "p"))
    sum_squares = a["squares"] + b["squares"]
    is_defined = (least(a["n"], b["n"]) > 0) & (sum_squares > 0)
    standard_error = when(
        is_defined, sqrt(sum_squares / dof * (1 / a["n"] + 1 / b["n"]))
    )
    return (
        orders.agg(
            build_source_stats(source_a).alias("a"),
            build_source_stats(source_b).alias("b"),
        )
        .withColumn("degrees_of_freedom", when(is_defined, a["n"] + b["n"] - 2))
        .withColumn("t_statistic", (a["mean"] - b["mean"]) / standard_error)
        .withColumn("p", when(is_defined, two_sided_p_value(t, dof)))
        .select(
            a["n"].alias(f"n_{source_a}"),
            b["n"].alias(f"n_{source_b}"),
            a["mean"].alias(f"mean_{source_a}"),
            b["mean"].alias(f"mean_{source_b}"),
            t,
            dof,
            when(p < MIN_P_VALUE, 0.0).otherwise(p).alias("p_value"),
            coalesce(p < SIGNIFICANCE_LEVEL, lit(False)).alias("is_significant"),
        )
    )
