"""Value distributions: summary statistics, histograms, box plots and outliers. All quantiles are exact."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    log1p,
    size,
    try_divide,
    weekday,
    when,
)

from prepcast.errors import InputError
from prepcast.functions.items import distinct_item_count
from prepcast.functions.times import day_name
from prepcast.functions.values import complex_literal, alias_columns, build_struct
from prepcast.operators.lookups import LookupTable
from prepcast.operators.quantiles import (
    QUARTILES,
    Distribution,
    outlier_bounds,
    compute_global_quantiles,
)
from prepcast.sources.schemas import LABEL_COL, PLACED_AT_LOCAL_COL
from prepcast.sources.scratch import materialize
from prepcast.sources.tables import create_small_df

HISTOGRAM_BINS = 50
SUBTOTAL_BIN_DOLLARS = 5.0
MAX_BOX_PLOT_ITEMS = 10
SUBTOTAL_BINS = ["Low", "Medium-Low", "Medium-High", "High"]

BOX_COLUMNS = (*QUARTILES, "whisker_low", "whisker_high", "n_outliers")


def order_measures() -> dict[str, Column]:
    """Return the numeric measures of an order, keyed by name."""
    return {
        LABEL_COL: col(LABEL_COL),
        "subtotal": col("subtotal"),
        "num_items": size("items"),
        "unique_items": distinct_item_count("items"),
    }


def _unpivot(columns: Mapping[str, Column], name_col: str, value_col: str) -> Column:
    return inline(
        array(
            *(
                build_struct(**{name_col: lit(key), value_col: column})
                for key, column in columns.items()
            )
        )
    )


def describe(orders: DataFrame) -> DataFrame:
    """Compute the count, mean, dispersion, min, max and quartiles of each measure."""
    measures = {
        name: column.cast("double") for name, column in order_measures().items()
    }
    values = orders.select(_unpivot(measures, "measure", "value"))
    summaries = Distribution.counted(values, ["measure"], "value").summaries()
    measure_names = create_small_df(
        orders.sparkSession, zip(measures), "measure STRING"
    )
    return measure_names.join(summaries, "measure", "left").fillna({"n_values": 0})


def compute_histograms(
    orders: DataFrame,
    column: str,
    num_bins: int = HISTOGRAM_BINS,
    linear_unit: float = 1.0,
) -> DataFrame:
    """Compute equal-width histograms of a column x (``linear``) and of ln(1 + x) (``log``), including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. Linear edges are given in multiples
    of ``linear_unit``. A constant column has a single bin.
    """
    scales = {"linear": col(column), "log": log1p(column)}
    counts = orders.groupBy(column).agg(count("*").alias("n"))
    values = materialize(counts.select("n", _unpivot(scales, "scale", "x")).dropna())
    ranges = {
        scale: [lo, hi]
        for scale, lo, hi in values.groupBy("scale")
        .agg(F.min("x"), F.max("x"))
        .collect()
    }
    all_bins = [
        (scale, i + 1, 0)
        for scale, (lo, hi) in ranges.items()
        for i in range(num_bins if lo < hi else 1)
    ]

    bounds = complex_literal(ranges, "map<string, array<double>>")[col("scale")]
    min_value = bounds[0]
    value_range = bounds[1] - bounds[0]
    bin_index = coalesce(
        floor(try_divide((col("x") - min_value) * num_bins, value_range)), lit(0)
    )

    def compute_edge(edge_index: Column) -> Column:
        return (min_value + edge_index * value_range / num_bins) / when(
            col("scale") == "linear", linear_unit
        ).otherwise(1)

    return (
        values.select(
            "scale", least(bin_index + 1, lit(num_bins)).cast("int").alias("bin"), "n"
        )
        .union(
            create_small_df(
                orders.sparkSession, all_bins, "scale STRING, bin INT, n BIGINT"
            )
        )
        .groupBy("scale", "bin")
        .agg(
            compute_edge(col("bin") - 1).alias("lower_edge"),
            compute_edge(col("bin")).alias("upper_edge"),
            F.sum("n").alias("n_orders"),
        )
    )


def bin_by_subtotal_and_prep_time(
    orders: DataFrame, bin_dollars: float = SUBTOTAL_BIN_DOLLARS
) -> DataFrame:
    """Count orders in bins of ``bin_dollars`` by one minute, for a scatter plot of preparation time against subtotal."""
    bin_cols = {
        "subtotal_from": floor(col("subtotal") / bin_dollars) * bin_dollars,
        "prep_minute": floor(col(LABEL_COL) / 60),
    }
    return (
        orders.filter(isnotnull("subtotal"))
        .groupBy(*alias_columns(bin_cols))
        .agg(count("*").alias("n_orders"))
    )


def box_plots(orders: DataFrame) -> DataFrame:
    """Compute box plots of preparation time overall and per weekday, kitchen and source."""
    dimension_cols = {
        "all": lit("all"),
        "weekday": day_name(weekday(PLACED_AT_LOCAL_COL)),
        "kitchen": col("kitchen_id"),
        "source": col("import_source"),
    }
    values = orders.select(
        LABEL_COL, _unpivot(dimension_cols, "dimension", "group_name")
    )
    return (
        Distribution.counted(values, ["dimension", "group_name"], LABEL_COL)
        .box_plots()
        .drop("mean")
    )


def box_plots_by_item_count(
    orders: DataFrame, max_items: int = MAX_BOX_PLOT_ITEMS
) -> DataFrame:
    """Compute the count and mean preparation time per order size, plus box plots for sizes up to ``max_items``."""
    box_stats = Distribution.counted(
        orders.withColumn("num_items", size("items")), ["num_items"], LABEL_COL
    ).box_plots()
    box_cols = (
        when(col("num_items") <= max_items, col(name)).alias(name)
        for name in BOX_COLUMNS
    )
    return box_stats.select(
        "num_items", "n_orders", col("mean").alias("mean_seconds"), *box_cols
    )


def box_plots_by_subtotal(orders: DataFrame) -> DataFrame:
    """Compute a box plot per subtotal quartile. Bins include their upper edge, so equal subtotals share a bin."""
    priced_orders = materialize(orders.select("subtotal", LABEL_COL).dropna())
    quantiles = compute_global_quantiles(
        priced_orders, "subtotal", [0.0, *QUARTILES.values(), 1.0]
    )
    if quantiles[0] is not None and len(set(quantiles)) < len(quantiles):
        raise InputError(
            f"the subtotals cannot be cut into quartiles, as these edges are not all different: {quantiles}"
        )
    edges = complex_literal(quantiles, "array<double>")
    bin_index = col("place")
    binned = priced_orders.withColumn(
        "place", sum((col("subtotal") > edges[i]).cast("int") for i in (1, 2, 3))
    )
    return (
        Distribution.counted(binned, ["place"], LABEL_COL)
        .box_plots()
        .select(
            complex_literal(SUBTOTAL_BINS, "array<string>")[bin_index].alias(
                "subtotal_bin"
            ),
            edges[bin_index].alias("lower_edge"),
            edges[bin_index + 1].alias("upper_edge"),
            "n_orders",
            *BOX_COLUMNS,
        )
    )


def find_kitchen_outliers(orders: DataFrame) -> DataFrame:
    """Find orders whose preparation time is strictly outside their kitchen's outlier fences."""
    labels = materialize(orders.select("order_id", "kitchen_id", LABEL_COL))
    bounds = (
        Distribution.counted(labels, ["kitchen_id"], LABEL_COL)
        .quantiles(QUARTILES)
        .withColumns(outlier_bounds())
    )
    side = when(col(LABEL_COL) < col("lower_fence"), "low").when(
        col(LABEL_COL) > col("upper_fence"), "high"
    )
    return (
        LookupTable(materialize(bounds), ["kitchen_id"], "n_values")
        .attach(labels)
        .select(*labels.columns, "lower_fence", "upper_fence", side.alias("side"))
        .filter(isnotnull("side"))
    )
