"""Categorical encoders for the kitchen, the import source and an order's most frequent item."""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count,
    get,
    inline,
    isnull,
    lit,
    transform,
)

from prepcast.config import TOP_ITEMS
from prepcast.features.extractor import Extractor
from prepcast.functions.items import modal_item
from prepcast.functions.values import complex_literal, ratio_or_zero
from prepcast.operators.baskets import get_top_items
from prepcast.operators.lookups import LookupTable
from prepcast.sources.schemas import LABEL_COL
from prepcast.sources.scratch import materialize


def one_hot(value: Column, categories: list[str | None]) -> Column:
    """One-hot encode ``value`` as an array. Unknown values are encoded as all zeros."""
    return transform(
        complex_literal(categories, "array<string>"),
        lambda x: x.eqNullSafe(value).cast("int"),
    )


@dataclass(frozen=True)
class KitchenTargetEncoder(Extractor):
    """Encode each kitchen as its mean training preparation time, using the global mean for unseen kitchens.

    Means are kept in a DataFrame because kitchen cardinality is unbounded. If fitted without labels, encodings are 0.
    """

    means: DataFrame | None = None
    overall: float | None = None

    def fit(self, train_df: DataFrame) -> Self:
        label = (
            col(LABEL_COL)
            if LABEL_COL in train_df.columns
            else lit(None).cast("double")
        )
        means = materialize(
            train_df.groupBy("kitchen_id").agg(
                count(label).alias("kitchen_orders"), avg(label).alias("kitchen_mean")
            )
        )
        global_mean = ratio_or_zero(
            F.sum(col("kitchen_mean") * col("kitchen_orders")), F.sum("kitchen_orders")
        )
        return replace(self, means=means, overall=means.agg(global_mean).first()[0])

    @cached_property
    def _lookup(self) -> LookupTable:
        return LookupTable(self.learnt(self.means), ["kitchen_id"], "kitchen_orders")

    def prepare(self, orders: DataFrame) -> DataFrame:
        return self._lookup.attach(orders).withColumn(
            "is_unseen", isnull("kitchen_mean")
        )

    def columns(self) -> dict[str, Column]:
        return {
            "kitchen_id_encoded": coalesce(
                "kitchen_mean", lit(self.learnt(self.overall))
            )
        }


@dataclass(frozen=True)
class OneHot(Extractor):
    """One-hot encode a string column using the categories seen in training, sorted with null last.

    The output is a sparse vector, so the cost per order is independent of cardinality.
    """

    column: str = "import_source"
    categories: list[str | None] | None = None

    def fit(self, train_df: DataFrame) -> Self:
        categories = [
            category
            for (category,) in train_df.select(self.column).distinct().collect()
        ]
        return replace(
            self,
            categories=sorted(
                categories, key=lambda category: (category is None, category)
            ),
        )

    def names(self) -> list[str]:
        return [
            f"{self.column}_{category}" for category in self.learnt(self.categories)
        ]

    def flags(self) -> Column:
        return one_hot(col(self.column), self.learnt(self.categories))

    def flagged_name(self) -> Column:
        """Return the name of the active one-hot feature, or null for an unseen category."""
        return get(
            complex_literal(self.names(), "array<string>"),
            (array_position(self.flags(), 1) - 1).cast("int"),
        )

    def prepare(self, orders: DataFrame) -> DataFrame:
        if not self.names():
            return orders
        # Prefix non-null values with "=" so the empty string can serve as the null sentinel.
        terms = [
            "" if category is None else f"={category}" for category in self.categories
        ]
        term = coalesce(concat(lit("="), col(self.column)), lit(""))
        encoder = CountVectorizerModel.from_vocabulary(
            terms, inputCol="_category", outputCol=f"_{self.column}_flags"
        )
        return encoder.transform(orders.withColumn("_category", array(term))).drop(
            "_category"
        )

    def columns(self) -> dict[str, Column]:
        return (
            {f"{self.column}_flags": col(f"_{self.column}_flags")}
            if self.names()
            else {}
        )


@dataclass(frozen=True)
class ModalItem(Extractor):
    """One-hot encode an order's most frequent item, if it is among the ``top`` most ordered training items."""

    top: int = TOP_ITEMS
    items: list[str] | None = None

    def fit(self, train_df: DataFrame) -> Self:
        return replace(
            self,
            items=[
                row.item for row in sorted(get_top_items(train_df, self.top).collect())
            ],
        )

    def names(self) -> list[str]:
        return [f"modal_item_{item}" for item in self.learnt(self.items)]

    def prepare(self, orders: DataFrame) -> DataFrame:
        return orders.select(
            "*", inline(array(modal_item("items"))).alias("modal_item", "modal_count")
        )

    def flags(self) -> Column:
        return one_hot(col("modal_item"), self.learnt(self.items))

    def columns(self) -> dict[str, Column]:
        return (
            {"modal_item_flags": array_to_vector(self.flags())} if self.names() else {}
        )
