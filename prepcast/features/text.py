"""TF-IDF features for the unigrams and bigrams in item names."""

import math
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, arrow_udf, col, desc, inline

from prepcast.config import MAX_DOC_FRACTION, MAX_TERMS, MIN_DOC_COUNT
from prepcast.features.extractor import Extractor
from prepcast.features.term_arrays import (
    COUNTS_SCHEMA,
    count_in_batches,
    compute_tfidf_vectors,
)
from prepcast.functions.items import item_terms, token_text
from prepcast.functions.values import complex_literal
from prepcast.functions.vectors import stored_positions, stored_values
from prepcast.sources.tables import create_small_df

VOCABULARY_SCHEMA = "term STRING, position INT, feature STRING, term_count BIGINT, doc_count BIGINT, idf DOUBLE"


def count_terms(orders: DataFrame) -> DataFrame:
    """Return each term's total count and document frequency, treating each order as a document."""
    counts = orders.select(token_text("items").alias("text")).mapInArrow(
        count_in_batches, COUNTS_SCHEMA
    )
    totals = (F.sum(name).alias(name) for name in ("term_count", "doc_count"))
    return counts.filter(col("doc_count") > 0).groupBy("term").agg(*totals)


@dataclass(frozen=True)
class ItemTfidf(Extractor):
    """Extracts an L2-normalised TF-IDF vector with one weight per vocabulary term.

    The vocabulary contains the ``max_terms`` most frequent terms among those that occur in at least ``min_orders``
    orders and at most a ``max_share`` fraction of orders. It may be empty. Once fitted, extraction needs no shuffle.
    """

    max_terms: int = MAX_TERMS
    min_orders: int = MIN_DOC_COUNT
    max_share: float = MAX_DOC_FRACTION
    vocabulary: list[dict] | None = None

    def fit(self, train: DataFrame) -> Self:
        # Spark ML's estimators do not break ties deterministically and use a different IDF formula.
        n_orders = train.count()
        top_terms = (
            count_terms(train)
            .filter(
                col("doc_count").between(self.min_orders, self.max_share * n_orders)
            )
            .orderBy(desc("term_count"), "term")
            .take(self.max_terms)
        )
        vocabulary = [
            {**row.asDict(), "idf": math.log((1 + n_orders) / (1 + row.doc_count)) + 1}
            for row in sorted(top_terms)
        ]
        return replace(self, vocabulary=vocabulary)

    def _listed(self, field: str) -> list:
        return [entry[field] for entry in self.learnt(self.vocabulary)]

    def names(self) -> list[str]:
        return [f"tfidf_{term}" for term in self._listed("term")]

    def prepare(self, orders: DataFrame) -> DataFrame:
        if not self.names():
            return orders
        vocabulary = self._listed("term")
        idf = self._listed("idf")

        @arrow_udf(VectorUDT())
        def compute_tfidf(texts: pa.Array) -> pa.Array:
            return compute_tfidf_vectors(texts, vocabulary, idf)

        return orders.withColumn("_weights", compute_tfidf(token_text("items")))

    def _with_counts(self, orders: DataFrame) -> DataFrame:
        """Compute the same weights as ``prepare`` in separate stages, exposing the intermediate ``_counts`` column."""
        stages = [
            CountVectorizerModel.from_vocabulary(
                self._listed("term"), inputCol="_terms", outputCol="_counts"
            ),
            ElementwiseProduct(
                scalingVec=Vectors.dense(self._listed("idf")),
                inputCol="_counts",
                outputCol="_tf_idf",
            ),
            Normalizer(inputCol="_tf_idf", outputCol="_weights"),
        ]
        return PipelineModel(stages).transform(
            orders.withColumn("_terms", item_terms("items"))
        )

    def columns(self) -> dict[str, Column]:
        return {"tfidf": col("_weights")} if self.names() else {}

    def vocabulary_table(self, spark: SparkSession) -> DataFrame:
        entries = enumerate(zip(self.names(), self.vocabulary))
        rows = [
            {**entry, "position": position, "feature": name}
            for position, (name, entry) in entries
        ]
        return create_small_df(spark, rows, VOCABULARY_SCHEMA)

    def weights(self, orders: DataFrame) -> DataFrame:
        """Return one row for each vocabulary term in each order, with its ``term_count`` and ``weight``."""
        if not self.names():
            return create_small_df(
                orders.sparkSession,
                [],
                "order_id STRING, term STRING, term_count INT, weight DOUBLE",
            )
        entries = arrays_zip(
            stored_positions("_counts"),
            stored_values("_counts"),
            stored_values("_weights"),
        )
        term = complex_literal(self._listed("term"), "array<string>")[col("position")]
        return (
            self._with_counts(orders)
            .select("order_id", inline(entries).alias("position", "count", "weight"))
            .select(
                "order_id",
                term.alias("term"),
                col("count").cast("int").alias("term_count"),
                "weight",
            )
        )
