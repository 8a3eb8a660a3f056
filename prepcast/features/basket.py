"""Basket features: order size, item diversity and keyword matches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, length, lower, size, transform

from prepcast.config import KEYWORDS
from prepcast.features.extractor import Extractor
from prepcast.functions.items import distinct_item_count, word_count
from prepcast.functions.values import flag, ratio_or_zero, reused


@dataclass(frozen=True)
class BasketComplexity(Extractor):
    """Item count, diversity and name length features. All are 0 for an empty basket."""

    @reused
    def columns(self) -> dict[str, Column]:
        n_items = size("items")
        n_distinct = distinct_item_count("items")
        total_length = length(array_join("items", "")).cast("long")
        return {
            "num_items": n_items,
            "total_item_name_length": total_length,
            "avg_item_name_length": ratio_or_zero(total_length, n_items),
            "unique_item_count": n_distinct,
            "item_diversity_score": ratio_or_zero(n_distinct, n_items),
            "avg_words_per_item": ratio_or_zero(word_count("items"), n_items),
        }


@dataclass(frozen=True)
class KeywordFeatures(Extractor):
    """An indicator and a matching item count for each keyword, using case-insensitive substring matching."""

    keywords: Sequence[str] = KEYWORDS

    def columns(self) -> dict[str, Column]:
        lowercase_items = transform("items", lower)

        def count_matching_items(keyword: str) -> Column:
            return size(
                F.filter(lowercase_items, lambda name: name.contains(keyword.lower()))
            )

        counts = {keyword: count_matching_items(keyword) for keyword in self.keywords}
        return {
            **{f"has_{keyword}": flag(count > 0) for keyword, count in counts.items()},
            **{f"n_{keyword}": count for keyword, count in counts.items()},
        }
