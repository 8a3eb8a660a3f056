"""Column expressions for an order's array of item names, where repeated names represent quantity."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    transform,
    when,
)

from prepcast.functions.strict_json import parse_string_array
from prepcast.functions.values import build_struct, reused

# Placeholder for null elements in an item array.
NULL_ITEM = "None"

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
WORD_PATTERN = r"\P{IsWhite_Space}+"

_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{N}]"
# Captures two tokens but consumes only one, so that bigrams overlap.
_BIGRAM_PATTERN = r"\G(?=([^ ]++ [^ ]++))[^ ]++ "


def items_from_array(names: Column) -> Column:
    """Cast item names to strings, replacing null elements with ``NULL_ITEM`` and a null array with an empty one."""
    filled = transform(
        names, lambda name: coalesce(name.cast("string"), lit(NULL_ITEM))
    )
    return coalesce(filled, array().cast("array<string>"))


def items_from_text(text: Column) -> Column:
    """Parse item names from a JSON array, returning an empty array for any other input."""
    return items_from_array(parse_string_array(text))


def distinct_item_count(items: Column | str) -> Column:
    return size(array_distinct(items))


def word_count(items: Column | str) -> Column:
    """Count the whitespace-delimited words across an order's item names."""
    return regexp_count(array_join(items, " "), lit(WORD_PATTERN))


def item_text(items: Column | str) -> Column:
    """Concatenate an order's item names into one lowercase string."""
    return lower(array_join(items, " "))


@reused
def token_text(items: str) -> Column:
    """Replace non-ASCII characters other than letters and digits with spaces, preserving the order's tokens."""
    return regexp_replace(item_text(items), _NON_ASCII_SEPARATOR_PATTERN, " ")


def item_tokens(items: Column | str) -> Column:
    """Extract tokens of two or more letters, digits or underscores from an order's text."""
    return regexp_extract_all(item_text(items), lit(TOKEN_PATTERN), 0)


@reused
def item_terms(items: str) -> Column:
    """Return an order's unigrams followed by its bigrams, including bigrams that span item boundaries."""
    tokens = item_tokens(items)
    return concat(
        tokens, regexp_extract_all(array_join(tokens, " "), lit(_BIGRAM_PATTERN), 1)
    )


def modal_item(items: Column | str) -> Column:
    """Return a struct of the most frequent ``item`` and its ``count``, breaking ties by ascending name.

    Uses a single pass over the sorted array, so the sort dominates the cost even for very large orders.
    """

    def update_mode(acc: Column, name: Column) -> Column:
        count = when(name == acc["run"]["item"], acc["run"]["count"] + 1).otherwise(1)
        run = build_struct(item=name, count=count)
        return build_struct(
            run=run, best=when(count > acc["best"]["count"], run).otherwise(acc["best"])
        )

    empty_run = build_struct(item=lit(None).cast("string"), count=lit(0))
    return aggregate(
        sort_array(items),
        build_struct(run=empty_run, best=empty_run),
        update_mode,
        lambda acc: acc["best"],
    )
