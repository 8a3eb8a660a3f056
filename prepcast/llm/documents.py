"""Helpers that corpus operators use to normalize a document table and restore its original columns.

Rows with a null ``doc_id`` cannot be referenced and are dropped. Null text is treated as empty. Extra columns are
either not selected or packed into a single struct, so their names never collide with an operator's own columns.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Join key for per-text findings. The variant distinguishes different texts that share a doc_id.
TEXT_KEY = ["doc_id", "variant"]


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, followed by ``extra_cols``."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text.alias("text"), *extra_cols
    )


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Like ``select_texts``, but include all ``TEXT_KEY`` columns."""
    return select_texts(docs, *extra_cols).withColumn("variant", xxhash64("text"))


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct for ``restore_rows`` to unpack."""
    return struct("*").alias("row")


def restore_rows(df: DataFrame, new_text: Column | None = None) -> DataFrame:
    """Unpack the original columns. A non-null ``new_text`` replaces ``text`` and updates ``n_chars`` if present."""
    row = col("row")
    if new_text is not None:
        df = df.select("row", new_text.alias("new_text"))
        row = row.withField("text", coalesce("new_text", "row.text"))
        types = {field.name: field.dataType for field in df.schema["row"].dataType}
        if "n_chars" in types:
            row = row.withField(
                "n_chars",
                coalesce(length("new_text").cast(types["n_chars"]), "row.n_chars"),
            )
    return df.select(row.alias("row")).select("row.*")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def in_fold(fold: int, n_folds: int = 5) -> Column:
    """Return whether a document belongs to ``fold``, based on the CRC32 of its id as a decimal string."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold
