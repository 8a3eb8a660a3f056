"""Synthetic documents and pure Python reference helpers for text processing."""

import random
import re
import string
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from prepcast.llm.ragged import RaggedArray
from prepcast.llm.tokens import resolve_tokenizer_path
from prepcast.sources.tables import create_small_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row variant host key keys class_id kept keep_id text_sha256 new_text n_words start starts cut ids id count "
    "score _place a.b"
).split()

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def random_text(n_words: int, seed: object) -> str:
    """Generate a text of random words that are unlikely to repeat."""
    rng = random.Random(str(seed))
    letters = string.ascii_lowercase + "é"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], seed: object) -> str:
    words = text.split()
    for position in positions:
        words[position] = random_text(1, (seed, position))
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "one"),
    (5, "ONE"),
    (
        6,
        "İstanbul ΟΔΟΣ e\u0301 no\u00a0break\u00a0  wide\u3000 日本語 😀 \x00 it's <|endoftext|> 1234\r\n",
    ),
    (7, random_text(30_000, "long")),
    (8, "again " * 3_000),
    (9, "字" * 5_000),
    (10, random_text(80, "repeated row")),
    (10, random_text(80, "repeated row")),
    (11, random_text(70, "one id")),
    (11, random_text(90, "two texts")),
    (None, random_text(60, "no id")),
    (-(2**63), random_text(60, "lowest id")),
    (2**63 - 1, random_text(60, "highest id")),
]

EDGE_CASE_ROWS_WITH_ID = [
    (doc_id, text) for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, source]) tuples, with a null lang and CONFLICTING_COLUMNS added."""
    full_rows = [
        (doc_id, text, None, *(source or [None]), text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    df = create_small_df(spark, full_rows, SCHEMA).repartition(partitions)
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def read_document_rows(data_dir: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def as_bytes(texts: Iterable[str]) -> RaggedArray:
    return RaggedArray.from_arrow(pa.array(texts, pa.string()))


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids
