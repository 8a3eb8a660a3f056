"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except the
last preserves its input columns and updates ``n_chars`` when the text changes.

All stages treat null text as empty, drop rows with a null ``doc_id``, accept extra columns with any name,
and return an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from prepcast.llm.exact_dedup import drop_exact_duplicates
from prepcast.llm.near_dedup import drop_near_duplicates
from prepcast.llm.packing import pack_documents, write_buckets
from prepcast.llm.passage_dedup import remove_repeated_passages
from prepcast.llm.quality_rules import keep_good_documents
from prepcast.llm.queries import WORD_END_ID, WORD_TOKENIZER
from prepcast.llm.tokens import resolve_tokenizer_path
from prepcast.session import build_session
from prepcast.sources.scratch import cleanup_scratch_dir, stored_step
from prepcast.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop empty, short, repetitive or boilerplate-heavy documents. Keep duplicates."""
    return keep_good_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the row with the largest ID."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence. Drop documents left empty."""
    return remove_repeated_passages(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and split it into sequences with power-of-two lengths, up to 2,048."""
    return pack_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER), WORD_END_ID)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("passage_dedup", passage_dedup),
    ("packing", packing),
]


@stored_step
def _apply_stage(
    docs: DataFrame, stage: Callable[..., DataFrame], sf_dir: str
) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = _apply_stage(df, stage, sf_dir)
    return df


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--tables",
        required=True,
        metavar="PATH",
        help="the folder that holds documents.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="PATH",
        help="a new folder for the sequences, by length",
    )
    options = parser.parse_args()
    with build_session() as spark:
        try:
            write_buckets(run(spark, options.tables), options.output)
        finally:
            cleanup_scratch_dir(spark)


if __name__ == "__main__":
    main()
