"""Queries that run each corpus operator with production settings on a directory's full ``documents`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, lit, sha2, size

from prepcast.llm.chunk_encoding import encode_documents
from prepcast.llm.compression_classifier import fit_compression_classifier
from prepcast.llm.documents import in_fold
from prepcast.llm.exact_dedup import find_exact_duplicates
from prepcast.llm.language_model import fit_language_model
from prepcast.llm.near_dedup import find_near_duplicates
from prepcast.llm.packing import pack_documents
from prepcast.llm.passage_dedup import find_repeated_passages
from prepcast.llm.quality_rules import evaluate_document_quality
from prepcast.llm.token_store import write_token_store
from prepcast.llm.tokens import resolve_tokenizer_path
from prepcast.sources.scratch import new_scratch_dir
from prepcast.sources.tables import read_table

# Tokenizer files and their end-of-document token ids.
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 2

GOOD_SCORE_THRESHOLD = 0.3


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the retained representative."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's previously seen passages of 50 or more words, and its text with them removed."""
    return find_repeated_passages(read_table(spark, data_dir, "documents"))


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER),
        decode=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate removal counts and pass/fail flags."""
    return evaluate_document_quality(read_table(spark, data_dir, "documents")).drop(
        "text"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    columns = (
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return model.score(docs).select(*columns)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the labels from four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0)
    classifier = fit_compression_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= GOOD_SCORE_THRESHOLD).cast("int")
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read each back through the index, and return its offset and checksum."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_scratch_dir(spark, "tokens")
    store = write_token_store(
        docs, folder, resolve_tokenizer_path(BYTE_TOKENIZER), BYTE_END_ID
    )
    return store.read_all(spark).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunks of every document, each of which fills one training sequence."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), WORD_END_ID
    ).drop("ids")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the group's retained representative."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))
