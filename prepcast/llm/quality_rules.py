"""Quality rules in Spark SQL: per-text metrics and per-host boilerplate line removal.

Lines are compared after lowercasing, replacing each run of digits with 0 and normalising whitespace. A line that
appears in too many of a host's documents is boilerplate and is removed from all of them. A document is rejected if
its original text is too short or repetitive, or if too little remains after boilerplate removal.

Identical texts, including duplicate rows, count as one document: removing them is left to deduplication, and all
their lines could otherwise be flagged as boilerplate. Each still gets an output row. Null hosts are grouped as one
host. A null or empty text has no words and is rejected. Rows with a null id are dropped, and an empty input gives an
empty result. Processing a text takes at most O(n log n) time in its word count.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    inline_outer,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from prepcast.functions.values import let
from prepcast.llm.documents import (
    TEXT_KEY,
    WORD_PATTERN,
    select_keyed_texts,
    restore_rows,
    pack_row,
)
from prepcast.llm.findings import join_findings
from prepcast.operators.lookups import LookupTable
from prepcast.sources.scratch import materialize, stored_step

SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    host_column: str = "source"
    # Base checks on the original text: minimum word count and maximum percentage of words in repeated trigrams.
    min_words: int = 50
    max_repeat_percent: int = 50
    # A line is boilerplate if it appears in more than this many of a host's documents.
    max_line_documents: int = 10
    # Short lines can recur by chance, so they must also exceed a fraction of the host's documents.
    short_line_words: int = 3
    max_short_line_share: float = 0.02
    # Minimum count and percentage of words that must remain if boilerplate is removed from a document.
    min_words_left: int = 25
    min_percent_left: int = 30


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Sorting by hash makes duplicate trigrams adjacent."""

    def hash_trigram(pos: Column) -> Column:
        return struct(
            xxhash64(words[pos], words[pos + 1], words[pos + 2]).alias("hash"),
            pos.alias("at"),
        )

    def count_covered_words(trigrams: Column) -> Column:
        dup_indices = F.filter(
            sequence(lit(1), size(trigrams) - 1),
            lambda i: trigrams[i].hash == trigrams[i - 1].hash,
        )
        starts = array_distinct(
            flatten(
                transform(
                    dup_indices, lambda i: array(trigrams[i - 1].at, trigrams[i].at)
                )
            )
        )
        return size(
            array_distinct(
                flatten(transform(starts, lambda pos: array(pos, pos + 1, pos + 2)))
            )
        )

    trigrams = sort_array(transform(sequence(lit(0), size(words) - 3), hash_trigram))
    return when(size(words) > 3, let(trigrams, count_covered_words)).otherwise(0)


def _compute_text_metrics(text: Column) -> Column:
    """Return the text metrics as an array containing a single struct.

    Exploding the array prevents downstream filters from recomputing the metrics for every reference.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeat_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return transform(array(_extract_words(text)), build_metrics)


def _hash_lines(texts: DataFrame) -> DataFrame:
    normalised = regexp_replace(lower("text"), "[0-9]+", "0")
    return (
        texts.select(
            *TEXT_KEY,
            "host",
            posexplode(split(normalised, "\n")).alias("line_no", "line")
        )
        .filter(col("line").rlike(WORD_PATTERN))
        .withColumn("words", _extract_words(col("line")))
        .select(
            *TEXT_KEY,
            "host",
            "line_no",
            xxhash64("words").alias("line"),
            size("words").alias("line_words")
        )
    )


def _find_boilerplate(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the lines that exceed the frequency thresholds for each host, with their document counts."""
    host_counts = materialize(
        lines.groupBy("host").agg(count_distinct("variant").alias("host_documents"))
    )
    frequent_lines = (
        lines.groupBy("host", "line", "line_words")
        .agg(count_distinct("variant").alias("documents"))
        .filter(col("documents") > rules.max_line_documents)
    )
    exceeds_host_share = col("documents") > rules.max_short_line_share * col(
        "host_documents"
    )
    return (
        LookupTable(host_counts, ["host"], "host_documents")
        .attach(frequent_lines, salt_by=["line"])
        .filter((col("line_words") > rules.short_line_words) | exceeds_host_share)
        .select("host", "line", "documents")
    )


@stored_step
def _find_lines_to_remove(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate line numbers and their total word count for each text that has boilerplate."""
    lines = materialize(_hash_lines(texts))
    boilerplate = LookupTable(
        materialize(_find_boilerplate(lines, rules)), ["host", "line"], "documents"
    )
    word_count = aggregate(
        "found.line_words", lit(0).cast("long"), lambda total, count: total + count
    )
    return (
        boilerplate.attach(lines, salt_by=["doc_id"], how="inner")
        .groupBy(*TEXT_KEY, "host")
        .agg(collect_set(struct("line_no", "line_words")).alias("found"))
        .select(
            *TEXT_KEY,
            "host",
            col("found.line_no").alias("removed_lines"),
            word_count.alias("removed_words")
        )
    )


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, *extra_columns: Column
) -> DataFrame:
    texts = select_keyed_texts(
        docs,
        xxhash64(col(rules.host_column).cast("string")).alias("host"),
        *extra_columns
    )
    removals = _find_lines_to_remove(texts, rules)
    joined = join_findings(
        texts, removals, [*TEXT_KEY, "host"], "left", 16 + 4 * size("removed_lines")
    )

    def remove_boilerplate(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), "removed_lines"
        )
        return concat_ws(
            "\n", transform(retained_indices, lambda line_no: lines[line_no])
        )

    n_words = col("n_words")
    n_removed = coalesce("removed_words", lit(0))
    n_remaining = n_words - n_removed
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_few_remaining = (n_removed > 0) & (
        (n_remaining < rules.min_words_left)
        | (100 * n_remaining < rules.min_percent_left * n_words)
    )
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & ~too_few_remaining,
        "n_removed_lines": coalesce(array_size("removed_lines"), lit(0)).cast("long"),
        "n_removed_words": n_removed,
        "new_text": when(n_removed > 0, let(split("text", "\n"), remove_boilerplate)),
    }
    return (
        joined.select("*", inline_outer(_compute_text_metrics(col("text"))))
        .withColumns(result_columns)
        .drop("variant", "host", "removed_lines", "removed_words")
    )


def evaluate_document_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's quality metrics, pass/fail flags and ``text`` with boilerplate removed.

    Metrics are computed on the original text: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier line) and ``n_repeat_words``. They determine ``base_failed``. ``kept``
    also requires enough words to remain after removing the boilerplate counted in ``n_removed_lines`` and
    ``n_removed_words``. See the module docstring for edge cases.
    """
    evaluated = _apply_quality_rules(docs, rules).withColumn(
        "new_text", coalesce("new_text", "text")
    )
    return evaluated.drop("text").withColumnRenamed("new_text", "text")


def keep_good_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass the quality rules, with all columns preserved and boilerplate lines removed."""
    return restore_rows(
        _apply_quality_rules(docs, rules, pack_row()).filter("kept"), col("new_text")
    )
