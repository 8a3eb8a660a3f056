"""Join per-text results (findings) back to the corpus while avoiding a shuffle of unmatched texts.

A findings table grows with the corpus, so it is broadcast only if its estimated size is small. Otherwise a
bounded-size Bloom filter selects the texts that enter the shuffle join. The join resolves any false positives, so
table size affects only the query plan, never the result.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    floor,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from prepcast.operators.lookups import BROADCAST_LIMIT_BYTES
from prepcast.sources.scratch import materialize

FILTER_LIMIT_BITS = 2**28

_ROW_BYTES = 48
# 16 bits per key gives a false positive rate of about 0.5%. Below 2 bits per key, most unmatched texts would pass.
_BITS_PER_KEY, _LEAST_BITS_PER_KEY = 16, 2
# Each key sets four bits in one 64-bit word, each selected by six bits of the key's hash.
_PROBE_SHIFTS, _WORD_SHIFT = (0, 6, 12, 18), 24
_WORDS_PER_BLOCK = 512


class PrefilterResult(NamedTuple):
    """Texts split into ``suspects``, which may have a finding, and ``others``, which are guaranteed to have none."""

    suspects: DataFrame
    others: DataFrame


def _split_by_bloom_filter(
    texts: DataFrame, findings: DataFrame, keys: Sequence[str], n_bits: int
) -> PrefilterResult:
    n_words = math.ceil(n_bits / 64)
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    word_index = shiftrightunsigned(key_hash, _WORD_SHIFT) % n_words
    bit_positions = (
        (shiftrightunsigned(key_hash, shift) % 64).cast("int")
        for shift in _PROBE_SHIFTS
    )
    mask = reduce(
        lambda acc, pos: acc.bitwiseOR(call_function("shiftleft", one, pos)),
        bit_positions,
        lit(0),
    )
    blocks = materialize(
        findings.select(word_index.alias("word"), mask.alias("bits"))
        .union(texts.sparkSession.range(n_words).select("id", lit(0)))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(floor(col("word") / _WORDS_PER_BLOCK).alias("_block"))
        .agg(sort_array(collect_list(struct("word", "bits")))["bits"].alias("_words"))
    )
    probed = texts.join(
        broadcast(blocks), floor(word_index / _WORDS_PER_BLOCK) == col("_block")
    )
    might_match = (
        col("_words")[(word_index % _WORDS_PER_BLOCK).cast("int")].bitwiseAND(mask)
        == mask
    )
    return PrefilterResult(
        *(
            probed.filter(cond).drop(*blocks.columns)
            for cond in (might_match, ~might_match)
        )
    )


def prefilter_texts(
    texts: DataFrame, findings: DataFrame, keys: list[str]
) -> PrefilterResult:
    """Split texts into join candidates and definite non-matches without shuffling them.

    ``findings`` must be materialized and have the same ``keys`` with the same types. If there are too many findings
    for the largest Bloom filter to be selective, all texts are candidates.
    """
    n_keys = findings.count()
    if n_keys * _ROW_BYTES <= BROADCAST_LIMIT_BYTES:
        finding_keys = broadcast(findings.select(*keys))
        return PrefilterResult(
            texts.join(finding_keys, keys, "left_semi"),
            texts.join(finding_keys, keys, "left_anti"),
        )
    if n_keys * _LEAST_BITS_PER_KEY > FILTER_LIMIT_BITS:
        return PrefilterResult(texts, texts.filter(lit(False)))
    return _split_by_bloom_filter(
        texts, findings, keys, min(n_keys * _BITS_PER_KEY, FILTER_LIMIT_BITS)
    )


def join_findings(
    texts: DataFrame,
    findings: DataFrame,
    keys: list[str],
    how: Literal["inner", "left"],
    array_bytes: Column | int = 0,
) -> DataFrame:
    """Join ``texts`` to materialized ``findings`` on ``keys``. ``array_bytes`` is the size of one finding's arrays.

    Semi joins are not supported because Spark would push the join below the filter and shuffle all texts.
    """
    estimated_bytes = (
        findings.agg(F.sum(lit(array_bytes).cast("long") + _ROW_BYTES)).first()[0] or 0
    )
    if estimated_bytes <= BROADCAST_LIMIT_BYTES:
        return texts.join(broadcast(findings), keys, how)
    candidates, unmatched = prefilter_texts(texts, findings, keys)
    joined = candidates.join(findings, keys, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )
