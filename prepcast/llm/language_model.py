"""Document scoring with a GRU language model trained on the corpus.

Tokens are ASCII-lowercased words plus one end token per text. Every training token is counted and trained on once.
The network predicts the most frequent words individually and maps all others to a single "rare" token, whose
probability is distributed by smoothed word count, with a pseudocount of 0.5 for unknown words. A smoothed unigram
model serves as the baseline.

The word count table grows with the corpus, so only a fixed number of the most frequent words are broadcast. The
rest contain no hot keys and are looked up with a join. Words are identified by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from itertools import pairwise
from math import log, log10
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    xxhash64,
)

from prepcast.llm.documents import select_texts
from prepcast.llm.gru import END, GruNetwork, GruTrainer
from prepcast.llm.ragged import RaggedArray, lengths_to_offsets, iter_text_blocks
from prepcast.llm.words import hash_words
from prepcast.sources.folders import Folder
from prepcast.sources.scratch import materialize, materialize_with_id

_RARE, _FIRST_WORD = END + 1, END + 2
_SMOOTHING = 0.5
_WEIGHTS_PER_SLICE = 2**12
_METADATA_FILE = "language_model.json"


@dataclass(frozen=True)
class LanguageModelSettings:
    # The vocabulary has side * side tokens, grouped into ``side`` classes by frequency.
    side: int = 64
    hidden: int = 16
    # Number of steps for truncated backpropagation through time.
    window: int = 16
    learning_rate: float = 0.02
    # Cumulative fractions of the training documents after which the per-task weights are averaged.
    averaged_after: tuple[float, ...] = (1 / 16, 1 / 4, 1)
    # Number of word counts to broadcast. Does not affect scores.
    broadcast_words: int = 2**18
    seed: int = 42


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            words = np.concatenate(
                [
                    hash_words(data, fold_case=True).values
                    for _, data in iter_text_blocks([batch])
                ]
            )
            unique_words, counts = np.unique_counts(words.view(np.int64))
            yield pa.record_batch({"word": unique_words, "count": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word long, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class _FrequentWords:
    """The top words and their counts, by descending count. The first ``listed`` are in the network's vocabulary."""

    words: np.ndarray
    counts: np.ndarray
    listed: int

    @classmethod
    def of(cls, counts: DataFrame, settings: LanguageModelSettings) -> Self:
        max_vocab_words = settings.side**2 - _FIRST_WORD
        top_k = max(settings.broadcast_words, max_vocab_words)
        # Filter by a minimum count first to avoid every task sending its local top-k words to a single task.
        histogram = (
            counts.groupBy("count")
            .agg(count("*").alias("words"))
            .orderBy(desc("count"))
            .limit(top_k)
        )
        frequencies, n_words = (
            column.to_numpy() for column in histogram.toArrow().columns
        )
        cum_words = np.cumsum(n_words)
        cutoff_index = max(
            np.searchsorted(cum_words, max_vocab_words),
            np.searchsorted(cum_words, top_k, "right") - 1,
        )
        min_count = (
            int(frequencies[cutoff_index]) if cutoff_index < len(frequencies) else 0
        )
        top_words = (
            counts.where(col("count") >= min_count)
            .orderBy(desc("count"), "word")
            .limit(top_k)
            .toArrow()
        )
        return cls(
            top_words["word"].to_numpy(),
            top_words["count"].to_numpy(),
            min(max_vocab_words, len(top_words)),
        )


def _ranks_to_token_ids(ranks: RaggedArray, n_vocab_words: int) -> RaggedArray:
    """Map word frequency ranks (-1 if unranked) to token ids and append an end token to each text."""
    in_vocab = (ranks.values >= 0) & (ranks.values < n_vocab_words)
    ids = np.where(in_vocab, ranks.values + _FIRST_WORD, _RARE).astype(np.int32)
    return RaggedArray(ids, ranks.offsets).ended_with(END)


def _iter_word_rank_blocks(
    batch: pa.RecordBatch, index: pd.Index
) -> Iterator[tuple[np.ndarray, RaggedArray]]:
    """Yield the word hashes and their positions in ``index`` for each block of the batch."""
    for _, data in iter_text_blocks([batch]):
        words = hash_words(data, fold_case=True)
        yield words.values.view(np.int64), RaggedArray(
            index.get_indexer(words.values.view(np.int64)), words.offsets
        )


def _train_and_average(
    texts: DataFrame,
    vocab: np.ndarray,
    initial_network: GruNetwork,
    settings: LanguageModelSettings,
) -> GruNetwork:
    """Train one model replica per partition and average the replicas, weighted by token count.

    Weights are aggregated per slice on the executors, so only their mean is collected to the driver.
    """
    init_weights = initial_network.weights

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = GruNetwork(settings.side, settings.hidden, init_weights.copy())
        index = pd.Index(vocab)
        n_tokens = 0
        trainer = GruTrainer(network, settings.window, settings.learning_rate)
        for batch in filter(len, batches):
            ids = np.concatenate(
                [
                    _ranks_to_token_ids(ranks, len(vocab)).values
                    for _, ranks in _iter_word_rank_blocks(batch, index)
                ]
            )
            trainer.learn(ids)
            n_tokens += len(ids)
        if n_tokens:
            offsets = np.append(
                np.arange(0, len(init_weights), _WEIGHTS_PER_SLICE), len(init_weights)
            )
            weights = RaggedArray(network.weights, offsets).to_binary("<f4")
            yield pa.record_batch(
                {
                    "start": offsets[:-1],
                    "tokens": np.full(len(weights), n_tokens),
                    "weights": weights,
                }
            )

    def average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n_tokens = 0.0, 0
        for batch in batches:
            weights = (
                RaggedArray.from_arrow(batch["weights"])
                .view("<f4")
                .values.reshape(len(batch), -1)
            )
            total = total + batch["tokens"].to_numpy() @ weights
            n_tokens = n_tokens + batch["tokens"].to_numpy().sum()
        yield pa.record_batch(
            {
                "start": batch["start"][:1],
                "weights": [(total / n_tokens).astype("<f4").tobytes()],
            }
        )

    replica_weights = texts.select("text").mapInArrow(
        train_partition, "start long, tokens long, weights binary"
    )
    slices = sorted(
        replica_weights.groupBy("start")
        .applyInArrow(average_weights, "start long, weights binary")
        .collect()
    )
    if not slices:
        return initial_network
    return GruNetwork(
        settings.side,
        settings.hidden,
        np.frombuffer(b"".join(row.weights for row in slices), "<f4"),
    )


@dataclass(frozen=True)
class LanguageModel:
    settings: LanguageModelSettings
    counts: DataFrame
    frequent: _FrequentWords
    network: GruNetwork
    n_texts: int
    n_words: int
    n_distinct_words: int

    @classmethod
    def untrained(
        cls, counts: DataFrame, n_texts: int, settings: LanguageModelSettings
    ) -> Self:
        """Initialize a model from a materialized word count table, without training the network."""
        n_words, n_distinct = counts.agg(F.sum("count"), count("*")).fillna(0).first()
        frequent = _FrequentWords.of(counts, settings)
        token_counts = np.zeros(settings.side**2)
        vocab_counts = frequent.counts[: frequent.listed]
        token_counts[[END, _RARE]] = (
            n_texts + _SMOOTHING,
            n_words - vocab_counts.sum() + _SMOOTHING,
        )
        token_counts[_FIRST_WORD : _FIRST_WORD + frequent.listed] = vocab_counts
        network = GruNetwork.from_counts(
            token_counts, settings.side, settings.hidden, settings.seed
        )
        return cls(settings, counts, frequent, network, n_texts, n_words, n_distinct)

    @property
    def train_tokens(self) -> int:
        return self.n_words + self.n_texts

    def save_to(self, folder: Folder) -> None:
        """Save the model to a new folder."""
        (folder / "counts").write_table(self.counts)
        weights = self.network.weights.tolist()
        folder.write_json(
            _METADATA_FILE,
            {
                "settings": asdict(self.settings),
                "n_texts": self.n_texts,
                "weights": weights,
            },
        )

    @classmethod
    def load_from(cls, folder: Folder) -> Self:
        metadata = folder.read_json(_METADATA_FILE)
        counts = (folder / "counts").read_table()
        model = cls.untrained(
            counts, metadata["n_texts"], LanguageModelSettings(**metadata["settings"])
        )
        model.network.weights[:] = metadata["weights"]
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities for each row.

        ``score`` comes from the network, whose hidden state is carried through the full text regardless of length.
        ``base_score`` assigns each token probability (c + 0.5) / (N + 0.5 * (V + 1)), where c is its count among N
        training tokens, V of them distinct. A null or empty text is scored as a single end token. Duplicate rows are
        preserved. Rows with a null id are dropped, other columns are ignored, and empty input returns an empty result.
        """
        partial_scores = materialize_with_id(
            self._score_locally(select_texts(docs)), "row_id"
        )
        corrections = (
            partial_scores.select("row_id", explode("others").alias("word"))
            .join(self.counts, "word")
            .groupBy("row_id")
            .agg(
                count("*").alias("found"),
                F.sum(F.log10(col("count") / _SMOOTHING + 1)).alias("gain"),
            )
        )
        n_distinct_tokens = self.n_distinct_words + (self.n_texts > 0)
        n_rare_words = self.n_words - int(
            self.frequent.counts[: self.frequent.listed].sum()
        )
        n_distinct_rare = self.n_distinct_words - self.frequent.listed
        base_log_norm = log10(self.train_tokens + _SMOOTHING * (n_distinct_tokens + 1))
        rare_log_norm = log10(n_rare_words + _SMOOTHING * (n_distinct_rare + 1))
        gain = coalesce("gain", lit(0.0))
        return partial_scores.join(corrections, "row_id", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + coalesce("found", lit(0))).alias("n_known"),
            (col("all_logs") + gain - col("n_tokens") * base_log_norm).alias(
                "base_score"
            ),
            (
                col("network_log")
                + col("rare_logs")
                + gain
                - col("n_rare") * rare_log_norm
            ).alias("score"),
        )

    def _score_locally(self, texts: DataFrame) -> DataFrame:
        """Compute partial scores per text. Non-broadcast words are treated as unknown and returned in ``others``."""
        side = self.network.side
        hidden = self.network.hidden
        n_vocab_words = self.frequent.listed
        n_texts = self.n_texts
        log_counts = np.log10(np.append(self.frequent.counts, 0) + _SMOOTHING)
        model_bc = texts.sparkSession.sparkContext.broadcast(
            (self.network.weights, self.frequent.words, log_counts)
        )

        def sum_counts(
            words: np.ndarray, ranks: RaggedArray, log_counts: np.ndarray
        ) -> pa.RecordBatch:
            word_log_counts = log_counts[ranks.values]
            is_unranked = ranks.values < 0
            is_rare = is_unranked | (ranks.values >= n_vocab_words)
            n_unranked = ranks.sum_by_row(is_unranked)
            return pa.record_batch(
                {
                    "n_tokens": ranks.lengths + 1,
                    "n_known": ranks.lengths - n_unranked + (n_texts > 0),
                    "n_rare": ranks.sum_by_row(is_rare),
                    "all_logs": ranks.sum_by_row(word_log_counts)
                    + log10(n_texts + _SMOOTHING),
                    "rare_logs": ranks.sum_by_row(word_log_counts * is_rare),
                    "others": RaggedArray(
                        words[is_unranked], lengths_to_offsets(n_unranked)
                    ).to_lists(),
                }
            )

        def score_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            weights, frequent_words, log_counts = model_bc.value
            network = GruNetwork(side, hidden, weights)
            index = pd.Index(frequent_words)
            for batch in filter(len, batches):
                block_sums, ids = [], []
                for words, ranks in _iter_word_rank_blocks(batch, index):
                    block_sums.append(sum_counts(words, ranks, log_counts))
                    ids.extend(_ranks_to_token_ids(ranks, n_vocab_words))
                log_likelihoods = network.log_likelihoods(
                    RaggedArray.from_rows(ids)
                ) / log(10)
                scored = pa.concat_batches(block_sums).append_column(
                    "network_log", pa.array(log_likelihoods)
                )
                yield scored.append_column("doc_id", batch["doc_id"])

        sums_schema = "n_tokens long, n_known long, n_rare long, all_logs double, rare_logs double, others array<long>"
        return texts.mapInArrow(
            score_partition, f"{sums_schema}, network_log double, doc_id long"
        )


def fit_language_model(
    docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> LanguageModel:
    """Count all tokens in the documents, then train the network for one epoch.

    A null or empty text contributes only an end token, and duplicate rows are counted each time. With empty input,
    all words are unknown. The counts are independent of partitioning, but the trained weights vary slightly with it.
    """
    texts = select_texts(docs)
    model = LanguageModel.untrained(
        materialize(_count_words(texts)), texts.count(), settings
    )
    network = model.network
    vocab = model.frequent.words[: model.frequent.listed]
    split_key = pmod(xxhash64("doc_id", lit(settings.seed)), lit(2**32)) / 2**32
    for low, high in pairwise(sorted({0, *settings.averaged_after, 1})):
        network = _train_and_average(
            texts.where((split_key >= low) & (split_key < high)),
            vocab,
            network,
            settings,
        )
    return replace(model, network=network)
