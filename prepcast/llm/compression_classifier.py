"""A text quality classifier that compares compression against good and bad examples.

One Zstandard dictionary is trained per class. A text's margin is the number of bytes the good dictionary saves over
the bad one, normalized by text length. A logistic curve fitted on held-out examples (Platt scaling) converts the
margin to a probability.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from prepcast.llm.documents import select_texts
from prepcast.llm.ragged import RaggedArray
from prepcast.sources.folders import Folder
from prepcast.sources.tables import create_small_df

BAD, GOOD = 0, 1

_MODEL_SCHEMA = "bad_dictionary binary, good_dictionary binary, level int, slope double, intercept double"
_CALIBRATION_STRIDE = 3
# Below either minimum there is too little data to train on, so the raw examples are used as the dictionary.
_LEAST_EXAMPLES, _LEAST_BYTES = 16, 1024
# COVER parameters k and d: the dictionary is built from the segments with the most frequent d-byte substrings.
_SEGMENT_BYTES, _MATCH_BYTES = 256, 8
# Smoothing term added to every text length, so that a byte or two of noise does not dominate very short texts.
_DAMPING_BYTES = 64


@dataclass(frozen=True)
class CompressionSettings:
    # Per-class limits on the number and total size of labelled documents used for fitting.
    sample_rows: int = 3000
    sample_bytes: int = 16 * 2**20
    dictionary_bytes: int = 2**16
    level: int = 3
    seed: int = 42


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class CompressionClassifier:
    bad_dictionary: bytes
    good_dictionary: bytes
    level: int
    slope: float = 0.0
    intercept: float = 0.0

    def save_to(self, folder: Folder) -> None:
        """Write the classifier to a new folder as a single-row table."""
        folder.write_table(create_small_df(folder.spark, [asdict(self)], _MODEL_SCHEMA))

    @classmethod
    def load_from(cls, folder: Folder) -> Self:
        return cls(**folder.read_table().toArrow().to_pylist()[0])

    def margins(self, texts: Sequence[bytes] | RaggedArray) -> np.ndarray:
        bad_zstd, good_zstd = (
            zstandard.ZstdCompressor(
                self.level, zstandard.ZstdCompressionDict(content), write_dict_id=False
            )
            for content in (self.bad_dictionary, self.good_dictionary)
        )
        bytes_saved = np.array(
            [
                len(bad_zstd.compress(text)) - len(good_zstd.compress(text))
                for text in texts
            ],
            float,
        )
        return bytes_saved / (
            np.array([len(text) for text in texts], float) + _DAMPING_BYTES
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's full-text ``margin`` and its ``score``, the probability that the text is good.

        Scores depend only on the text, so identical texts and duplicate rows get the same score. Null and empty texts
        have a margin of 0. Rows with a null ``doc_id`` are dropped, and empty input returns an empty result.
        """

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                margins = self.margins(RaggedArray.from_arrow(batch["text"]))
                scores = _sigmoid(self.slope * margins + self.intercept)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "margin": margins, "score": scores}
                )

        return select_texts(docs).mapInArrow(
            score_batches, "doc_id long, margin double, score double"
        )


def _build_dictionaries(
    class_texts: list[list[bytes]], settings: CompressionSettings
) -> list[bytes]:
    """Build one dictionary per class, training both to the same size to avoid biasing the margin."""
    class_texts = [
        [example for example in examples if len(example) >= _MATCH_BYTES]
        for examples in class_texts
    ]
    size = min(
        settings.dictionary_bytes,
        *(sum(map(len, examples)) for examples in class_texts)
    )
    if size < _LEAST_BYTES or min(map(len, class_texts)) < _LEAST_EXAMPLES:
        return [b"\n".join(examples) for examples in class_texts]
    cover_params = {"k": _SEGMENT_BYTES, "d": _MATCH_BYTES, "level": settings.level}
    return [
        zstandard.train_dictionary(size, examples, **cover_params).as_bytes()
        for examples in class_texts
    ]


def fit_platt_scaling(
    margins: Sequence[np.ndarray], class_sizes: Sequence[int]
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept on the margins of bad and good examples, reweighted to class size.

    If either class has no examples, the model predicts a constant: the smoothed fraction of good labels.
    """
    coefs = np.array([0.0, np.log((class_sizes[GOOD] + 1) / (class_sizes[BAD] + 1))])
    counts = np.array([len(class_margins) for class_margins in margins])
    if not counts.all():
        return tuple(coefs.tolist())
    inputs = np.column_stack([np.concatenate(margins), np.ones(counts.sum())])
    targets = np.repeat([1 / (counts[BAD] + 2), 1 - 1 / (counts[GOOD] + 2)], counts)
    weights = np.repeat(np.array(class_sizes) / counts / sum(class_sizes), counts)

    def log_loss(candidate: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, inputs @ candidate) - targets * (inputs @ candidate)
        )

    for _ in range(50):
        probs = _sigmoid(inputs @ coefs)
        hessian = (inputs.T * weights * probs * (1 - probs)) @ inputs
        step = np.linalg.pinv(hessian) @ (inputs.T @ (weights * (probs - targets)))
        coefs = min((coefs - step / 2**halvings for halvings in range(8)), key=log_loss)
    return tuple(coefs.tolist())


def _sample_texts_by_class(
    texts: DataFrame, labelled: DataFrame, settings: CompressionSettings
) -> list[list[bytes]]:
    """Sample distinct, untruncated texts per class in seeded random order, within the row and byte limits."""
    sort_keys = [xxhash64("doc_id", lit(settings.seed)), col("doc_id")]
    bad_sample, good_sample = (
        labelled.filter(col("label") == label)
        .orderBy(*sort_keys)
        .limit(settings.sample_rows)
        for label in (BAD, GOOD)
    )
    text_bytes = octet_length("text")
    window = (
        Window.partitionBy("label")
        .orderBy(*sort_keys, "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rows = (
        texts.join(broadcast(bad_sample.union(good_sample)), "doc_id")
        .filter(text_bytes <= settings.sample_bytes // _LEAST_EXAMPLES)
        .select(
            "label",
            F.sum(text_bytes).over(window).alias("so_far"),
            col("text").cast("binary"),
        )
        .filter(col("so_far") <= settings.sample_bytes)
        .collect()
    )
    return [
        list(
            dict.fromkeys(bytes(row.text) for row in sorted(rows) if row.label == label)
        )
        for label in (BAD, GOOD)
    ]


def fit_compression_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: CompressionSettings = CompressionSettings(),
) -> CompressionClassifier:
    """Fit the classifier on a bounded sample of documents whose ``quality`` in ``labels`` is 0 (bad) or 1 (good).

    Null, invalid and conflicting labels are ignored, as are labels for unknown documents. Duplicate labels count
    once. Texts larger than 1/16 of the sample byte limit are not sampled. If a class has too few examples, every
    text is scored as the smoothed fraction of good labels, or 0.5 if there are no labels.
    """
    texts = select_texts(docs)
    labelled = (
        labels.filter(col("quality").isin(BAD, GOOD))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .filter(col("label") == col("highest"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
    )
    class_sizes = dict(labelled.groupBy("label").count().collect())
    train, holdout = [], []
    for examples in _sample_texts_by_class(texts, labelled, settings):
        n_holdout = len(examples) // _CALIBRATION_STRIDE
        holdout.append(examples[:n_holdout])
        train.append(examples[n_holdout:])
    classifier = CompressionClassifier(
        *_build_dictionaries(train, settings), settings.level
    )
    margins = [classifier.margins(examples) for examples in holdout]
    slope, intercept = fit_platt_scaling(
        margins, [class_sizes.get(BAD, 0), class_sizes.get(GOOD, 0)]
    )
    return replace(classifier, slope=slope, intercept=intercept)
