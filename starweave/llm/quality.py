"""Compression-based text quality scoring with two Zstandard dictionaries.

One dictionary is trained on good texts and one on bad texts. A text's `margin` is the difference
between its two compressed sizes per byte of text, positive if the good dictionary compresses it
better. A logistic regression, fitted on labelled texts held out from both dictionaries, maps margin
and length to the probability that the text is good. Scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    exp,
    inline,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from starweave.functions.arrays import logistic
from starweave.llm.frames import (
    prefiltered_join,
    deduplicate_by_key,
    select_texts,
    union_all,
)
from starweave.llm.tasks import map_rows
from starweave.operators.joins import shuffle_join
from starweave.sources.storage import materialize

# Compress in pieces of about this size: in long texts, back-references outweigh the dictionary.
PIECE_BYTES = 256
COMPRESSION_LEVEL = 3
BAD, GOOD = 0, 1

# Weak L2 regularisation keeps the slopes finite when the classes are perfectly separable.
_SLOPE_PENALTY = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """Two compression dictionaries and the logistic regression that maps `inputs` to a score."""

    good: bytes
    bad: bytes
    slopes: tuple[float, float] = (0.0, 0.0)
    intercept: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `margin` and `score` for each document, without truncating long texts.

        If neither dictionary helps compress a text, the resulting tie is no evidence of quality. A
        calibrated model therefore scores a text 0 if the good dictionary does not improve its
        compression at all. This includes null and empty texts.
        """
        saving = col("saving")
        n_bytes = col("n_bytes")
        score = 1 / (1 + exp(-self.log_odds(saving, n_bytes)))
        score = (
            when(col("is_familiar"), score).otherwise(0.0)
            if any(self.slopes)
            else score
        )
        margin, _ = inputs(saving, n_bytes)
        savings = self.savings(select_texts(docs))
        return savings.select("doc_id", margin.alias("margin"), score.alias("score"))

    def log_odds[Number: (Column, np.ndarray)](
        self, saving: Number, n_bytes: Number
    ) -> Number:
        """Return the log-odds that a text is good."""
        margin, inverse_length = inputs(saving, n_bytes)
        return (
            self.slopes[0] * margin + self.slopes[1] * inverse_length + self.intercept
        )

    def savings(self, texts: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_bytes` and the `saving` of the good dictionary over the bad one.

        `is_familiar` is true if any piece compresses better with the good dictionary than with
        no dictionary.
        """

        def measure_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            good, bad, baseline = (
                _build_compressor(d).compress for d in (self.good, self.bad, b"")
            )
            for doc_id, raw in rows:
                size = len(raw)
                n_pieces = -(-len(raw) // PIECE_BYTES)
                saving, is_familiar = 0, False
                for i in range(n_pieces):
                    piece = raw[size * i // n_pieces : size * (i + 1) // n_pieces]
                    good_size = len(good(piece))
                    saving += len(bad(piece)) - good_size
                    is_familiar = is_familiar or good_size < len(baseline(piece))
                yield doc_id, size, saving, is_familiar

        raw_texts = texts.select("doc_id", col("text").cast("binary"))
        schema = "doc_id long, n_bytes long, saving long, is_familiar boolean"
        return map_rows(raw_texts, measure_partition, schema)

    def calibrated_on(
        self, examples: Sequence[tuple], class_sizes: Mapping[int, int]
    ) -> QualityModel:
        """Return a model calibrated on (label, saving, bytes), reweighted to `class_sizes`."""
        labels, saving, n_bytes = np.array(sorted(examples), int).reshape(-1, 3).T
        sizes = np.array([class_sizes.get(BAD, 0), class_sizes.get(GOOD, 0)])
        sample_counts = np.bincount(labels, minlength=2)
        if not sample_counts.all():
            return replace(
                self, intercept=float(np.log((sizes[GOOD] + 1) / (sizes[BAD] + 1)))
            )
        weights = (sizes / sizes.sum() * len(labels) / sample_counts)[labels]
        *slopes, intercept = _fit_logistic_regression(
            inputs(saving, n_bytes), labels, weights
        )
        return replace(self, slopes=tuple(slopes), intercept=intercept)


def inputs[Number: (Column, np.ndarray)](
    saving: Number, n_bytes: Number
) -> tuple[Number, Number]:
    """Return margin and inverse length, adding one piece to the length to smooth short texts."""
    return saving / (n_bytes + PIECE_BYTES), PIECE_BYTES / (n_bytes + PIECE_BYTES)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 4000,
    sample_pieces: int = 24_000,
    dictionary_bytes: int = 110 << 10,
) -> QualityModel:
    """Fit a model to `labels` (`doc_id`, `quality`: 1 good, 0 bad; other values are ignored).

    At most `sample_docs` documents per class are sampled by id hash. Two thirds of them train the
    class's dictionary, using at most `sample_pieces` pieces, and the rest are held out for
    calibration. A document with both labels counts as good. Without examples of both classes, every
    score is the smoothed fraction of good labels, or 0.5 if there are no labels at all.
    """
    texts = select_texts(docs)
    labelled = labels.select(col("doc_id").cast("long"), "quality").filter(
        "quality IN (0, 1)"
    )
    labelled = deduplicate_by_key(labelled, prefer="quality")
    labelled = materialize(
        shuffle_join(labelled, texts.select("doc_id"), "doc_id", "left_semi")
    )
    sample = materialize(
        prefiltered_join(_stratified_sample(labelled, sample_docs, "doc_id"), texts)
    )

    # Split by text hash so that duplicates of training texts cannot leak into the calibration set.
    is_holdout = pmod(xxhash64("text"), lit(3)) == 0
    pieces = _stratified_sample(
        _split_pieces(sample.filter(~is_holdout)), sample_pieces, "doc_id", "start"
    )
    pieces = sorted(pieces.select("lot", "quality", "piece").collect())
    good, bad = (
        _train_dictionary(
            [bytes(piece) for _, quality, piece in pieces if quality == label],
            dictionary_bytes,
        )
        for label in (GOOD, BAD)
    )
    model = QualityModel(good, bad)
    holdout = shuffle_join(model.savings(sample.filter(is_holdout)), labelled, "doc_id")
    examples = holdout.select("quality", "saving", "n_bytes").collect()
    return model.calibrated_on(
        examples, dict(labelled.groupBy("quality").count().collect())
    )


def _stratified_sample(df: DataFrame, max_per_class: int, *keys: str) -> DataFrame:
    """Sample at most `max_per_class` rows per class, ordered by the hash of `keys` (`lot`)."""
    hashed = df.withColumn("lot", xxhash64(*keys))
    return union_all(
        hashed.filter(col("quality") == label)
        .orderBy("lot", *keys)
        .limit(max_per_class)
        for label in (GOOD, BAD)
    )


def _split_pieces(sample: DataFrame) -> DataFrame:
    raw_texts = sample.filter("text != ''").withColumn(
        "text", col("text").cast("binary")
    )
    pieces = transform(
        sequence(lit(1), length("text"), lit(PIECE_BYTES)),
        lambda pos: struct(
            pos.alias("start"), substring("text", pos, PIECE_BYTES).alias("piece")
        ),
    )
    return raw_texts.select("doc_id", "quality", inline(pieces))


def _train_dictionary(pieces: list[bytes], size: int) -> bytes:
    """Train a dictionary, or concatenate the pieces if there is too little data to train on."""
    total_bytes = sum(map(len, pieces))
    if total_bytes < 32 * PIECE_BYTES:
        return b"".join(pieces)
    size = min(size, total_bytes // 2)
    return zstandard.train_dictionary(
        size, pieces, k=200, d=6, level=COMPRESSION_LEVEL
    ).as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
        write_content_size=False,
        write_dict_id=False,
    )


def _fit_logistic_regression(
    features: Sequence[np.ndarray], labels: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Return the slopes and intercept that minimise weighted log loss, using Newton's method."""
    design, coefs = np.column_stack([*features, np.ones(len(labels))]), np.zeros(
        len(features) + 1
    )
    penalty = np.diag([_SLOPE_PENALTY] * len(features) + [1e-9])

    def loss(candidate: np.ndarray) -> float:
        log_odds = design @ candidate
        log_loss = weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return log_loss + candidate @ penalty @ candidate / 2

    while True:
        scores = logistic(design @ coefs)
        hessian = design.T * (weights * scores * (1 - scores)) @ design + penalty
        neg_gradient = design.T @ (weights * (labels - scores)) - penalty @ coefs
        step = np.linalg.solve(hessian, neg_gradient)
        next_coefs = min(
            (coefs + step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(coefs) - loss(next_coefs) < 1e-9:
            return coefs.tolist()
        coefs = next_coefs
