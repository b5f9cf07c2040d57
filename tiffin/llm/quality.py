"""Quality scores from a linear classifier with naive Bayes features.

Each hashed word or word pair that a text holds counts with the log ratio of
its frequency in good and in poor texts. A hinge-loss linear model over these
values is fitted by dual coordinate descent, and its margins are turned into
probabilities on labelled texts it was not fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.features import fold, gram_features, labelled_sample
from tiffin.llm.tokens import scored_once, slices

SHAPES = [(0,), (0, 1)]
BITS = 20
FOLDS, HELD_OUT_FOLD = 5, 0
GOOD_FROM = 0.3


@dataclass(frozen=True)
class Training:
    """``sample_rows`` bounds the labelled documents that are read for training."""

    sample_rows: int = 12_000
    passes: int = 6
    smoothing: float = 1.0
    cost: float = 1.0


def log_count_ratios(examples: list[np.ndarray], labels: np.ndarray, smoothing: float) -> np.ndarray:
    """log of each feature's share in texts labelled 1 over its share in the others."""
    share = []
    for value in (1, 0):
        held = [examples[i] for i in np.flatnonzero(labels == value)]
        count = np.bincount(np.concatenate(held), minlength=1 << BITS) if held else np.zeros(1 << BITS)
        share.append((count + smoothing) / (count + smoothing).sum())
    return np.log(share[0] / share[1])


def scaled(ratios: np.ndarray, index: np.ndarray) -> np.ndarray:
    """A text's feature values: the ratios, with length 1 whatever the text's size."""
    values = ratios[index]
    return values / max(np.sqrt(values @ values), 1e-12)


def fit_hinge(examples: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, options: Training) -> np.ndarray:
    """Weights (the last one is the bias) by dual coordinate descent on the hinge loss.

    Both classes get the same total cost, so a rare class is not ignored.
    """
    weights = np.zeros((1 << BITS) + 1)
    dual = np.zeros(len(examples))
    share = np.where(signs > 0, (signs > 0).mean(), (signs < 0).mean())
    limits = options.cost / (2 * np.maximum(share, 1e-9))
    for turn in range(options.passes):
        for at in np.random.default_rng(turn).permutation(len(examples)):
            index, value, sign = examples[at], values[at], signs[at]
            slope = sign * (weights[index] @ value + weights[-1]) - 1
            new = min(max(dual[at] - slope / 2, 0.0), limits[at])  # each text's squared length is 1, and 1 for the bias
            change = (new - dual[at]) * sign
            if change:
                weights[index] += change * value
                weights[-1] += change
                dual[at] = new
    return weights


def fit_chances(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities of label 1 (Newton steps)."""
    columns = np.column_stack([margins, np.ones(len(margins))])
    # Targets just inside 0 and 1 keep the fit finite when the classes are separable.
    positive, negative = labels.sum(), len(labels) - labels.sum()
    targets = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    line = np.array([1.0, 0.0])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(columns @ line, -35, 35)))
        curve = (columns * (chance * (1 - chance))[:, None]).T @ columns + 1e-3 * np.eye(2)
        line = line - np.clip(np.linalg.solve(curve, columns.T @ (chance - targets)), -2, 2)
    return float(line[0]), float(line[1])


def fit_quality(examples: list[np.ndarray], labels: np.ndarray, options: Training) -> np.ndarray:
    """Ratios, weights, bias, slope and offset as one vector."""
    spare = np.arange(len(examples)) % 5 == 0
    rest = np.flatnonzero(~spare)
    ratios = log_count_ratios([examples[i] for i in rest], labels[rest], options.smoothing)
    values = [scaled(ratios, index) for index in examples]
    weights = fit_hinge([examples[i] for i in rest], [values[i] for i in rest], np.where(labels[rest] == 1, 1.0, -1.0), options)
    margins = np.array([weights[examples[i]] @ values[i] + weights[-1] for i in np.flatnonzero(spare)])
    return np.concatenate([ratios, weights, fit_chances(margins, labels[spare])])


def train_quality(sample: DataFrame, options: Training = Training()) -> np.ndarray:
    """A model of fixed size fitted on ``text`` and ``label`` of a bounded sample.

    An empty sample gives a model of zeros, which scores every text 0.5.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, labels = [], []
        for batch in batches:
            labels += batch.column("label").to_pylist()
            for _, _, texts in slices(batch.column("text")):
                row, feature = gram_features(texts, SHAPES, BITS)
                cuts = np.searchsorted(row, np.arange(1, len(texts)))
                examples += [part.astype(np.int32) for part in np.split(feature, cuts)]
        if not examples:
            return
        model = fit_quality(examples, np.array(labels, np.int64), options).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([model.tobytes()])], ["model"])

    # One task fits the sample, whose size is bounded; the model has a fixed size.
    row = sample.select("text", "label").repartition(1).mapInArrow(fit, "model binary").first()
    return np.frombuffer(row.model, np.float32) if row else np.zeros((2 << BITS) + 3, np.float32)


def score_quality(documents: DataFrame, model: np.ndarray) -> DataFrame:
    """``documents`` with a ``quality`` from 0 to 1 for every row's whole text.

    A null or empty text scores by the bias alone. An input column named
    ``quality`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        size = 1 << BITS
        ratios, weights, (bias, slope, offset) = np.split(shared.value, [size, 2 * size])
        products, squares = ratios * weights, ratios * ratios
        for column in batches:
            chances = [np.zeros(0)]
            for _, _, texts in slices(column):
                row, found = gram_features(texts, SHAPES, BITS)
                length = np.sqrt(np.bincount(row, squares[found], len(texts)))
                margin = np.bincount(row, products[found], len(texts)) / np.maximum(length, 1e-12) + bias
                chances.append(1 / (1 + np.exp(-np.clip(slope * margin + offset, -35, 35))))
            yield pa.array(np.concatenate(chances))

    return documents.withColumn("quality", scored_once(score, "double")(F.col("text")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole ``documents`` table; fold 0 of 5 is never trained on."""
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD
    options = Training()
    model = train_quality(labelled_sample(documents, labels, "quality", ~held_out, options.sample_rows), options)
    return score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= GOOD_FROM).cast("int").alias("predicted"))
