"""Toxicity scores from logistic regression trained with FTRL-proximal.

Features are hashed words, word pairs and pairs that skip a word. Each weight
has its own learning rate, and the L1 term keeps weights at exactly zero unless
the evidence for them is strong, so the model is a short list that is cheap to
broadcast. Training reads a bounded sample; scoring reads every whole text.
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

SHAPES = [(0,), (0, 1), (0, 2)]
BITS = 20
FOLDS, HELD_OUT_FOLD = 3, 1
TOXIC_FROM = 0.7


@dataclass(frozen=True)
class Training:
    """``sample_rows`` bounds the labelled documents that are read for training."""

    sample_rows: int = 12_000
    passes: int = 8
    alpha: float = 5.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, options: Training) -> tuple[np.ndarray, float]:
    """Weights and bias after several passes of FTRL-proximal over binary features."""
    size = 1 << BITS
    z, n = np.zeros(size), np.zeros(size)
    bias = bias_n = 0.0
    for turn in range(options.passes):
        for at in np.random.default_rng(turn).permutation(len(examples)):
            index = examples[at]
            zi, ni = z[index], n[index]
            root = np.sqrt(ni)
            weight = np.where(np.abs(zi) <= options.l1, 0.0, (np.sign(zi) * options.l1 - zi)
                              / ((options.beta + root) / options.alpha + options.l2))
            chance = 1 / (1 + np.exp(-np.clip(bias + weight.sum(), -35, 35)))
            slope = chance - labels[at]
            # Every feature of an example has the same slope, since its value is 1.
            step = (np.sqrt(ni + slope * slope) - root) / options.alpha
            z[index] = zi + slope - step * weight
            n[index] = ni + slope * slope
            bias_n += slope * slope
            bias -= options.alpha * slope / (options.beta + np.sqrt(bias_n))
    root = np.sqrt(n)
    weights = np.where(np.abs(z) <= options.l1, 0.0,
                       (np.sign(z) * options.l1 - z) / ((options.beta + root) / options.alpha + options.l2))
    return weights, bias


def train_toxicity(sample: DataFrame, options: Training = Training()) -> tuple[np.ndarray, np.ndarray, float]:
    """(feature numbers, weights, bias) fitted on ``text`` and ``label`` of a bounded sample.

    An empty sample gives a model without weights, which scores every text 0.5.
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
        weights, bias = fit_ftrl(examples, np.array(labels, float), options)
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(kept, -1)), pa.array(np.append(weights[kept], bias))],
                                         ["feature", "weight"])

    # One task fits the sample, whose size is bounded; it returns at most 2**BITS weights.
    rows = sample.select("text", "label").repartition(1).mapInArrow(fit, "feature long, weight double").toPandas()
    if rows.empty:
        return np.zeros(0, np.int64), np.zeros(0), 0.0
    kept = rows.feature >= 0
    return rows.feature[kept].to_numpy(), rows.weight[kept].to_numpy(), float(rows.weight[~kept].iloc[0])


def score_toxicity(documents: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """``documents`` with a ``toxicity`` from 0 to 1 for every row's whole text.

    A null text scores like an empty one: by the bias alone. An input column
    named ``toxicity`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        feature, weight, bias = shared.value
        weights = np.zeros(1 << BITS)
        weights[feature] = weight
        for column in batches:
            totals = [np.zeros(0)]
            for _, _, texts in slices(column):
                row, found = gram_features(texts, SHAPES, BITS)
                totals.append(np.bincount(row, weights[found], len(texts)))
            yield pa.array(1 / (1 + np.exp(-np.clip(bias + np.concatenate(totals), -35, 35))))

    return documents.withColumn("toxicity", scored_once(score, "double")(F.col("text")))


def toxicity_model(spark: SparkSession, folder: str, options: Training = Training()) -> tuple:
    """A model fitted on the ``labels`` of two folds of three."""
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    usable = fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD
    return train_toxicity(labelled_sample(documents, labels, "toxic", usable, options.sample_rows), options)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole ``documents`` table; fold 1 of 3 is never trained on."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(documents, toxicity_model(spark, folder))
    return scored.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"),
                         F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))
