"""Language identification from averaged subword embeddings.

A word is known by itself and by its runs of two to four bytes; runs at its
start or end are told apart from those inside. Each hashed subword has a short
vector. The mean over a text's subwords goes through a linear softmax. Both are
trained together by stochastic gradient descent on a bounded sample, part of which
is kept back to calibrate the scores and to find from which score on a
prediction can be relied on.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.features import fold
from tiffin.llm.tokens import (LOWER_CODES, Texts, bounded_slices, mix, prefix_sums, runs_within, scored_once, span_hashes, texts_of,
                               words_of)

BITS = 17
WIDTH = 16
SUBWORD_BYTES = (2, 3, 4)
FOLDS, HELD_OUT_FOLD = 5, 0
UNKNOWN = "und"

# ASCII letters and every character beyond ASCII.
LETTERS = np.zeros(256, np.uint8)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = 1


@dataclass(frozen=True)
class Training:
    """``sample_rows`` bounds the documents that are read for training, ``languages`` the most frequent languages learned."""

    sample_rows: int = 8_000
    languages: int = 500
    passes: int = 4
    rate: float = 0.5
    kept_back: int = 10          # one document of so many calibrates the scores
    reliable: float = 0.99       # least share of right predictions among accepted ones


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    vectors: np.ndarray   # one row per subword
    weights: np.ndarray   # WIDTH x languages
    bias: np.ndarray
    warmth: float = 1.0   # divides the softmax input, so that scores are shares of right predictions
    accept_from: float = 0.0

    def chances(self, means: np.ndarray) -> np.ndarray:
        return _softmax((means @ self.weights + self.bias) / self.warmth)


def _softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def _subwords(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(word of each subword, subword number) of the distinct words, and (text, distinct word) of all words."""
    words = words_of(texts, LETTERS, LOWER_CODES)
    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    starts, ends = words.starts[first], words.ends[first]
    owners, codes = [np.arange(len(first))], [mix(words.hashes[first])]
    sums = prefix_sums(LOWER_CODES[texts.data])
    for size in SUBWORD_BYTES:
        owner, at = runs_within(starts, np.maximum(ends - starts - size + 1, 0))
        edge = (at == starts[owner]) + 2 * (at + size == ends[owner])
        owners.append(owner)
        codes.append(mix(span_hashes(sums, at, at + size) + edge.astype(np.uint64)))
    owner, code = np.concatenate(owners), np.concatenate(codes)
    return owner, (code >> np.uint64(64 - BITS)).astype(np.int64), np.repeat(np.arange(len(texts)), words.counts()), which


def _examples(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct subwords and the share of each."""
    for start, end in zip(texts.offsets[:-1], texts.offsets[1:]):
        owner, subword, _, which = _subwords(Texts(texts.data[start:end], np.array([0, end - start])))
        times = np.bincount(which, minlength=1)[owner] if len(owner) else np.zeros(0)
        known, place = np.unique(subword, return_inverse=True)
        total = np.bincount(place, times, len(known))
        yield known, total / max(total.sum(), 1)


def fit_languages(examples: list[tuple[np.ndarray, np.ndarray]], names: list[str], options: Training) -> LanguageModel:
    """Vectors and softmax weights by gradient steps over one text after another, then calibrated."""
    languages = sorted(set(names))
    truth = np.array([languages.index(name) for name in names])
    rng = np.random.default_rng(0)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (1 << BITS, WIDTH))
    weights, bias = np.zeros((WIDTH, len(languages))), np.zeros(len(languages))
    held = np.arange(len(names)) % options.kept_back == 0
    learned = np.flatnonzero(~held) if (~held).any() else np.arange(len(names))
    steps = options.passes * len(learned)
    for step, at in enumerate(np.concatenate([rng.permutation(learned) for _ in range(options.passes)])):
        subword, share = examples[at]
        rate = options.rate * (1 - step / steps)
        mean = share @ vectors[subword]
        slope = _softmax(mean @ weights + bias)
        slope[truth[at]] -= 1
        # Shares are small, so the vectors take larger steps than the weights that they share.
        vectors[subword] -= rate * 20 * share[:, None] * (weights @ slope)
        weights -= rate * np.outer(mean, slope)
        bias -= rate * 0.1 * slope
    model = LanguageModel(languages, vectors.astype(np.float32), weights, bias)
    return _calibrated(model, [examples[at] for at in np.flatnonzero(held)], truth[held], options)


def _calibrated(model: LanguageModel, examples: list[tuple[np.ndarray, np.ndarray]], truth: np.ndarray, options: Training) -> LanguageModel:
    """The model with the ``warmth`` that makes the true languages likeliest, and the score from which it is reliable."""
    means = np.array([share @ model.vectors[subword] for subword, share in examples])
    values = means @ model.weights + model.bias
    loss = {warmth: -np.log(_softmax(values / warmth)[np.arange(len(truth)), truth] + 1e-12).sum() for warmth in np.geomspace(0.5, 10, 31)}
    warmth = min(loss, key=loss.get)
    chances = _softmax(values / warmth)
    order = np.argsort(-chances.max(1), kind="stable")
    right = np.cumsum(chances.argmax(1)[order] == truth[order]) / np.arange(1, len(order) + 1)
    reliable = np.flatnonzero(right >= options.reliable)
    accept_from = float(chances.max(1)[order][reliable[-1]]) if len(reliable) else 1.0
    return LanguageModel(model.languages, model.vectors, model.weights, model.bias, float(warmth), accept_from)


def language_sample(documents: DataFrame, options: Training) -> DataFrame:
    """(lang, text) of at most ``sample_rows`` documents outside the held-out fold, about as many of each language.

    The choice depends on the doc_ids alone. Rows without doc_id, language or letters are left out.
    """
    usable = documents.where((fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD) & F.col("doc_id").isNotNull() & F.col("lang").isNotNull())
    # ``languages`` and ``sample_rows`` bound the two broadcast sides.
    sizes = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(options.languages)
    chance = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    chosen = (usable.select("doc_id", "lang").join(F.broadcast(sizes), "lang").withColumn("place", chance * F.col("count"))
              .where(F.col("place") < options.sample_rows).orderBy("place", "doc_id", "lang").limit(options.sample_rows))
    return (documents.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id", "lang", "place").distinct()), ["doc_id", "lang"])
            .groupBy("doc_id", "lang", "place").agg(F.max("text").alias("text")).where(F.col("text").rlike(r"\p{L}")))


def train_languages(sample: DataFrame, options: Training = Training()) -> LanguageModel | None:
    """A model fitted on ``lang`` and ``text`` of a bounded sample in the order of ``place``; None for an empty one."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, names = [], []
        for batch in batches:
            names += batch.column("lang").to_pylist()
            examples += _examples(texts_of(batch.column("text")))
        if examples:
            yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(vars(fit_languages(examples, names, options)))]})

    # One task fits the sample, whose size is bounded; the order makes a repeated run give the same model.
    rows = sample.repartition(1).sortWithinPartitions("place", "doc_id").select("lang", "text").mapInArrow(fit, "model binary").collect()
    return LanguageModel(**pickle.loads(rows[0].model)) if rows else None


GUESS = pa.struct([("language", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``documents`` with a ``guess`` of language, score and accepted for every whole text.

    The score is the calibrated chance of the language, and ``accepted`` tells
    whether it is high enough to rely on. A null text or one without letters is
    ``und`` with score 0; so is every text if there is no model. An input column
    named ``guess`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def guess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for column in batches:
            if known is None:
                yield pa.nulls(len(column), GUESS)
                continue
            sums, sizes = np.zeros((len(column), WIDTH)), np.zeros(len(column))
            for lo, hi, texts in bounded_slices(column, LETTERS == 0):
                owner, subword, row, which = _subwords(texts)
                if not len(owner):
                    continue
                order = np.argsort(owner, kind="stable")
                edges = np.searchsorted(owner[order], np.arange(owner.max() + 1))
                words = np.add.reduceat(known.vectors[subword[order]], edges, axis=0)
                counts = np.bincount(owner)
                filled, start = np.unique(row, return_index=True)
                sums[lo + filled] += np.add.reduceat(words[which], start, axis=0)
                sizes[lo:hi] += np.bincount(row, counts[which], hi - lo)
            chances = known.chances(sums / np.maximum(sizes, 1)[:, None])
            best = chances.max(1)
            yield pa.StructArray.from_arrays([pa.array([known.languages[at] for at in chances.argmax(1).tolist()], pa.string()),
                                              pa.array(best), pa.array(best >= known.accept_from)], fields=list(GUESS))

    found = documents.withColumn("guess", scored_once(guess, "struct<language:string,score:double,accepted:boolean>")(F.col("text")))
    none = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    return found.withColumn("guess", F.when(F.col("text").rlike(r"\p{L}") & F.col("guess").isNotNull(), F.col("guess")).otherwise(none))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every row of ``documents``; fold 0 of 5 is never trained on."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_languages(language_sample(documents, Training()))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"), F.col("guess.language").alias("lang_pred"),
        "guess.score", "guess.accepted")
