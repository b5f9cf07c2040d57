"""Hashed word features and labelled training samples for the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.tokens import LOWER_CODES, WORDS_AND_MARKS, Texts, mix, words_of


def gram_features(texts: Texts, shapes: list[tuple[int, ...]], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs, ordered by text then feature.

    A shape lists the places of the words that make one feature: ``(0,)`` is a
    word, ``(0, 1)`` a pair, ``(0, 2)`` a pair that skips a word. Punctuation
    runs count as words; ASCII letters count in lower case.
    """
    words = words_of(texts, WORDS_AND_MARKS, LOWER_CODES)
    counts = words.counts()
    row = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    row_end = np.repeat(words.rows[1:], counts)
    index = np.arange(len(row))
    found = []
    for number, shape in enumerate(shapes):
        start = index[index + shape[-1] < row_end]
        code = np.full(len(start), number + 1, np.uint64)
        for step in shape:
            code = mix(code * np.uint64(31) + words.hashes[start + step])
        found.append((row[start] << np.uint64(bits)) | (code >> np.uint64(64 - bits)))
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
    return (pairs >> np.uint64(bits)).astype(np.int64), (pairs & np.uint64((1 << bits) - 1)).astype(np.int64)


def fold(key: Column, folds: int) -> Column:
    """A row's fold number, from the CRC-32 of its key as text; a null key is in fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int) -> DataFrame:
    """(text, label) of at most ``limit`` labelled documents, a fixed pseudo-random choice.

    Only keys for which ``usable`` holds are read. A key labelled more than once
    counts as 1 if any of its labels does; null keys and labels are left out.
    """
    chosen = (labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    # ``limit`` bounds the broadcast side.
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id").agg(F.first("label").alias("label"), F.max(F.coalesce("text", F.lit(""))).alias("text")))
