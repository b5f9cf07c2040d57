"""Toxicity and quality models on made-up texts: held-out accuracy and odd rows."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tiffin.llm import quality, toxicity
from tiffin.llm.features import fold, gram_features, labelled_sample
from tiffin.llm.tokens import texts_of

MARKS = ["blargh", "zorgle", "frimp", "quonk", "snerv"]  # invented insults


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Texts where 1 means an insult (toxic) or the lack of symbol noise (quality)."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(800)]
    documents, labels = [], []
    for i in range(900):
        text = rng.choices(words, k=rng.randrange(20, 200))
        toxic, good = rng.random() < 0.3, rng.random() < 0.7
        if toxic:
            text[3:3] = rng.sample(MARKS, 3)
        if not good:
            text = [f"{word}&&&" if n % 2 else f"{word}%%%" for n, word in enumerate(text)]
        documents.append((i, " ".join(text), 0.5))
        labels.append((i, int(good), int(toxic)))
    documents += [(1000, None, None), (1001, "", None), (1002, "w1 " * 50_000, None), (5, documents[5][1], None), (None, "w1", None)]
    labels += [(5, labels[5][1], labels[5][2]), (None, 1, 1), (6, None, None), (5000, 1, 1)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(documents, "doc_id long, text string, toxicity double").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {i: (good, toxic) for i, good, toxic in labels[:900]}


@pytest.mark.parametrize("scores, place, folds, held", [
    (toxicity.toxicity_scores, 1, 3, 1), (quality.quality_scores, 0, 5, 0)])
def test_held_out_texts_are_told_apart(spark, corpus, scores, place, folds, held):
    folder, labels = corpus
    rows = scores(spark, folder).collect()
    assert len(rows) == 905
    assert all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % folds == held) or r.doc_id is None
               for r in rows)
    tested = [(r.predicted, labels[r.doc_id][place]) for r in rows if r.held_out and r.doc_id in labels]
    assert len(tested) > 100
    assert np.mean([guess == truth for guess, truth in tested]) > 0.95


def test_sample_is_bounded_and_skips_unusable_labels(spark, corpus):
    folder, _ = corpus
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    usable = fold(F.col("doc_id"), 3) != 1
    sample = labelled_sample(documents, labels, "toxic", usable, 50).collect()
    assert len({r.doc_id for r in sample}) == len(sample) <= 50
    assert all(zlib.crc32(str(r.doc_id).encode()) % 3 != 1 for r in sample)


def test_empty_table_is_scored(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = (np.zeros(0, np.int64), np.zeros(0), 0.0)
    assert toxicity.score_toxicity(none, model).count() == 0


def test_features_are_distinct_and_skip_words_within_a_text():
    texts = texts_of(pa.array(["A b a b", "c", None, "b, a"]))
    row, feature = gram_features(texts, [(0,), (0, 1), (0, 2)], 20)
    # "a b a b": a, b; a-b, b-a; a_a, b_b. "b, a" has the comma as a word, so its b_a skips one: no b-a.
    assert np.bincount(row, minlength=4).tolist() == [6, 1, 0, 6]
    assert len(set(feature[row == 0]) & set(feature[row == 3])) == 2


@pytest.mark.parametrize("scores", [toxicity.toxicity_scores, quality.quality_scores])
def test_without_usable_labels_nothing_is_known(spark, tmp_path, scores):
    spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert [r.score for r in scores(spark, str(tmp_path)).collect()] == [0.5, 0.5]
