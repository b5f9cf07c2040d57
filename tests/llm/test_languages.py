"""Language identification on made-up languages: held-out accuracy, rejection and odd rows."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tiffin.llm.languages import (Training, _subwords, document_languages, fit_languages, identify_languages, language_sample,
                                  train_languages)
from tiffin.llm.tokens import texts_of

# Each invented language builds its words from syllables of its own.
SYLLABLES = {"aa": ["ka", "lo", "mi", "nu"], "bb": ["schr", "eit", "ung", "äu"], "cc": ["да", "не", "ко", "ра"], "dd": ["ka", "eit", "oz", "ix"]}


def speak(rng, language, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(6)
    rows = [(i, speak(rng, lang, rng.randrange(3, 80)), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), [8, 4, 2, 1], k=1500))]
    rows += [(2000, None, "aa"), (2001, "", "aa"), (2002, "12 -- ☂ 3", "bb"), (2003, "kalomi nu " * 200_000, None), (None, rows[0][1], "bb"),
             (3, rows[3][1], rows[3][2])]
    folder = str(tmp_path_factory.mktemp("languages"))
    spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, lang string, guess string").write.parquet(
        f"{folder}/documents.parquet")
    return folder, rows


def test_held_out_texts_are_identified(spark, corpus):
    folder, rows = corpus
    got = document_languages(spark, folder).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    truth = {i: lang for i, _, lang in rows[:1500]}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got if r.doc_id is not None)
    tested = [(r.lang_pred, truth[r.doc_id], r.accepted) for r in got if r.held_out and r.doc_id in truth]
    assert len(tested) > 200
    assert np.mean([guess == lang for guess, lang, _ in tested]) > 0.97
    assert np.mean([guess == lang for guess, lang, accepted in tested if accepted]) > 0.98
    by_id = {r.doc_id: r for r in got}
    assert [by_id[i].lang_pred for i in range(2000, 2004)] == ["und", "und", "und", "aa"]
    assert by_id[2000].score == 0 and not by_id[2000].accepted


def test_sample_is_bounded_and_even(spark, corpus):
    folder, _ = corpus
    sample = language_sample(spark.read.parquet(f"{folder}/documents.parquet"), Training(sample_rows=80)).collect()
    assert len(sample) <= 80 and all(zlib.crc32(str(r.doc_id).encode()) % 5 for r in sample)
    counts = {lang: sum(r.lang == lang for r in sample) for lang in SYLLABLES}
    assert min(counts.values()) >= 10


def test_without_a_language_to_learn_all_is_unknown(spark):
    df = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    model = train_languages(language_sample(df, Training()))
    assert model is None
    assert [r.guess.language for r in identify_languages(df, model).collect()] == ["und", "und"]
    assert identify_languages(df.limit(0), model).count() == 0


def test_single_document_can_be_learned():
    model = fit_languages([(np.array([1, 2]), np.array([0.5, 0.5]))], ["aa"], Training())
    assert model.languages == ["aa"] and model.chances(np.zeros((1, 16))).tolist() == [[1.0]]


def test_subwords_know_the_ends_of_words():
    owner, subword, row, which = _subwords(texts_of(pa.array(["Abc abc", None, "bc 7"])))
    assert row.tolist() == [0, 0, 2] and which[0] == which[1] != which[2]
    # "abc": itself, ab, bc, abc; "bc": itself and bc as a whole word, unlike the end of "abc".
    sets = [set(subword[owner == which[at]]) for at in (0, 2)]
    assert list(map(len, sets)) == [4, 2] and not sets[0] & sets[1]
