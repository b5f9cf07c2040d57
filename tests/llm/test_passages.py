"""Repeated passages against a search of every window."""

import random
import re

import pytest

from tiffin.llm.passages import find_repeats, remove_repeats

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, window):
    """Rows in corpus order -> (words, removed words, kept text)."""
    seen, out = set(), []
    for _, text in rows:
        words = WORDS.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i:i + window])
            if run in seen:
                gone |= set(range(i, i + window))
            seen.add(run)
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def sample(vocabulary, seed):
    rng = random.Random(seed)
    text = lambda n: [f"w{rng.randrange(vocabulary)}" for _ in range(n)]
    passages = [text(rng.randrange(5, 90)) for _ in range(8)]
    rows = [None, "", " \n ", "a " * 70, "a b " * 40, "x " + "a " * 30, " ".join(passages[0])]
    for _ in range(70):
        words = []
        for _ in range(rng.randrange(1, 5)):
            part = list(rng.choice(passages))
            cut = rng.randrange(len(part))
            if rng.random() < 0.5:
                part[cut] = "é"
            words += text(rng.randrange(20)) + (part if rng.random() < 0.5 else part[cut:])
        rows.append("\t".join(words))
    rows += rows[10:20] + [" ".join(text(3000))]
    return [(None, " ".join(passages[3]))] + [(i * 3 - 50, row) for i, row in enumerate(rows)]


@pytest.fixture(params=[10_000, 7])
def batch_rows(spark, request):
    """Sorted runs must also be recognised across the borders of Arrow batches."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(name, request.param)
    yield
    spark.conf.unset(name)


@pytest.mark.parametrize("vocabulary, window, anchor", [(5000, 20, 8), (3, 20, 8), (2, 6, 3), (40, 5, 5)])
def test_kept_words_equal_search(spark, batch_rows, vocabulary, window, anchor):
    rows = sample(vocabulary, vocabulary)
    df = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, version string").repartition(5)
    got = {r.doc_id: tuple(r.repeats) for r in find_repeats(df, window, anchor).collect()}
    assert got == dict(zip([i for i, _ in rows], expected(rows, window)))


def test_repeated_rows_and_ids(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text), (1, text), (1, "other words"), (2, f"new {text} end"), (3, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = sorted((r.doc_id, r.text or "") for r in remove_repeats(df).collect())
    assert got == [(1, "other words"), (1, text), (1, text), (2, "new end"), (3, "")]
    assert remove_repeats(df.limit(0)).count() == 0


def test_white_space_of_what_stays_is_kept(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    wrapped = passage.replace("w9 ", "w9\n\t")
    texts = {
        f"def f():\n    one\n\n    {wrapped}\n\ttwo  three\n": "def f():\n    one\n\n\ttwo  three\n",
        f"é five {wrapped} six\n\nseven\teight": "é five six\n\nseven\teight",
        f"{wrapped}\n  nine\n  ten": "  nine\n  ten",
        f"red\n  blue {wrapped}\n\n{wrapped}\n": "red\n  blue\n",
        f"green {wrapped}\n\nwhite\n": "green\n\nwhite\n",
        f"\n{wrapped} ": "",
        "one\n  two\n": "one\n  two\n",
    }
    rows = [(0, passage), *enumerate(texts, 1)]
    got = {r.doc_id: r.text for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict(enumerate([passage, *texts.values()]))
