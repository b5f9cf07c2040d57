"""Collocations against counting every word run in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tiffin.llm import phrases
from tiffin.llm.phrases import collocations

PIECES, WORDS = re.compile("[.,;:!?\x0a-\x0d]"), re.compile(r"[^\x20\x09]+")
UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows, least, limit):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in PIECES.split((text or "").translate(UPPER_TO_LOWER)):
            words = WORDS.findall(piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, known in counts.items():
        frequent = {p: a for p, a in known.items() if len(p) > 1 and a >= least}
        listed = []
        for p, a in frequent.items():
            score, k = min((2_000_000 * a // (known[p[:k]] + known[p[k:]]), k) for k in range(1, len(p)))
            covered = any(100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                          for q, b in frequent.items() if len(q) > len(p))
            if not covered:
                listed.append((-score, -a, " ".join(p).encode(), known[p[:k]], known[p[k:]]))
        found += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score)
                  for rank, (score, a, p, l, r) in enumerate(sorted(listed)[:limit], 1)]
    return sorted(found)


@pytest.mark.parametrize("at_once", [1 << 22, 500])
def test_phrases_equal_plain_counting(spark, monkeypatch, at_once):
    monkeypatch.setattr(phrases, "RUNS_AT_ONCE", at_once)
    monkeypatch.setattr(phrases, "CHARS_PER_BIN", 20_000)
    rng = random.Random(3)
    vocabulary = ["New", "york", "city", "of", "the", "É", "é", "x y", "(a)"] + [f"w{i}" for i in range(25)]
    rows = []
    for _ in range(500):
        words = rng.choices(vocabulary, k=rng.randrange(0, 40))
        if rng.random() < 0.5:
            words += ["new", "York", "city", "hall"][:rng.randrange(2, 5)]
        rows.append((rng.choice(["en", "en", "en", "de", None, "und"]), "".join(w + rng.choice([" ", " ", "  ", "\t", " ", ". ", "\n"]) for w in words)))
    rows += [("fr", None), ("fr", ""), ("fr", " . "), ("en", "the city. " * 20_000)] + [("xx", "same words here again")] * 200
    df = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(7)
    got = collocations(df, least_count=12, limit=60).collect()
    assert sorted(map(tuple, got)) == expected(rows, 12, 60)


def test_nothing_frequent(spark):
    df = spark.createDataFrame([("en", "a b c"), (None, None)], "lang string, text string")
    assert collocations(df).count() == 0
    assert collocations(df.limit(0)).count() == 0
