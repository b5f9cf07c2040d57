"""Ranked search against a plain loop over all documents and items."""

import math
import random
import re
from collections import Counter

from tiffin.llm import search as module
from tiffin.llm.search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(UPPER_TO_LOWER))


def expected(documents, items, limit):
    bags = [(doc, Counter(terms(text))) for doc, text in documents]
    n_docs, n_terms = sum(bool(bag) for _, bag in bags), sum(bag.total() for _, bag in bags)
    holding = Counter(term for _, bag in bags for term in bag)
    rows = []
    for item, text in items.items():
        scored = []
        for doc, bag in bags:
            length = 75 + 25 * bag.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                        * (10**9 * bag[term] // (1000 * bag[term] + 12 * length)) for term in terms(text) if term in bag)
            if score > 0:
                scored.append((-score, doc if doc is not None else math.inf, doc))
        rows += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:limit], 1)]
    return sorted(rows, key=str)


def test_scores_equal_a_loop_over_everything(spark, monkeypatch):
    rng = random.Random(4)
    words = ["Ü", "straße", "the", "THE", "a1", "x", "é-è", "no_go", "don't"] + [f"w{i}" for i in range(60)]
    text = lambda n: rng.choice([" ", "\n", ". "]).join(rng.choices(words, k=n))
    documents = [(i * 7 % 401, text(rng.randrange(1, 60))) for i in range(400)]
    documents += [(900 + i, documents[0][1]) for i in range(40)]  # equal scores
    documents += [(None, documents[0][1]), (5, documents[3][1]), (990, None), (991, ""), (992, "?!"), (993, "w1 w2 " * 40_000)]
    items = {i: text(rng.randrange(1, 25)) for i in range(30)}
    rows = list(items.items()) + [(40, None), (41, "--"), (42, "unheard"), (3, items[3]), (50, "w1 w2"), (50, "w2 the")]
    items[50] = "w1 w2 w2 the"
    for block in (2_000_000, 1500):
        monkeypatch.setattr(module, "BLOCK_CHARS", block)
        monkeypatch.setattr(module, "SCORES_AT_ONCE", block)
        df = spark.createDataFrame([(*row, 1, 2) for row in documents], "doc_id long, text string, score int, rank int").repartition(5)
        got = search(df, spark.createDataFrame(rows, "item_id long, text string"), 7).collect()
        assert sorted(map(tuple, got), key=str) == expected(documents, items, 7)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a")], "item_id string, text string")
    assert search(documents.limit(0), items).count() == 0
    assert search(documents, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in search(documents, items).collect()] == [("i", 1, 1)]
