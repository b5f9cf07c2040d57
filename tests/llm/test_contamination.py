"""Benchmark overlaps against a search of every window."""

import random
import re

from tiffin.llm import contamination
from tiffin.llm.contamination import find_overlaps, remove_contamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORDS.findall((text or "").translate(UPPER_TO_LOWER))


def expected(text, items, window=10):
    found, hit, names = words(text), set(), set()
    for name, item in items:
        parts = words(item)
        size = min(window, len(parts))
        wanted = {tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)} if parts else set()
        for i in range(len(found) - size + 1):
            if tuple(found[i:i + size]) in wanted:
                hit |= set(range(i, i + size))
                names.add(str(name))
    return len(found), len(hit), sorted(names)


def sample():
    rng = random.Random(3)
    vocabulary = ["a", "b", "c", "Dé", "e-f", "g7", "日本", "zz"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(1, text(30)), (2, text(25)), (2, text(12)), (3, None), (4, ""), (5, text(6)), (None, text(40)), (7, "!!")]
    items.append((8, "a " * 14))
    texts = [None, "", "!!!", text(9)]
    for _ in range(60):
        parts = items[rng.choice([0, 1, 2, 5, 6, 8])][1].split()
        cut = rng.randrange(len(parts))
        texts.append(f"{text(rng.randrange(30))} {' '.join(parts[cut:cut + rng.randrange(25)]).upper()}, {text(12)}")
    return items, texts + texts[-3:] + [text(4000)]


def test_overlaps_equal_search_in_one_and_many_blocks(spark, monkeypatch):
    items, texts = sample()
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    named = [("" if name is None else name, item) for name, item in items]
    want = [(i, *expected(text, named)) for i, text in enumerate(texts)]
    assert any(row[2] for row in want) and not all(row[2] for row in want)
    for limit in (contamination.BLOCK_CHARS, 60):
        monkeypatch.setattr(contamination, "BLOCK_CHARS", limit)
        rows = find_overlaps(documents, benchmark).collect()
        assert sorted((r.doc_id, r.overlaps.n_words, r.overlaps.n_hit, r.overlaps["items"]) for r in rows) == want


def test_passages_are_cut_and_mostly_copied_texts_dropped(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    texts = [f"{' x' * 20} {passage}. é {' y' * 9}", passage, "clean text", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = remove_contamination(documents, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert {r.doc_id: r.text for r in kept.collect()} == {
        0: f"{' x' * 20} . é {' y' * 9}", 2: "clean text", 3: None}
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert remove_contamination(documents, nothing).count() == 4
    assert remove_contamination(documents.limit(0), nothing).count() == 0
