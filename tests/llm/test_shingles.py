"""Near copies against all pairs of shingle sets."""

import random
import re

import pytest

from tiffin.llm import shingles
from tiffin.llm.shingles import counter_bits, keep_one_of_each, link_shingles, shingle_counts

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def shingle_set(text, size):
    words = WORDS.findall((text or "").translate(UPPER_TO_LOWER))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def expected(rows, size, percent):
    sets = [(i, shingle_set(text, size)) for i, text in rows]
    part = {i: i for i, _ in sets}
    moved = True
    links = [(a, b) for x, (a, s) in enumerate(sets) for b, t in sets[:x]
             if s and t and a is not None and b is not None and 100 * len(s & t) >= percent * len(s | t)]
    while moved:
        moved = False
        for a, b in links:
            if part[a] != part[b]:
                part[a] = part[b] = min(part[a], part[b])
                moved = True
    return sorted(((i if i is not None else -1, len(s), part[i]) for i, s in sets), key=str)


def sample():
    rng = random.Random(8)
    text = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    rows, at = [], 0
    for length in (1, 2, 3, 4, 9, 11, 14, 20, 33, 60, 61, 150, 400, 1500):
        for _ in range(3):
            words = text(length)
            for _ in range(6):
                changed = list(words)
                for _ in range(rng.randrange(1 + length // 25)):
                    changed[rng.randrange(len(changed))] = "x"
                if rng.random() < 0.5:
                    changed += text(rng.randrange(1 + length // 12))
                rows.append((at * 7 % 1009, " ".join(changed)))
                at += 1
    passage = " ".join(text(40))
    rows += [(2000 + i, f"{passage} {' '.join(text(45))}") for i in range(30)]
    rows += [(3000, None), (3001, ""), (3002, " \n"), (3003, " "), (None, rows[0][1]), (5, "W1\tw2"), (3004, "w1 W2"), (3005, "é w2")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("size, percent, tile", [(3, 90, 8192), (5, 80, 8192), (3, 90, 3), (3, 50, 8192)])
def test_components_equal_all_pairs(spark, monkeypatch, size, percent, tile):
    monkeypatch.setattr(shingles, "TILE_ROWS", tile)
    # Small batches, so that runs of equal keys also cross their borders.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000 if tile > 3 else 9)
    rows = sample()
    df = spark.createDataFrame([(*row, 3) for row in rows], "doc_id long, text string, n_shingles int")
    got = link_shingles(df.repartition(5), size, percent).collect()
    assert sorted(((r.doc_id if r.doc_id is not None else -1, r.n_shingles, r.component_id) for r in got), key=str) == expected(
        rows, size, percent)


def test_the_count_table_grows_with_the_texts(spark):
    assert [counter_bits(n) for n in (0, 10**8, 15 * 10**8)] == [21, 21, 25]
    # 70,000 rare shingles crowd a table of 2**8 counters, but not one of 2**22.
    rng = random.Random(3)
    rows = [(f"a passage that recurs {' '.join(str(rng.random()) for _ in range(700))}",) for _ in range(100)]
    texts = spark.createDataFrame(rows, "text string").repartition(3)
    crowded, wide = shingle_counts(texts, 4, 8), shingle_counts(texts, 4, 22)
    assert (crowded > 100).all() and (wide[wide > 0] <= 32).mean() > 0.99
    # One shingle is in all 100 texts: 16 * log2(101) steps.
    assert wide.max() in (106, 107)


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(4, text), (2, text + " x"), (9, text.replace("w50", "y")), (7, "other words"), (8, None), (None, text), (2, text + " x"), (7, "other words")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in keep_one_of_each(df).collect()) == ["2", "7", "8", "None"]
    assert keep_one_of_each(df.limit(0)).count() == 0


def test_different_texts_of_one_id_are_separate(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(100))
    rows = [(3, text("a")), (3, text("b")), (3, text("b")), (3, text("c")), (3, text("c") + " x"), (3, None),
            (1, text("d")), (5, text("a") + " x"), (5, text("e")), (2, text("b") + " x"), (None, text("a"))]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [(r.doc_id, (r.text or "-")[0]) for r in keep_one_of_each(df).collect()]
    assert sorted(got, key=str) == sorted(
        [(3, "a"), (2, "b"), (3, "c"), (3, "-"), (1, "d"), (5, "e"), (None, "a")], key=str)
