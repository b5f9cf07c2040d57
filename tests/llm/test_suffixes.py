"""Repeated byte strings against a search of every window."""

import random

import numpy as np
import pytest

from tiffin.llm import suffixes
from tiffin.llm.suffixes import equal_suffixes, find_repeated_bytes


def expected(rows, window):
    """Rows in corpus order -> (bytes, removed bytes, removed runs, kept bytes)."""
    seen, out = set(), []
    for _, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - window + 1):
            if data[i:i + window] in seen:
                gone[i:i + window] = True
            seen.add(data[i:i + window])
        runs = int((np.diff(gone, prepend=False) & gone).sum())
        out.append((len(data), int(gone.sum()), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def sample(letters, seed):
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice(letters) for _ in range(n))
    passages = [text(rng.randrange(20, 500)) for _ in range(6)]
    rows = [None, "", "a" * 400, "ab" * 200, text(99), passages[0]]
    for _ in range(60):
        part = list(rng.choice(passages))
        for _ in range(rng.randrange(4)):
            part[rng.randrange(len(part))] = "é"
        rows.append(text(rng.randrange(60)) + "".join(part[rng.randrange(len(part)):]) + "".join(part) + text(9))
    return [(None, passages[3])] + [(i * 3 - 50, row) for i, row in enumerate(rows + rows[8:12] + [text(30_000)])]


@pytest.mark.parametrize("letters, window, anchor, limit", [
    ("abcdefghijklmnopqrstuvwxyz é", 100, 24, 30_000), ("ab", 20, 6, 30_000), ("abcdefgh", 33, 8, 5), ("abc", 7, 3, 50)])
def test_kept_bytes_equal_search(spark, monkeypatch, letters, window, anchor, limit):
    monkeypatch.setattr(suffixes, "CLASS_ROWS", limit)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000 if limit > 50 else 7)
    rows = sample(letters, window)
    df = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, id string").repartition(5)
    result = find_repeated_bytes(df, window, anchor)
    assert result.columns == ["doc_id", "text", "id", "repeats"]
    got = {r.doc_id: tuple(r.repeats) for r in result.collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == dict(zip([i for i, _ in rows], expected(rows, window)))


def test_suffixes_group_by_equal_windows():
    rng = np.random.default_rng(2)
    for window in (5, 32, 61):
        data = np.concatenate([rng.integers(0, 2, 900), np.tile(rng.integers(0, 2, 70), 9), np.zeros(window + 8)]).astype(np.uint8)
        starts = np.arange(len(data) - window - 8)
        leaves = {}
        for round_, (members, leaf) in enumerate(equal_suffixes(data, starts, np.zeros(len(starts), np.int64), window)):
            for member, number in zip(members.tolist(), leaf.tolist()):
                leaves.setdefault((round_, number), set()).add(member)
        want = {}
        for start in starts.tolist():
            want.setdefault(data[start:start + window].tobytes(), set()).add(start)
        assert {frozenset(s) for s in leaves.values() if len(s) > 1} == {frozenset(s) for s in want.values() if len(s) > 1}


def test_empty_table(spark):
    assert find_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
