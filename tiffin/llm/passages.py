"""Remove passages that a corpus has already held.

Neighbouring windows of words with the same lowest-hashed short run form a path,
and paths meet by that run through one shuffle (see ``repeats``). Only where the
paths of a run differ are they opened into single windows, which then meet by
content. Content is compared by 64-bit hashes. The earliest source of a window
stays, and all later words under a repeated window go.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.repeats import later_windows, met_paths, with_coordinates, with_spans
from tiffin.llm.tokens import BLANK_SEPARATED, Texts, Words, scored_once, words_of

WINDOW = 20
ANCHOR = 8


def _words(texts: Texts) -> Words:
    return words_of(texts, BLANK_SEPARATED)


def _staying(spans: pa.ListScalar, words: int, window: int) -> np.ndarray:
    """Which of a text's words stand under none of its repeated windows."""
    span = spans.values.to_numpy()
    change = np.zeros(words + 1, np.int64)
    np.add.at(change, span >> 16, 1)
    np.add.at(change, (span >> 16) + (span & 0xFFFF) + window - 1, -1)
    return np.cumsum(change[:-1]) == 0


def _kept_words(window: int):
    def kept_words(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            counts, removed, kept = [], [], []
            for text, listed in zip(texts.cast(pa.binary()), spans):
                words = (text.as_py() or b"").split()
                counts.append(len(words))
                if listed.is_valid:
                    words = list(compress(words, _staying(listed, len(words), window).tolist()))
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["n_words", "n_removed", "kept"])

    return kept_words


def _joint(before: bytes, after: bytes, opens: bool) -> bytes:
    """The white space that stays where a passage between ``before`` and ``after`` goes.

    What follows keeps its own indentation if it had its own line, and takes the
    passage's place in the line if not. Of two breaks, the one of more lines stays;
    a passage that ``opens`` the text takes the break after it along.
    """
    if b"\n" not in after:
        return before
    breaks, own = before[:before.rfind(b"\n") + 1], after[:after.rfind(b"\n") + 1]
    if not opens and own.count(b"\n") > breaks.count(b"\n"):
        breaks = own
    return breaks + after[len(own):]


def _without(text: bytes, spans: pa.ListScalar, window: int) -> bytes:
    """``text`` without its repeated words; all else stays byte for byte."""
    edges = np.flatnonzero(np.diff(BLANK_SEPARATED[np.frombuffer(text, np.uint8)] != 0, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    stay = _staying(spans, len(starts), window)
    if not stay.any():
        return b""
    runs = np.flatnonzero(np.diff(~stay, prepend=False, append=False))
    parts, at = [], 0
    for first, end in zip(runs[::2].tolist(), runs[1::2].tolist()):
        left = ends[first - 1] if first else 0
        right = starts[end] if end < len(starts) else len(text)
        before, after = text[left:starts[first]], text[ends[end - 1]:right]
        parts += [text[at:left], after if end == len(starts) else _joint(before, after, first == 0)]
        at = right
    return b"".join([*parts, text[at:]])


def _kept_text(window: int):
    """What stays of texts with repeats; null for the others."""

    def kept_text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            yield pa.array([_without(text.as_py(), listed, window) if listed.is_valid else None
                            for text, listed in zip(texts.cast(pa.binary()), spans)], pa.binary()).cast(pa.string())

    return kept_text


def _with_repeats(documents: DataFrame, window: int, anchor: int) -> DataFrame:
    """Each document as ``row``, with its ``text`` and the ``spans`` of its repeated windows, null without any."""
    keyed = with_coordinates(documents)
    texts = keyed.select("id", "version", "text")
    met = met_paths(texts, _words, window, anchor)
    opened = later_windows(texts, met.where("size > 0"), _words, window).checkpoint()
    return with_spans(keyed, met.where("size < 0").union(opened))


def find_repeats(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``documents`` with a ``repeats`` struct: n_words, n_removed and the ``kept`` words.

    A word goes if a run of ``window`` words that covers it also starts earlier in
    the corpus: under a smaller doc_id or earlier in the same text. Kept words are
    joined by single blanks. Words are what stands between ASCII white space; null
    and empty texts have none. A null doc_id comes first. Rows that share a doc_id
    are separate texts in an order of their own; an exact repeat of a row is the
    same text and gets the same result. Other columns stay.
    """
    kept = scored_once(_kept_words(window), "n_words long, n_removed long, kept string")
    return _with_repeats(documents.drop("repeats"), window, anchor).select("row.*", kept("text", "spans").alias("repeats"))


def remove_repeats(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``documents`` whose ``text`` has lost the words that ``find_repeats`` finds.

    They are cut out of the original text, so line breaks, tabs and indentation of
    what stays are kept. Texts without repeats stay as they are.
    """
    kept = scored_once(_kept_text(window), "string")
    found = _with_repeats(documents, window, anchor).select("row", kept("text", "spans").alias("kept"))
    return found.select(F.col("row").withField("text", F.coalesce("kept", "row.text")).alias("row")).select("row.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every row of ``documents`` at windows of 20 words."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_repeats(documents).select("doc_id", "repeats.n_words", "repeats.n_removed",
                                          F.sha2("repeats.kept", 256).alias("kept_sha256"))
