"""Rank all documents for each benchmark item by the words they share.

The items' terms go into one Aho-Corasick automaton. Each term has a blank on
both sides, and so have the words of a text, so only whole words match. The
automaton reads the texts twice: once to count in how many documents each term
stands, and once to score every document for every item. No index of the
documents is made. Each task keeps only its best documents for each item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tiffin.llm.ranking import first_rows
from tiffin.llm.tokens import LETTERS_AND_DIGITS, runs_within, slices

LISTED = 20
BLOCK_CHARS = 2_000_000
SCORES_AT_ONCE = 1 << 20
NO_ID = (1 << 63) - 1  # stands for a null doc_id, behind all others

# A-Z in lower case, and a blank for every byte that belongs to no term.
FOLDED = bytes(32 if not LETTERS_AND_DIGITS[byte] else byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))


def folded(text: bytes) -> str:
    """A text's terms between blanks, one character per byte."""
    return f" {text.translate(FOLDED).decode('latin-1')} "


def count_terms(text: str) -> int:
    """The number of terms of a folded text."""
    blank = np.frombuffer(text.encode("latin-1"), np.uint8) == 32
    return int(np.count_nonzero(blank[:-1] & ~blank[1:]))


@dataclass(frozen=True)
class Queries:
    """A block of items: their ids, all their terms, and for each term the items that hold it."""

    ids: list
    terms: list[str]
    starts: np.ndarray   # where each term's entries begin in the next two; one more than there are terms
    items: np.ndarray    # places in ``ids``
    repeats: np.ndarray  # how often the term stands in that item

    @classmethod
    def of(cls, items: list[tuple[object, list[str]]]) -> Queries:
        held: dict[str, list[tuple[int, int]]] = {}
        for number, (_, texts) in enumerate(items):
            for term, repeats in Counter(word for text in texts for word in folded(text.encode()).split(" ") if word).items():
                held.setdefault(term, []).append((number, repeats))
        entries = np.array([entry for term in held.values() for entry in term], np.int64).reshape(-1, 2)
        starts = np.cumsum([0, *(len(term) for term in held.values())])
        return cls([name for name, _ in items], list(held), starts, entries[:, 0], entries[:, 1])

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        found.add_word("\n", -1)  # never in a folded text; an automaton without words can't be used
        for number, term in enumerate(self.terms):
            found.add_word(f" {term} ", number)
        found.make_automaton()
        return found


def _term_counts(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[tuple[np.ndarray, list[int], list[Counter]]]:
    """(doc_ids, numbers of terms, occurrences of the items' terms) of one slice of texts after another."""
    automaton = queries.automaton()
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for lo, hi, texts in slices(batch.column("text")):
            sizes, counts = [], []
            for row in range(len(texts)):
                text = folded(texts.text(row))
                sizes.append(count_terms(text))
                counts.append(Counter(map(itemgetter(1), automaton.iter(text))))
            yield ids[lo:hi], sizes, counts


def _document_counts(shared: Broadcast):
    """Per task, the documents that hold each term; term -1 has all documents with a term, and their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding: Counter = Counter()
        documents = words = 0
        for _, sizes, counts in _term_counts(batches, shared.value):
            documents += sum(size > 0 for size in sizes)
            words += sum(sizes)
            for found in counts:
                holding.update(found.keys())
        yield pa.RecordBatch.from_pydict({"term": [-1, *holding], "documents": [documents, *holding.values()],
                                          "words": [words, *(0 for _ in holding)]})

    return count


def _best(columns: tuple[np.ndarray, ...], limit: int) -> tuple[np.ndarray, ...]:
    """The first ``limit`` (item, score, doc_id) of each item: high scores first, then low ids."""
    item, score, doc = columns
    order = np.lexsort((doc, -score, item))
    item = item[order]
    place = np.arange(len(item)) - np.searchsorted(item, item)
    return tuple(column[order][place < limit] for column in columns)


def _scores(queries: Queries, weights: np.ndarray, lengths: list[int], counts: list[Counter]) -> np.ndarray:
    """Scores of each document (row) for each item (column)."""
    term = np.fromiter((term for found in counts for term in found), np.int64)
    times = np.fromiter((times for found in counts for times in found.values()), np.int64)
    row = np.repeat(np.arange(len(counts)), [len(found) for found in counts])
    gain = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * np.array(lengths, np.int64)[row]))
    scores = np.zeros((len(counts), len(queries.ids)), np.int64)
    held = np.diff(queries.starts)
    # Each term of a document adds to all items that hold it.
    for part in np.array_split(np.arange(len(term)), held[term].sum() // SCORES_AT_ONCE + 1):
        owner, entry = runs_within(queries.starts[term[part]], held[term[part]])
        np.add.at(scores, (row[part][owner], queries.items[entry]), gain[part][owner] * queries.repeats[entry])
    return scores


def _scorer(shared: Broadcast, weights: np.ndarray, documents: int, words: int, limit: int, id_type: pa.DataType):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        step = max(SCORES_AT_ONCE // max(len(queries.ids), 1), 1)
        for ids, sizes, counts in _term_counts(batches, queries):
            for lo in range(0, len(ids), step):
                lengths = [75 + 25 * size * documents // max(words, 1) for size in sizes[lo:lo + step]]
                scores = _scores(queries, weights, lengths, counts[lo:lo + step])
                least = np.partition(scores, -limit, axis=0)[-limit] if len(scores) > limit else 0
                at, item = np.nonzero((scores >= least) & (scores > 0))
                fresh = item, scores[at, item], ids[lo + at]
                best = _best(tuple(np.concatenate(pair) for pair in zip(best, fresh)), limit)
        item, points, doc = best
        yield pa.RecordBatch.from_arrays(
            [pa.array([queries.ids[at] for at in item.tolist()], id_type), pa.array(doc), pa.array(points)],
            ["item_id", "doc_id", "score"])

    return score


def _item_blocks(items: DataFrame) -> Iterator[Queries]:
    """The items in groups of about ``BLOCK_CHARS`` characters, so that what is broadcast has a bounded size."""
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // BLOCK_CHARS + 1
    for number in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number)
        rows = chosen.groupBy("item_id").agg(F.collect_set("text").alias("texts")).collect()
        yield Queries.of([(row.item_id, row.texts) for row in rows])


def search(documents: DataFrame, items: DataFrame, limit: int = LISTED) -> DataFrame:
    """The ``limit`` best documents for each item: item_id, rank, doc_id and score.

    A term counts more the fewer documents hold it, and less in a long document;
    equal scores are ranked by doc_id. Documents that share no term with an item
    are not listed for it, so an item without terms has no rows. Item rows with
    the same item_id are one item that has the terms of each different text.
    Repeated documents are ranked each; a document without a doc_id comes last
    among equals. Other columns are ignored.
    """
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    id_type = items.schema["item_id"].dataType
    schema = f"item_id {id_type.simpleString()}, doc_id long, score long"
    ranked = None
    for queries in _item_blocks(items):
        shared = documents.sparkSession.sparkContext.broadcast(queries)
        counts = (texts.mapInArrow(_document_counts(shared), "term long, documents long, words long")
                  .groupBy("term").agg(F.sum("documents"), F.sum("words")).collect())
        known = {term: (holding, words) for term, holding, words in counts}
        all_documents, all_words = known.get(-1, (0, 0))
        weights = np.array([math.floor(1000 * math.log((2 * all_documents + 2) / (2 * known.get(term, (0, 0))[0] + 1)))
                            for term in range(len(queries.terms))], np.int64)
        found = texts.mapInArrow(_scorer(shared, weights, all_documents, all_words, limit, to_arrow_type(id_type)), schema)
        best = first_rows(found, "item_id", [F.desc("score"), F.col("doc_id")], limit)
        ranked = best if ranked is None else ranked.union(best)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents closest to each item of ``benchmark``, out of the whole ``documents`` table."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
