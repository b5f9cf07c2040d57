"""SentencePiece encoding that keeps, for every piece, its bytes in the original text.

A model first normalises text: its compiled character map replaces the longest
known prefix at each place, blanks become a visible mark, and one is put in
front. The same steps run here with a record of where every normalised byte
came from, so the lengths of the library's pieces give each piece's original
byte span. Encoding and decoding themselves are the library's.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.tokens import slices

BLANK_MARK = "▁".encode()
MODEL_FILE = "piece_bpe_32k.model"


class CharacterMap:
    """The compiled map of a model: a double-array trie and the replacements it points to."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob, np.uint32, size // 4, 4).tolist() if size else []
        self.texts = blob[4 + size:]
        self.starts = np.array([self._child(self._offset(self.units[0]), byte) is not None for byte in range(256)]
                               ) if self.units else np.zeros(256, bool)

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def _child(self, at: int, byte: int) -> int | None:
        place = at ^ byte
        return place if place < len(self.units) and self.units[place] & 0x800000FF == byte else None

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest key that starts at ``at``."""
        found, node = None, self._offset(self.units[0])
        for end in range(at, len(text)):
            place = self._child(node, text[end])
            if place is None:
                break
            unit = self.units[place]
            node = place ^ self._offset(unit)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.texts[start:self.texts.index(b"\0", start)]
        return found


class Aligner:
    """Normalisation of a model, as the source span of every normalised byte."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix = spec.add_dummy_prefix
        self.squeeze = spec.remove_extra_whitespaces
        self.mark = BLANK_MARK if spec.escape_whitespaces else b" "

    def align(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(normalised bytes, first source byte, end of source) of each normalised byte."""
        data = np.frombuffer(text, np.uint8)
        first = np.arange(len(data))
        last = first + 1
        hits = np.flatnonzero(self.map.starts[data])
        if len(hits):
            data, first, last = self._replace(text, hits.tolist())
        if self.squeeze:
            blank = data == 32
            keep = ~blank | ~np.append(True, blank[:-1])
            data, first, last = data[keep], first[keep], last[keep]
            if len(data) and data[-1] == 32:
                data, first, last = data[:-1], first[:-1], last[:-1]
        if self.prefix and len(data):
            data, first, last = np.append(np.uint8(32), data), np.append(first[0], first), np.append(first[0], last)
        widths = np.where(data == 32, len(self.mark), 1)
        marked = np.repeat(data, widths)
        places = np.cumsum(widths)[data == 32] - len(self.mark)
        for step, byte in enumerate(self.mark):
            marked[places + step] = byte
        return marked, np.repeat(first, widths), np.repeat(last, widths)

    def _replace(self, text: bytes, hits: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the map from left to right; text between keys is copied."""
        parts, firsts, lasts, done = [], [], [], 0
        for at in hits:
            found = self.map.longest(text, at) if at >= done else None
            if found is None:
                continue
            size, new = found
            plain = np.arange(done, at)
            parts += [text[done:at], new]
            firsts += [plain, np.full(len(new), at)]
            lasts += [plain + 1, np.full(len(new), at + size)]
            done = at + size
        plain = np.arange(done, len(text))
        return (np.frombuffer(b"".join([*parts, text[done:]]), np.uint8), np.concatenate([*firsts, plain]),
                np.concatenate([*lasts, plain + 1]))


class Encoder:
    """A loaded model that encodes with an end id and gives every id's source bytes."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        described = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.aligner = Aligner(described.normalizer_spec)
        kinds = described.pieces[0].Type
        # A byte piece stands for one byte, a control piece for none.
        self.widths = np.array([1 if piece.type == kinds.BYTE else 0 if piece.type == kinds.CONTROL
                                else len(piece.piece.encode()) for piece in described.pieces])

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(ids, first byte, end byte) of each text."""
        found = []
        for text, ids in zip(texts, self.library.encode(texts, add_eos=True, num_threads=1)):
            numbers = np.array(ids, np.int32)
            widths = self.widths[numbers]
            unknown = np.flatnonzero(numbers == self.library.unk_id())
            if len(unknown):
                pieces = self.library.encode(text, out_type=str, add_eos=True)
                widths[unknown] = [len(pieces[at].encode()) for at in unknown]
            _, first, last = self.aligner.align(text.encode())
            first, last = np.append(first, last[-1:]), np.append(0, last)
            ends = np.cumsum(widths)
            if not len(first):
                found.append((numbers, ends, ends))
                continue
            starts = first[ends - widths]
            found.append((numbers, starts, np.maximum(starts, last[ends])))
        return found


def encode_texts(documents: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ids, their byte spans in the text, and the decoded text.

    Every text ends with the end id, whose span is empty. A null text counts as
    empty. One row per input row: key, ids, starts, ends, decoded.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # one model file, a few megabytes at most

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            column = batch.column(1).fill_null("")
            for lo, hi, _ in slices(column):
                found = encoder.encode(column[lo:hi].to_pylist())
                decoded = encoder.library.decode([ids.tolist() for ids, _, _ in found], num_threads=1)
                offsets = pa.array(np.cumsum([0, *(len(ids) for ids, _, _ in found)]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(part).astype(np.int32)))
                         for part in zip(*found)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[lo:hi], *lists, pa.array(decoded, pa.string())],
                                                 [key, "ids", "starts", "ends", "decoded"])

    narrow = documents.select(key, text)
    kind = narrow.schema[key].dataType.simpleString()
    return narrow.mapInArrow(encode, f"`{key}` {kind}, ids array<int>, starts array<int>, ends array<int>, decoded string")


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default the 32,000-piece model in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def token_digests(encoded: DataFrame) -> DataFrame:
    """Token counts and SHA-256 digests of ids and decoded texts."""
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the whole ``documents`` table, encoded and decoded again."""
    return token_digests(encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), read_model()))
