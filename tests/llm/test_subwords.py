"""Subword encoding against the library, and the recorded source bytes."""

import numpy as np
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from tiffin.llm.subwords import Aligner, encode_texts, read_model, token_digests

TEXTS = [None, "", " ", "  two  blanks ", "Plain words.", "naïve café\n\ttabs", "日本語 🙂 ▁ mark", "á ﬁ ①",
         "long text " * 20_000]


def test_ids_and_decoded_text_are_the_librarys(spark):
    model = read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    documents = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = encode_texts(documents, model).collect()
    want = [(i // 2, library.encode(t or "", add_eos=True)) for i, t in enumerate(TEXTS)]
    assert sorted((r.doc_id, r.ids, r.decoded) for r in rows) == sorted((i, ids, library.decode(ids)) for i, ids in want)
    assert token_digests(encode_texts(documents.limit(0), model)).count() == 0


def test_spans_cover_the_text_in_order(spark):
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in encode_texts(documents, read_model()).collect():
        text = (TEXTS[row.doc_id] or "").encode()
        pieces = [text[a:b] for a, b in zip(row.starts, row.ends)]
        assert b"".join(pieces) == text
        for number, piece in zip(row.ids, pieces):
            if not library.is_byte(number) and not library.is_control(number):
                assert library.id_to_piece(number).replace("▁", " ").strip() == piece.decode().replace("▁", " ").strip()


def test_character_map_alignment_equals_the_librarys():
    for rule in ("nmt_nfkc", "nmt_nfkc_cf", "identity"):
        library = sentencepiece.SentencePieceNormalizer(rule_name=rule)
        spec = sentencepiece_model_pb2.NormalizerSpec.FromString(library.serialized_normalizer_spec())
        aligner = Aligner(spec)
        for text in [t for t in TEXTS[:8] if t] + ["ｱﾊﾟｰﾄ ①é  x", "㍿　Ａ́b "]:
            normal, places = library.normalize(text, with_offsets=True)
            data, first, _ = aligner.align(text.encode())
            assert data.tobytes().decode() == normal
            starts = np.flatnonzero((data & 0xC0) != 0x80)
            own = [len(text.encode()[:first[at]].decode()) for at in starts]
            assert own == places[:len(own)]
