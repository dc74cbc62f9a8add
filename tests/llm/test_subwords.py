"""Pieces, source spans and decoded texts compared with the sentencepiece library."""

import os
import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from jobstar.llm import subwords

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LETTERS = " \n\t\0aéßﬁ①日本ｶﾞ한글가😀́​ ▁½A.<0x0A>"


def odd_texts():
    rng = random.Random(3)
    made = ["".join(rng.choice(LETTERS) for _ in range(rng.randrange(30))) for _ in range(1500)]
    return [*made, "", " ", "  \n ", "a<s>b</s>", " " * 3000, "ab" * 50_000, "word " * 50_000]


def changed_model(change) -> bytes:
    with open(MODEL, "rb") as file:
        model = ModelProto.FromString(file.read())
    change(model)
    return model.SerializeToString()


def with_map(rule, squeeze):
    def change(model):
        compiled = ModelProto.FromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
        model.normalizer_spec.precompiled_charsmap = compiled.normalizer_spec.precompiled_charsmap
        model.normalizer_spec.remove_extra_whitespaces = squeeze
    return change


def with_symbol(model):
    model.pieces[5000].piece, model.pieces[5000].type = "é日", ModelProto.SentencePiece.USER_DEFINED


def with_piece_across_words(model):
    model.pieces[5000].piece = "a▁"


def without_bytes(model):
    model.trainer_spec.byte_fallback = False
    for piece in model.pieces:
        if piece.type == ModelProto.SentencePiece.BYTE:
            piece.type = ModelProto.SentencePiece.UNUSED


@pytest.mark.parametrize("change", [lambda m: None, with_map("nmt_nfkc", False), with_map("nmt_nfkc", True), with_map("nfkc_cf", True),
                                    with_symbol, with_piece_across_words, without_bytes])
def test_pieces_and_spans_equal_the_library(change):
    model = changed_model(change)
    library, coder = SentencePieceProcessor(model_proto=model), subwords.Coder(model)
    for text in odd_texts():
        want = library.encode(text, return_type="proto").pieces
        ids, offsets = coder.encode(text)
        assert ids.tolist() == [p.id for p in want] == library.encode(text), text[:50]
        assert list(zip(offsets[:-1].tolist(), offsets[1:].tolist())) == [(p.begin, p.end) for p in want], text[:50]
        assert coder.decode(ids) == library.decode(ids.tolist())


def test_rows_keep_their_columns(spark):
    rows = [(1, "one two", "x"), (1, "one two", "x"), (None, None, None), (2, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    out = subwords.with_pieces(docs, MODEL).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "", len(r["pieces"]["ids"]), r["pieces"]["offsets"][-1], r["pieces"]["decoded"]) for r in out) == [
        (0, "", 0, 0, ""), (1, "one two", 2, 7, "one two"), (1, "one two", 2, 7, "one two"), (2, "", 0, 0, "")]
    assert subwords.with_pieces(docs.limit(0), MODEL).count() == 0
