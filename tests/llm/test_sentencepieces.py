"""Piece encoding against the sentencepiece library and against all ways to cut a text."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from orderrisk.llm.sentencepieces import Encoder, PieceModel, decode_documents, encode_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "  two  spaces ", "\n", "tab\tand\r\n", "12345 6.7", "日本語 😀 ﬁ", "m² x²y", "don't __stop__ _a",
       "MiXeD CaSe!!! ###$$$", "é ​ ﻿", "word " * 20_000, "x" * 3000]


def test_bpe_equals_the_library_and_restores_texts(spark):
    rng = random.Random(7)
    library = sentencepiece.SentencePieceProcessor(model_file=PATH)
    texts = ODD + ["".join(rng.choices(" \n.,-_09aeiounrstéüßñ", k=rng.randint(1, 200))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, pieces int")
    encoded = encode_documents(docs, PieceModel.read(PATH))
    rows = {r.doc_id: r for r in encoded.collect()}
    assert [rows[i].pieces for i in range(len(texts))] == library.encode(texts)
    assert all(r.restored and r.n_pieces == len(r.pieces) for r in rows.values())
    decoded = {r.doc_id: r.text for r in decode_documents(encoded, PieceModel.read(PATH)).collect()}
    assert decoded == dict(enumerate(texts))


def test_null_repeated_marked_and_no_rows(spark):
    model = PieceModel.read(PATH)
    docs = spark.createDataFrame([(1, None), (1, None), (2, "a▁b")], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_pieces > 0, r.restored) for r in encode_documents(docs, model).collect()) == [
        (1, False, True), (1, False, True), (2, True, False)]
    assert encode_documents(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_unigram_finds_the_best_sum(seed):
    rng = random.Random(seed)
    pieces = {"".join(rng.choices("ab▁", k=rng.randint(1, 4))) for _ in range(14)} | {"a", "b", "▁"}
    scores = {p: -rng.random() * 5 - 1 for p in pieces}
    model = PieceModel([(None, 0.0), *scores.items()], space_first=False)
    encoder = Encoder(model)

    def best(text):
        sums = [0.0]
        for end in range(1, len(text) + 1):
            sums.append(max(sums[s] + scores[text[s:end]] for s in range(end) if text[s:end] in scores))
        return sums[-1]

    for _ in range(60):
        text = "".join(rng.choices("ab ", k=rng.randint(1, 12)))
        ids = encoder.encode(text)
        assert encoder.decode(ids) == text
        assert sum(model.pieces[i][1] for i in ids) == pytest.approx(best(text.replace(" ", "▁")))
    assert encoder.encode("zz") == [0]


@pytest.mark.parametrize("remembered", [1, 1000])
def test_texts_that_pieces_do_not_give_back_are_told_however_often_they_come(remembered):
    model = PieceModel([(None, 0.0), ("a", -1.0), ("b", -1.0), ("▁", -1.0)], space_first=True)
    encoder = Encoder(model, remembered)
    for text, restored in [("a b", True), ("a z", False), ("b a", True), ("a z", False), ("a▁b", False), ("", True)] * 3:
        packed, same = encoder.encode_packed(text)
        assert (same, len(packed)) == (restored, 4 * len(encoder.encode(text)))
