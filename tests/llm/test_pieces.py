"""Piece encoding equals the sentencepiece library on made-up texts."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from wordtide.llm import pieces


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)


def made_up_texts(n: int) -> list[str]:
    rng = random.Random(6)
    pool = ["the", "ing", "ation", "hello", "un", "der", " ", "  ", "    ", "\n", "\r", "\t", "\0", "▁", "　", "<s>", "<0x0A>", "é", "é", "好", "𝔘", "ß", "ا", "12", "...", ");", *"aeiostnrT"]
    texts = ["".join(rng.choice(pool) for _ in range(rng.randrange(30))) for _ in range(n)]
    return [*texts, " " * 3001, "a" * 5000, "".join(rng.choice("abcdefgh") for _ in range(20000)), "好" * 999]


def test_encoding_equals_the_library(path):
    library, encoder = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceModel.read(path).ready()
    for text in made_up_texts(4000):
        ids = library.encode(text)
        got = np.frombuffer(encoder.encode(text), "<i4").tolist()
        assert got == ids, text[:80]
        assert encoder.decode(got) == library.decode(ids)
    for ids in ([3, 229, 165], [229, 165, 189], [0, 5, 1, 300]):
        assert encoder.decode(ids) == library.decode(ids)


def test_whole_table(spark, path, tmp_path):
    texts = [None, "", "same", "same", *made_up_texts(50)]
    rows = [(i, t, i, "old") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, ids int, decoded string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in pieces.document_pieces(spark, str(tmp_path)).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), library.decode(ids))]
        assert [got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256] == [len(ids), *digests]


def test_empty_table(spark, path):
    assert pieces.encode_pieces(spark.createDataFrame([], "text string"), path, decode=True).collect() == []
