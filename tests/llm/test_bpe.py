import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from lossrun.llm import bpe

ODD = ["", " ", "\n\n  x", "a  b   c \t\n d", "it's THE'S we'll", "naïve é日本語 😀👩‍👩‍👧", "x<|endoftext|>y <|endoftext|>", "½ ² Ⅷ ١٢", "\x1c\x1d\x85\xa0  a", "ab" * 400, "́​﻿", "thing1234567.89%%% --- ___"]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))


@pytest.fixture(scope="module")
def codec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE), encoding="utf-8") as file:
        return bpe.BytePairCodec(file.read())


def random_texts():
    rnd = random.Random(3)
    pools = ["abcdefgh  tion", "aé ü\n\t'", "0123 .,-", "".join(map(chr, range(0x20, 0x250))), "日本 語x"]
    return ["".join(rnd.choice(rnd.choice(pools)) for _ in range(rnd.randint(1, 300))) for _ in range(300)]


def test_ids_and_text_equal_the_tokenizers_library(codec, reference):
    for text in ODD + random_texts():
        ids = reference.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == ids, text
        assert codec.decode(np.array(ids)) == reference.decode(ids, skip_special_tokens=False)


def test_every_character_is_split_alike(codec, reference):
    letters = [chr(c) for c in range(0x3000) if not 0xD800 <= c < 0xE000]
    text = "".join(f"a{c}1{c} {c}" for c in letters)
    assert codec.encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_pieces_and_long_words_do_not_change_the_ids(codec, reference, monkeypatch):
    text = " ".join(random_texts()) + "ab" * 500
    monkeypatch.setattr(bpe, "PIECE_CHARS", 50)
    monkeypatch.setattr(bpe, "SHORT_WORD_BYTES", 3)
    codec._known.clear()
    assert codec.encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids
    codec._known.clear()


def test_documents_round_trip(spark, reference):
    texts = [None, *ODD]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    rows = {r.doc_id: r for r in bpe.round_trip(docs).collect()}
    for i, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert {r.doc_id: len(r.ids) for r in bpe.encode_documents(docs).collect()} == {i: rows[i].n_tokens for i in rows}
    assert bpe.round_trip(docs.limit(0)).count() == 0
