"""Token ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import gc
import os
import random
import weakref

import pytest
from tokenizers import Tokenizer

from screenloop.llm.bpe import Encoder, decode_ids, encode_texts, round_trip, with_digests
from tests.llm.corpus import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_equals_the_library(spark, path):
    rng = random.Random(1)
    texts = ODD_TEXTS + [prose(rng, n) for n in (5, 500, 20_000)]
    texts += ["a<|endoftext|>b <|startoftext|>", "ΟΔΟΣ İstanbul", "don't we'LL '''s", "x" * 50_000]
    texts += ["".join(rng.choice("an") for _ in range(rng.randint(1, 40))) for _ in range(300)]
    texts += ["".join(rng.choice("abcdehiklmnorstu' é1") for _ in range(120)) for _ in range(300)]
    library = Tokenizer.from_file(path)
    library.no_truncation()
    docs = documents(spark, texts)
    rows = decode_ids(encode_texts(docs, path), path).collect()
    assert len(rows) == len(texts)
    assert sorted(rows) == sorted(round_trip(docs, path).collect())
    for row in rows:
        expected = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == expected, texts[row["doc_id"]]
        assert row["decoded"] == library.decode(expected, skip_special_tokens=False)


def test_digests_of_no_text(spark, path):
    import hashlib

    empty = hashlib.sha256(b"").hexdigest()
    row = with_digests(decode_ids(encode_texts(documents(spark, [None]), path), path)).first()
    assert tuple(row) == (0, 0, empty, empty)


def test_empty_table(spark, path):
    assert decode_ids(encode_texts(documents(spark, []), path), path).count() == 0


def test_tables_go_with_their_encoder(path):
    with open(path, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    encoder.encode("some words, some more words")
    gone = weakref.ref(encoder)
    gc.disable()
    try:
        del encoder
        assert gone() is None
    finally:
        gc.enable()
