"""Byte-pair encoding against the tokenizers library, and its round trip."""

import hashlib
import os

import pytest
from tokenizers import Tokenizer

from digitspark.llm import bpe

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")

TEXTS = [
    None, "", " \n\t ", "x", "The MODEL's 45 trains, isn't it?  naïve café", "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> b<|endoftext|>c",
    "éa ́b c d \u0085e \x1cf\x00g", "中文没有空格 日本語テキスト ไทย ΑΣ ΣΑΣ İstanbul", "😀👩‍👩‍👧 ﬁ ½ ²", "aaaaaaaaaaaaaaaaaaaaaaaaaaa" * 40,
    "word " * 30_000, "<|endoftext", "﻿abc ​def",
]


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_text_equal_those_of_the_library(name):
    library = Tokenizer.from_file(tokenizer_file(name))
    with open(tokenizer_file(name), encoding="utf-8") as f:
        own = bpe.BytePairs(f.read())
    for text in TEXTS[1:]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert memoryview(own.encode(text)).cast("i").tolist() == ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_columns_of_texts(spark, tmp_path):
    library = Tokenizer.from_file(tokenizer_file())
    rows = [(k, text, "kept", 7) for k, text in enumerate([*TEXTS, TEXTS[4]])]
    spark.createDataFrame(rows, "doc_id long, text string, `ids_sha256` string, token_ids int").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    encoded = bpe.encode(docs, tokenizer_file())
    assert encoded.columns == ["doc_id", "ids_sha256", "token_ids"]
    decoded = {r["doc_id"]: r for r in bpe.decode(encoded, tokenizer_file()).collect()}
    got = {r["doc_id"]: r for r in bpe.document_tokens(spark, str(tmp_path), tokenizer_file()).collect()}
    assert len(got) == len(rows)
    for k, text, _, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        assert decoded[k]["text"] == back and decoded[k]["ids_sha256"] == "kept"
        digests = [hashlib.sha256(s.encode()).hexdigest() for s in (" ".join(map(str, ids)), back)]
        assert tuple(got[k]) == (k, len(ids), *digests)
    assert bpe.decode(bpe.encode(docs.limit(0), tokenizer_file()), tokenizer_file()).count() == 0
