"""Encoding in chunks against encoding whole texts, and the way back."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barwise.llm import byte_tokens

ODD = ["'re 'll've  \n\n x's", "A", " ", "\n \n", "é", "字", "1½", "--", "\u0558", "\U0001f600", "word ", "don't", "\u3000", "\x1c"]


@pytest.fixture(scope="module")
def tokenizer():
    return byte_tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_round_trip_equals_encoding_whole_texts(spark, tokenizer):
    rng = np.random.default_rng(3)
    texts = [None, "", "  ", "short text", "short text", *("".join(rng.choice(ODD, n)) for n in (5, 300, 900, 3000)),
             "".join(rng.choice([x for x in ODD if x != "\u0558"], 5000)), "a" * 700 + " b" * 300, "word and " * 50 + "\n" * 400 + "x" * 90,
             "<|endoftext|> " * 40, "don't we'll " * 200]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    encoded = byte_tokens.encode(docs, tokenizer, chunk=200, overlap=60)
    rows = byte_tokens.decode(encoded, tokenizer).orderBy("doc_id").collect()
    plain = byte_tokens._encoding(tokenizer)
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for r, text in zip(rows, texts, strict=True):
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode_ordinary(text or "")
        assert (r.n_tokens, bytes(r.bytes)) == (len(r.ids) // 4, (text or "").encode())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([x for x in ODD if x != "\u0558"]), max_size=40).map("".join))
def test_texts_may_be_cut_at_any_boundary(tokenizer, text):
    plain = byte_tokens._encoding(tokenizer)
    for cut in byte_tokens.boundaries(text, tokenizer.pattern):
        assert plain.encode_ordinary(text[:cut]) + plain.encode_ordinary(text[cut:]) == plain.encode_ordinary(text)


def test_most_chunks_are_encoded_apart(spark, tokenizer):
    docs = spark.createDataFrame([(1, "one two, three's 45\n" * 200)], "doc_id long, text string").withColumn("text", F.col("text").cast("binary"))
    chunks = byte_tokens._chunks(docs, tokenizer, 200, 60, "bigint")
    found = byte_tokens._handovers(chunks, tokenizer.pattern, 200, 60).collect()
    assert len(found) == 20 and all(r.apart for r in found)


def test_invalid_bytes_and_empty_table(spark, tokenizer):
    docs = spark.createDataFrame([(None, bytearray(b"a\xffb"))], "doc_id long, text binary")
    row = byte_tokens.decode(byte_tokens.encode(docs, tokenizer), tokenizer).first()
    assert (row.doc_id, bytes(row.bytes)) == (None, "a\ufffdb".encode())
    assert byte_tokens.encode(docs.filter("false"), tokenizer).count() == 0
