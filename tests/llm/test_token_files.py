"""Token files against plain encoding, and their layout."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from barwise.llm import token_files
from barwise.llm.jobs import tokenizer_json

TEXTS = [None, "", "It's A test, isn't IT? 123", "x\x1cy z w <|endoftext|> é ́", "tab\tand\nline  " * 900, "ΑΣ ß İ A\u0301, 'S.",
         "<|ENDOFTEXT|> THE, the. the., The",          "It's A test, isn't IT? 123"]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tokens"))
    rows = [(10 * i, t, "extra") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    shards = token_files.write_token_files(docs, folder, tokenizer_json(), end_id=2, sequence_length=16)
    return folder, shards.orderBy("shard").collect()


def test_round_trip_equals_encoding_whole_texts(spark, written):
    plain = Tokenizer.from_str(tokenizer_json())
    start = 0
    rows = token_files.read_token_files(spark, written[0]).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == [10 * i for i in range(len(TEXTS))]
    for r, text in zip(rows, TEXTS, strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert (r.start, r.n_tokens) == (start, len(ids))
        start += len(ids)


def test_sequences_have_equal_length_and_are_views_of_the_file(written):
    for row in written[1]:
        shard = token_files.Shard(written[0], row.name)
        n = sum(shard.tokens.get_batch(i).num_rows for i in range(shard.tokens.num_record_batches))
        ids = b""
        for i in range(n):
            part, mask = shard.sequence(i)
            assert len(part) == len(mask) == 16 and not part.flags.owndata
            assert mask.all() or i == n - 1
            ids += part[mask == 1].astype("<u4").tobytes()
        assert ids == shard.ids(0, row.n_tokens)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = os.path.join(tmp_path, "none")
    assert token_files.write_token_files(docs, folder, tokenizer_json(), end_id=2).count() == 0
    assert token_files.read_token_files(spark, folder).count() == 0
