"""The stages of the corpus pipeline on made-up documents with odd rows."""

import random

import pytest

import corpus_pipeline

PLAIN = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("n", "r", "st", "la", "vi", "po", "x")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def prose(draw, n, *more):
    words = [draw.choice(PLAIN) for _ in range(n)] + list(more)
    draw.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """400 labelled documents, one in four toxic by made-up swear words, and rows with null and shared ids."""
    draw, folder = random.Random(3), str(tmp_path_factory.mktemp("corpus"))
    rude = ["glorp", "snarf", "blech"]
    rows = [(i, prose(draw, 60, *(rude if i % 4 == 0 else ())), f"s{i % 3}") for i in range(400)]
    item = prose(draw, 20)
    odd = {"clean-null": (None, prose(draw, 60), "s0"), "toxic-null": (None, prose(draw, 60, *rude), "s0"),
           "clean-shared": (5, prose(draw, 60), None), "toxic-shared": (5, prose(draw, 60, *rude), "s1"),
           "leak-null": (None, f"{prose(draw, 30)} {item} {prose(draw, 30)}", "s1"), "no-text": (None, None, "s2"),
           "empty": (900, "", "s2"), "copy": (901, rows[1][1], "s2")}
    docs = spark.createDataFrame([(i, t, None, s, len(t or "")) for i, t, s in rows + list(odd.values())], SCHEMA)
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {name: row[1] for name, row in odd.items()}


def after(spark, folder, stage, docs=None):
    docs = spark.read.parquet(f"{folder}/documents.parquet") if docs is None else docs
    return dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)


def test_toxic_rows_go_whatever_their_id(spark, corpus):
    folder, odd = corpus
    found = after(spark, folder, "toxicity")
    rows = found.collect()
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    texts = [r.text for r in rows]
    assert not any("glorp" in (t or "") for t in texts)
    assert {odd[k] for k in ("clean-null", "clean-shared", "leak-null", "no-text", "empty")} <= set(texts)
    assert len(rows) == 300 + 6


def test_one_row_of_each_group_of_copies_stays(spark, corpus):
    folder, odd = corpus
    rows = [(r.doc_id, r.text) for r in after(spark, folder, "near_duplicates").collect()]
    assert (901, odd["copy"]) not in rows and (1, odd["copy"]) in rows and len(rows) == 400 + 7


def test_contaminated_rows_go_whatever_their_id(spark, corpus):
    folder, odd = corpus
    texts = [r.text for r in after(spark, folder, "decontamination").collect()]
    assert odd["leak-null"] not in texts and len(texts) == 400 + 7 and None in texts


def test_mixed_rows_come_from_the_documents(spark, corpus):
    folder, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    given, mixed = {r.source for r in docs.collect()}, after(spark, folder, "mixing")
    assert mixed.columns == docs.columns and {r.source for r in mixed.collect()} <= given and mixed.count() > 300


def test_all_stages_in_turn_and_an_empty_table(spark, corpus, tmp_path):
    folder, _ = corpus
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    rows = sorted((r.start, r.n_tokens) for r in found.collect())
    assert len(rows) > 200 and all(a + n == b for (a, n), (b, _) in zip(rows, rows[1:], strict=False))
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
