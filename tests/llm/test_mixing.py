"""Mixing against plainly computed targets and the properties of a mix."""

import random
import re

import pytest

from barwise.llm import mixing

DOCS = "doc_id long, text string, source string, size string, block int"


def plain_targets(sizes):
    """Share by weight; give what is cut off to the others, until none is above its limit."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    full, open_ = {}, set(order)
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        share = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not above:
            return full | share
        full |= {s: 3.0 * sizes[s] for s in above}
        open_ -= above


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(1)
    rows = []
    for i in range(400):
        source = "hot" if i % 3 == 0 else draw.choice(["a", "b", "é", "z", None])
        rows.append((i, " ".join("w" * draw.randrange(1, 9) for _ in range(draw.randrange(0, 900))) + " ", source, "x", 1))
    return [*rows, (400, None, "empty source", None, None), (401, "\n", None, None, None), (402, "one", "tiny", None, None)]


def test_targets_and_taken_words(spark, corpus):
    docs = spark.createDataFrame(corpus, DOCS)
    got = mixing.taken_words(mixing.mix_sources(docs)).collect()
    assert len(got) == len(corpus)
    source = {r[0]: r[2] for r in corpus}
    count = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in corpus}
    sizes = {s: sum(n for i, n in count.items() if source[i] == s) for s in source.values()}
    targets = plain_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r["size"] == count[r.doc_id] and r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(targets[source[r.doc_id]])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
    for s, words in taken.items():
        assert words == pytest.approx(targets[s], rel=0.05, abs=64)
    again = mixing.taken_words(mixing.mix_sources(docs.repartition(7))).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, got), key=str)


def test_permutation_visits_every_block_once(spark):
    slots = spark.range(1000).selectExpr("id AS turn", "1000L AS blocks", "3 AS source_no", "0L AS epoch")
    blocks = [r.block for r in mixing._permuted(slots, 7).orderBy("turn").collect()]
    assert sorted(blocks) == list(range(1000)) and blocks != list(range(1000))


def test_mixed_texts_hold_the_taken_words(spark, corpus):
    docs = mixing.numbered(spark.createDataFrame(corpus, DOCS))
    mix = mixing.mix_sources(docs)
    taken = {r.doc_id: r.taken for r in mixing.taken_words(mix).collect()}
    found = dict.fromkeys(taken, 0)
    mixed = mixing.mixed_documents(docs, mix)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        found[r.doc_id] += len(r.text.split())
    assert found == taken
    assert mixing.taken_words(mixing.mix_sources(docs.limit(0))).count() == 0


def test_rows_with_null_or_repeated_ids_get_their_own_words(spark):
    rows = [(i, " ".join(f"{name}{w}" for w in range(100)), "one source") for name, i in (("a", None), ("b", None), ("c", 1), ("d", 1), ("d", 1), ("e", 2))]
    docs = mixing.numbered(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    mix = mixing.mix_sources(docs)
    mixed = [(r.doc_id, w) for r in mixing.mixed_documents(docs, mix).collect() for w in r.text.split()]
    assert len(mixed) == sum(r.taken for r in mixing.taken_words(mix).collect()) > 500
    assert {(i, w[0]) for i, w in mixed} == {(i, t[0]) for i, t, _ in rows}
