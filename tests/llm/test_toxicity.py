"""Toxicity scores: exact neighbours, held-out accuracy, odd rows. All texts are made up."""

import math
import random

import numpy as np

from barwise.llm import toxicity

PLAIN = [f"plain{c}" for c in "abcdefghijklmnopqrstuvwxyz"]
RUDE = ["glorp", "snarf", "blech"]  # made-up swear words


def corpus(n, seed=0):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words = [draw.choice(PLAIN)[::-1] for _ in range(draw.randrange(5, 120))]
        toxic = int(i % 5 == 0)
        if toxic:
            words[draw.randrange(len(words))] = draw.choice(RUDE) + draw.choice(["", "ing", "er"])
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = corpus(600)
    odd = [(1000, None), (1001, ""), (1002, "glorp " * 30_000), (1003, "...")]
    docs = spark.createDataFrame([(i, t, 1) for i, t, _ in rows] + [(i, t, 1) for i, t in odd],
                                 "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 4] + [(1001, None), (5000, 1), (None, 1)],
                                   "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got.values())
    held_out = [(got[i].score >= 0.5) == bool(y) for i, _, y in rows if i % 4 == 0]
    assert sum(held_out) / len(held_out) > 0.98
    assert got[1002].score > 0.5 > max(got[i].score for i in (1000, 1001, 1003))
    assert all(e.toxic for e in got[1002].evidence) and got[1002].evidence


def test_without_two_classes_every_score_is_the_same(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert len({r.score for r in toxicity.score_toxicity(docs, none).collect()}) == 1
    assert toxicity.score_toxicity(docs.limit(0), none).count() == 0


def test_nearest_examples_are_exact():
    draw = random.Random(2)
    vectors = []
    for _ in range(900):
        terms = np.array(sorted(draw.sample(range(30), draw.randrange(1, 6))), np.int32)
        weights = np.array([draw.random() + 0.01 for _ in terms])
        vectors.append((terms, (weights / np.sqrt(weights @ weights)).astype(np.float32)))
    vectors += vectors[:50] + [(np.empty(0, np.int32), np.empty(0, np.float32))]
    index = toxicity.BlockMaxIndex(vectors, 30)
    dense = np.zeros((len(vectors), 30))
    for row, (terms, weights) in zip(dense, vectors, strict=True):
        row[terms] = weights
    for i in [*range(60), 950]:
        plain = [(-c, at) for c, at in sorted((-round(c, 9), at) for at, c in enumerate(dense @ dense[i]) if c > 0)[:25]]
        got = index.nearest(*vectors[i], 25)
        assert [at for _, at in got] == [at for _, at in plain]
        assert all(math.isclose(a, b, abs_tol=1e-8) for (a, _), (b, _) in zip(got, plain, strict=True))


def test_repeated_rows_and_double_labels(spark):
    """Copies of one text with both labels vote with their mean, and equal texts score alike."""
    rows = [(i, t) for i, t, _ in corpus(400)] + [(1000 + i, "glorp glorp mild words here") for i in range(300)]
    labels = [(i, y) for i, _, y in corpus(400)] + [(1000 + i, 1) for i in range(300)] + [(1000, 0), (1000, 0)]
    docs = spark.createDataFrame([*rows, (None, rows[-1][1]), rows[-1]], "doc_id long, text string")
    got = toxicity.score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    copies = {r.score for r in got if r.doc_id is None or r.doc_id >= 1000}
    assert len(got) == len(rows) + 2 and len(copies) == 1 and copies.pop() > 0.9


def test_words_that_only_differ_late_or_are_rare_in_a_text_tell_too(spark):
    """Toxic words are many, each in a few texts, and begin like words of other texts."""
    draw = random.Random(4)
    ends = [a + b for a in "bdfgklmn" for b in "aeiou"]
    rows = []
    for i in range(900):
        words = [draw.choice(PLAIN)[::-1] for _ in range(150)] + ["grumpf" + draw.choice(ends).upper() * 2 for _ in range(i % 2)]
        toxic = int(i % 6 == 0)
        words += ["grumpf" + draw.choice(ends) for _ in range(5 * toxic)]
        draw.shuffle(words)
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    held_out = [(scores[i] >= 0.5, y) for i, _, y in rows if i % 5 == 0]
    assert sum(p for p, y in held_out if y) >= 0.9 * sum(y for _, y in held_out)
    assert sum(p for p, y in held_out if not y) <= 0.02 * len(held_out)
