"""Benchmark passages planted in made-up documents, with and without edits."""

import random

from barwise.llm import decontaminate

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("n", "r", "st", "la", "vi", "po", "x")]


def passage(draw, n):
    return [draw.choice(WORDS) for _ in range(n)]


def test_planted_passages_are_found_and_clean_documents_left_alone(spark):
    draw = random.Random(8)
    items = [passage(draw, draw.randrange(15, 60)) for _ in range(30)]
    docs, planted, free = [], set(), 0
    for i in range(300):
        words = passage(draw, draw.randrange(50, 400))
        if i % 2:
            k = draw.randrange(len(items))
            part = decontaminate._edited(items[k], draw.randrange(len(items[k]) // 6), draw) if i % 4 == 1 else items[k]
            at = draw.randrange(len(words))
            words[at:at] = [w.title() + draw.choice(["", ",", "."]) for w in part]
            planted.add((i, k))
        docs.append((i, " ".join(words), "extra"))
    docs += [(900, None, None), (901, "", None), (902, "kan " * 50_000, None)]
    benchmark = [(k, " ".join(x)) for k, x in enumerate(items)] + [(97, None), (98, ""), (99, "kan")]
    table = spark.createDataFrame(benchmark, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in decontaminate.benchmark_matches(
        spark.createDataFrame(docs, "doc_id long, text string, item_id string"), table).collect()}
    assert set(got) <= planted and len(got) >= 0.98 * len(planted)
    assert all(got[i, k] == 0 for i, k in planted if i % 4 == 3)
    in_blocks = decontaminate.benchmark_matches(
        spark.createDataFrame(docs, "doc_id long, text string, item_id string"), table, block_chars=2000)
    assert {(r.doc_id, r.item_id) for r in in_blocks.collect()} == set(got)
    assert decontaminate.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string, x string"), table.limit(0)).count() == 0


def test_best_match_is_the_edit_distance_to_any_part():
    assert decontaminate.best_match(list("abcd"), list("xxabcdyy")) == 0
    assert decontaminate.best_match(list("abcd"), list("xxabdyy")) == 1
    assert decontaminate.best_match(list("abcd"), list("xxabzcdyy")) == 1
    assert decontaminate.best_match(list("ab"), []) == 2
