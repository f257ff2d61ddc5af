"""Repeated passages against a count of all windows; all texts are made up."""

import random
from collections import Counter

import pytest

from barwise.llm import repeats

LENGTH = 80


def plain(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    result = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        result.append((len(d), sum(gone), sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1])),
                       bytes(c for c, g in zip(d, gone, strict=True) if not g)))
    return result


def texts():
    draw = random.Random(6)
    fresh = lambda n: "".join(draw.choice("abcdeé \n") for _ in range(n))
    quote, long = fresh(150), fresh(900)
    out = [None, "", "a" * 79, "a" * 80, "a" * 81, "ab" * 500, fresh(LENGTH), long, long, long + "x", "y" + long[:400] + "z" + long[401:]]
    out += [fresh(draw.randrange(300)) + quote[draw.randrange(40):] + fresh(draw.randrange(300)) for _ in range(60)]
    twice = fresh(100)
    return [*out, fresh(50) + twice + fresh(30) + twice, fresh(3000)]


@pytest.mark.parametrize("crowd", [1000, 5])
def test_matches_a_count_of_all_windows(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rows = texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(rows)], "doc_id long, text string, start int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in repeats.remove_repeats(docs, LENGTH).collect()}
    assert [got[i] for i in range(len(rows))] == plain(rows)


def test_equal_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "b" * 30 + "c" * 90)] * 2 + [(1, "short")], "doc_id long, text string")
    assert sorted(r.n_removed for r in repeats.remove_repeats(docs, LENGTH).collect()) == [0, 120, 120]
    assert repeats.remove_repeats(docs.limit(0), LENGTH).count() == 0


def test_suffix_array_is_sorted():
    draw = random.Random(9)
    for alphabet in (b"a", b"ab", b"abc\xff", bytes(range(256))):
        for n in (0, 1, 2, 50, 700):
            data = bytes(draw.choice(alphabet) for _ in range(n))
            assert repeats.suffix_array(data, n + 1).tolist() == sorted(range(n), key=lambda i: data[i:])


def test_documents_longer_than_one_pass(monkeypatch):
    monkeypatch.setattr(repeats, "WINDOWS_AT_ONCE", 64)
    data = bytes(random.Random(1).choice(b"abcd") for _ in range(1000))
    _, _, start, windows = repeats.passages(data, LENGTH)
    assert windows.sum() == len(data) - LENGTH + 1 and (start[1:] == start[:-1] + windows[:-1]).all()
