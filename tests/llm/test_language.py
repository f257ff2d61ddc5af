"""Language identification on made-up languages: held-out accuracy and odd rows."""

import random

import numpy as np

from barwise.llm import language

SYLLABLES = {"aa": ["ka", "lo", "mi", "ru"], "bb": ["sch", "ei", "tz", "un"], "cc": ["ción", "que", "ña", "lo"]}


def text(lang, draw, words=40):
    return " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randrange(1, 4))) for _ in range(words))


def test_held_out_accuracy_and_odd_rows(spark):
    draw = random.Random(1)
    truth = [draw.choice(["aa", "aa", "aa", "bb", "cc"]) for _ in range(400)]
    rows = [(i, text(x, draw), x if i % 4 else None, "x") for i, x in enumerate(truth)]
    odd = [(900, None, "aa", None), (901, "", "aa", None), (902, "123 !?", "bb", None), (903, text("bb", draw, 60_000), None, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    model = language.fit_language_model(docs)
    got = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got.values())
    held_out = [got[i].lang_pred == x for i, x in enumerate(truth) if i % 4 == 0]
    assert sum(held_out) / len(held_out) > 0.97
    assert [got[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "bb"]
    assert 0 < (model.weights != 0).mean() < 0.5


def test_nothing_learned_gives_no_language(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    model = language.fit_language_model(docs)
    assert language.identify_languages(docs, model).first().lang_pred == "und"
    assert language.identify_languages(docs.limit(0), model).count() == 0


def test_long_texts_are_counted_whole(monkeypatch):
    long = "abc déf " * 50
    whole = language.gram_counts(long)
    assert whole[1].sum() == 3 * len(long) - 3
    monkeypatch.setattr(language, "CHARS_AT_ONCE", 37)
    assert set(language.gram_counts(long)[0]) == set(whole[0])
    assert np.array_equal(language.gram_counts("")[0], [])
