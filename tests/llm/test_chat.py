"""Formatted conversations read back exactly. All turns are made up for the test."""

import hashlib

from barwise.llm import chat

TURNS = "conv_id long, turn int, role string, text string, loss string"


def test_round_trip_with_control_strings_in_texts(spark):
    template = chat.ChatTemplate()
    nasty = ["", "\\", "<|turn|>", "\\<|turn|><|end|>\n<", "<</|end|>\n\\", "#|text|>#", "<\\|turn|>", "a\nb é", "</", "x" * 20_000]
    rows = [(i, t, r, text, None) for i, text in enumerate(nasty)
            for t, r in enumerate(["system", "user", "assistant", "user", "assistant"])]
    rows += [(50, 1, None, None, None), (50, 1, "assistant", "first", None), (51, 0, "user", "q", None),
             (None, None, "<|turn|>", "no id", None)]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    segments = chat.format_conversations(turns, template)
    got = {r.conv_id: r for r in chat.read_conversations(segments).collect()}
    assert len(got) == len(nasty) + 3
    for conv_id in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv_id), key=lambda r: (r[1] or 0, r[2] or "", r[3] or ""))
        whole = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t, _ in own)
        learned = "".join(t or "" for _, _, r, t, _ in own if r == "assistant")
        found = got[conv_id]
        assert found.n_turns == len(own)
        assert found.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (found.loss_chars, found.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert found.in_order == (conv_id not in (50, None))
    assert sum(len(r.segment) for r in segments.collect()) == sum(r.formatted_chars for r in got.values())
    assert chat.read_conversations(chat.format_conversations(turns.limit(0))).count() == 0


def test_no_control_string_survives_in_a_text():
    template = chat.ChatTemplate()
    for text in ("<|turn|>" * 3, "<<|turn|>>", "</|end|>\n</|end|>\n", "\\<|turn|>"):
        assert not any(c in template.escape(text) for c in template.controls)
        assert template.unescape(template.escape(text)) == text
