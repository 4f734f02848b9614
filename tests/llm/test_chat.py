"""Chat formatting: exact round trips, odd turns, and templates that rewrite what they said before."""

from __future__ import annotations

from lacuna.llm.chat import format_conversations, marked_turns, read_turns

TALK = "conv_id long, turn int, role string, text string, said string"


def test_every_turn_reads_back_from_the_formatted_text(spark):
    # Made-up turns that imitate the template's marks, end in its escapes, or are empty, null or repeated.
    texts = [r"\### Assistant: </turn> ok", "### user: </turn>\n", "\\", "<", "0", "1", "", None, "é🙂\n", "<//turn>", "#" * 5000]
    rows = [(1, i, "assistant" if i % 2 else "user", t, "x") for i, t in enumerate(texts)]
    rows += [(2, None, "user", "last", "x"), (2, 5, None, "b", "x"), (2, 5, "odd: role\n#", "a", "x"), (2, 5, None, "b", "x"), (None, 1, "user", "hi", "x")]
    got = {r.conv_id: r for r in read_turns(format_conversations(spark.createDataFrame(rows, TALK))).collect()}
    assert [(t.role, t.text) for t in got[1].said] == [(r[2], r[3] or "") for r in rows[:len(texts)]]
    assert [t.learn for t in got[1].said] == [bool(i % 2) for i in range(len(texts))]
    assert [(t.role, t.text) for t in got[2].said] == [("", "b"), ("", "b"), ("odd: role\n#", "a"), ("user", "last")]
    assert [t.text for t in got[None].said] == ["hi"] and all(r.rewritten_at is None for r in got.values())
    assert got[1].text == marked_turns([(r[2], r[3] or "") for r in rows[:len(texts)]])
    assert format_conversations(spark.createDataFrame([], TALK)).isEmpty()


def test_other_templates_are_located_or_found_to_rewrite_history(spark):
    rows = spark.createDataFrame([(1, 0, "user", "ask", ""), (1, 1, "assistant", "think", ""), (1, 2, "user", "more", "")], TALK)

    def plain(turns):
        return "<s>" + "".join(f"[{role}] {text.strip()} [end]" for role, text in turns)

    def forgetful(turns):
        return "".join(text if role == "user" or i == len(turns) - 1 else "..." for i, (role, text) in enumerate(turns))

    r = format_conversations(rows, plain).first()
    assert [r.text[t.content_start:t.content_end] for t in r.turns] == ["ask", "think", "more"]
    assert [r.text[t.start:t.end] for t in r.turns] == ["[user] ask [end]", "[assistant] think [end]", "[user] more [end]"]
    r = format_conversations(rows, forgetful).first()
    assert (r.rewritten_at, r.turns, r.text) == (2, [], "ask...more")
