"""Formats conversations for training with any chat template, and finds each turn in its output.

A template is a black box: a function from turns to text. It renders every
conversation turn by turn. What an output adds to the one before is the new turn's span, and
an output that does not start with the one before gives away a template that
rewrites earlier turns, whose spans would be wrong.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.session import ship_package

#: (role, text) of each turn to the text that a model is trained on.
Template = Callable[[list[tuple[str, str]]], str]
FORMATTED = ("text string, rewritten_at int, "
             "turns array<struct<start: int, end: int, content_start: int, content_end: int, learn: boolean>>")


def marked_turns(turns: list[tuple[str, str]]) -> str:
    """``### Role: text</turn>`` and a line break per turn.

    Inside roles and texts a backslash stands before ``#``, ``:`` after a role, the ``/`` of ``</`` and itself, so that neither
    mark can occur there; ``unescaped`` takes the backslashes out again.
    """
    def escape(s):
        return s.replace("\\", "\\\\").replace("#", "\\#").replace("</", "<\\/")

    return "".join(f"### {escape(role).replace(':', '\\:')}: {escape(text)}</turn>\n" for role, text in turns)


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def locate_turns(turns: list[tuple[str, str]], template: Template, learn: frozenset[str]) -> tuple[str, int | None, list[tuple]]:
    """The formatted text, the first turn (from 0) that changed earlier output, and the turns' spans.

    A turn's content is what changes with its text: two probes that differ in their
    first and last letter show what the template puts before and after it. After a rewrite, no spans are given.
    """
    done, spans = template([]), []
    for i, (role, _) in enumerate(turns):
        now = template(turns[:i + 1])
        if not now.startswith(done):
            return template(turns), i, []
        probes = [template([*turns[:i], (role, probe)])[len(done):] for probe in ("0", "1")]
        before = len(commonprefix(probes))
        after = len(commonprefix([p[before:][::-1] for p in probes]))
        spans.append((len(done), len(now), len(done) + before, len(now) - after, role in learn))
        done = now
    return done, None, spans


def format_conversations(rows: DataFrame, template: Template = marked_turns, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """(conv_id, text, rewritten_at, turns) with one row per conversation.

    ``rows`` has (conv_id, turn, role, text). Turns go by number, those without one last, and equal numbers by
    role and text; repeated rows are repeated turns. Null roles and texts are empty, and rows
    with a null conv_id make up one conversation. ``turns`` has offsets in code points: the turn,
    its content, and whether a model learns from it (``learn`` has the roles). ``rewritten_at`` is the first turn
    that made the template change earlier output; such a conversation has no spans.
    """
    ship_package(rows.sparkSession)
    roles = frozenset(learn)

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [locate_turns([(t["role"], t["text"]) for t in turns], template, roles) for turns in batch["said"]]
            yield pd.DataFrame({"conv_id": batch["conv_id"], "text": [f[0] for f in found],
                                "rewritten_at": pd.array([f[1] for f in found], "Int32"),
                                "turns": [[dict(zip(("start", "end", "content_start", "content_end", "learn"), s)) for s in f[2]]
                                          for f in found]})

    blank = lambda c: F.coalesce(c, F.lit("")).alias(c)
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", blank("role"), blank("text"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("said"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    return grouped.mapInPandas(render, f"conv_id {kind}, {FORMATTED}")


def read_turns(formatted: DataFrame) -> DataFrame:
    """Add ``said``: the (role, text, learn) of each turn, read back from text that ``marked_turns`` formatted."""
    piece = lambda a, b: F.col("text").substr(a + 1, b - a)
    return formatted.withColumn("said", F.transform("turns", lambda t: F.struct(
        unescaped(F.regexp_extract(piece(t["start"], t["content_start"]), r"(?s)^### (.*): $", 1)).alias("role"),
        unescaped(piece(t["content_start"], t["content_end"])).alias("text"), t["learn"].alias("learn"))))


def turn_digests(formatted: DataFrame) -> DataFrame:
    """(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars) to compare formatted conversations with their source.

    The digests cover role and text of every turn, each with a line break, and the texts that a model learns from, one after the other.
    """
    read = read_turns(formatted).select("conv_id", "text", "said", F.array_join(F.transform(
        F.filter("said", lambda t: t["learn"]), lambda t: t["text"]), "").alias("loss"))
    whole = F.array_join(F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return read.select("conv_id", F.size("said").cast("long").alias("n_turns"), digest(whole).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), digest(F.col("loss")).alias("loss_sha256"),
                       F.length("text").cast("long").alias("formatted_chars"))
