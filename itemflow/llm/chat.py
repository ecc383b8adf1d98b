"""Chat transcripts from event logs.

A chat service logs what happened, not what the conversation finally said: messages open, answers
stream in as deltas, users edit, answers are generated anew. ``final_turns`` folds such a log into the
messages as they stood at the end, and ``render`` writes each conversation as training text with a
loss mask. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks of the template: start of a turn, border between role and text, end of a turn.
START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"

# What follows the first character of a control string: that of this template, and of others in use
# (<s>, </s>, [INST], [/INST]), which some tokenizers would read as control tokens.
_REST = r"(?:\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Break control strings up with a backslash after their first character."""
    return F.regexp_replace(text, rf"([<\[])(?=\\*{_REST})", r"$1\\")


def unescape(text: Column) -> Column:
    """Exact inverse of :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*{_REST})", "$1")


def final_turns(events: DataFrame) -> DataFrame:
    """Fold an event log into one row per conversation: ``conv_id`` and ``turns`` (role, text).

    Events have ``conv_id``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``. Within a message,
    in order of ``seq``: ``message`` opens it with a role and a first text, ``delta`` appends, ``edit``
    replaces the text, ``regenerate`` starts it again. Messages keep the order in which they began.
    An event delivered twice counts once. Null texts and roles are empty; a null ``conv_id`` is a
    conversation of its own. Other columns are ignored.
    """
    log = (events.groupBy("conv_id", "message_id")
           .agg(F.array_sort(F.collect_set(F.struct("seq", "kind", "role", "text"))).alias("log")))
    resets = F.filter("log", lambda e: e.kind != "delta")
    folded = log.select(
        "conv_id", F.col("log")[0].seq.alias("began"), "message_id",
        F.coalesce(F.try_element_at(F.filter("log", lambda e: e.role.isNotNull()).role, F.lit(-1)), F.lit("")).alias("role"),
        "log", F.coalesce(F.array_max(resets.seq), F.col("log")[0].seq).alias("reset"))
    text = F.array_join(F.filter("log", lambda e: e.seq >= F.col("reset")).text, "")
    return (folded.select("conv_id", F.struct("began", "message_id", "role", text.alias("text")).alias("turn"))
            .groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t.role, t.text)).alias("turns")))


def render(conversations: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """Write ``turns`` as text: ``conv_id``, ``formatted`` and ``segments`` (text, in_loss).

    The segments, joined, are the formatted text; those in the loss are the texts of ``learn_role``.
    """
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(START), escape(t.role), F.lit(TEXT)).alias("text"), F.lit(False).alias("in_loss")),
        F.struct(escape(t.text).alias("text"), (t.role == learn_role).alias("in_loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("in_loss")))))
    return (conversations.select("conv_id", segments.alias("segments"))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """Turns (role, text) read back from a formatted conversation."""
    def literal(mark: str) -> str:
        return r"\Q" + mark + r"\E"

    parts = F.split(formatted, literal(END))
    halves = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.split(p, literal(TEXT)))
    return F.transform(halves, lambda h: F.struct(
        unescape(F.replace(h[0], F.lit(START), F.lit(""))).alias("role"), unescape(h[1]).alias("text")))


def read_loss(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.in_loss), lambda s: unescape(s.text)), "")


def transcript_digests(rendered: DataFrame) -> DataFrame:
    """Digests of rendered conversations, read back from the output, to compare with a source.

    ``turns_sha256`` covers role, line break, text and line break of each turn; ``loss_sha256`` covers
    the text under the loss mask.
    """
    return (rendered.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                            read_loss(F.col("segments")).alias("loss"),
                            F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform(
                        "turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256)
                    .alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
