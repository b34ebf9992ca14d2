"""Rebuild conversations from event logs and format them for training.

A chat log stores what happened, not what was said in the end: replies arrive
in pieces, messages are edited, replies are generated anew.  The log is put in
order within each message, folded into final messages, and these are rendered
with a template whose control strings cannot be forged by a message.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """A turn is ``head + role + mid + text + tail``.

    Control strings have two characters at least, and none ends as it begins.
    """

    head: str = "[INST]"
    mid: str = "[/INST]"
    tail: str = "</s>"

    def _marks(self, found: str, more: str) -> str:
        """Matches ``found`` after the first character of any control string
        that already has ``more`` there."""
        quote = lambda x: "\\Q" + x + "\\E"
        return "|".join(f"(?<={quote(x[0])}){found}(?={more}{quote(x[1:])})" for x in (self.head, self.mid, self.tail))

    def escape(self, text: Column) -> Column:
        """Put one backslash more after the first character of whatever reads as
        a control string, with or without backslashes there."""
        return F.regexp_replace(text, self._marks("", r"\\*"), r"\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return F.regexp_replace(text, self._marks(r"\\", r"\\*"), "")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of ``events(conv_id, seq, kind, message, role, text)``.

    Kinds: ``start`` opens a message, ``delta`` appends text, ``edit`` replaces
    all text so far, ``regenerate`` drops it.  Events count by ``seq`` in their
    message; deltas before the last start, edit or regeneration have no effect.
    Null texts are empty; a message's role is that of its last event that has
    one.  Events with the same seq are ordered by kind and text.  Returns
    (conv_id, message, role, text).
    """
    resets = F.when(F.col("kind") != "delta", F.col("seq"))
    message = Window.partitionBy("conv_id", "message")
    role = F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).over(message)
    live = events.withColumn("_from", F.max(resets).over(message)).withColumn("role", role).where("_from is null or seq >= _from")
    pieces = F.array_sort(F.collect_list(F.struct("seq", F.when(F.col("kind") == "delta", 1).otherwise(0).alias("late"), F.coalesce("text", F.lit("")).alias("text"))))
    text = F.array_join(F.transform(pieces, lambda p: p["text"]), "")
    return live.groupBy("conv_id", "message").agg(F.max("role").alias("role"), text.alias("text"))


def format_conversations(messages: DataFrame, template: Template = Template()) -> DataFrame:
    """Render each conversation's messages in order.

    Returns (conv_id, formatted, loss): the text with all turns, and the spans
    ``(start, end)`` of assistant texts in it, in code points, end exclusive.
    Null roles are empty.  A conversation is one row, so its text has to fit in
    memory; messages of one conversation number are ordered by role and text.
    """
    turn = F.struct("message", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    lead = lambda t: F.concat(F.lit(template.head), template.escape(t["role"]), F.lit(template.mid))
    parts = F.transform("turns", lambda t: F.struct(lead(t).alias("lead"), template.escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("own")))
    rendered = turns.select("conv_id", parts.alias("parts"))
    tail = F.lit(template.tail)
    formatted = F.array_join(F.transform("parts", lambda p: F.concat(p["lead"], p["text"], tail)), "")
    size = lambda p: F.length(p["lead"]) + F.length(p["text"]) + len(template.tail)
    start = lambda s, p: s["at"] + F.length(p["lead"])
    none = F.array().cast("array<struct<start:int,end:int>>")
    step = lambda s, p: F.struct(
        (s["at"] + size(p)).alias("at"),
        F.when(p["own"], F.concat(s["loss"], F.array(F.struct(start(s, p).alias("start"), (start(s, p) + F.length(p["text"])).alias("end"))))).otherwise(s["loss"]).alias("loss"),
    )
    loss = F.aggregate("parts", F.struct(F.lit(0).alias("at"), none.alias("loss")), step, lambda s: s["loss"])
    return rendered.select("conv_id", formatted.alias("formatted"), loss.alias("loss"))


def read_turns(formatted: str, template: Template = Template()) -> Column:
    """Read the array of (role, text) back from a column of formatted text."""
    turns = F.split(F.col(formatted), "\\Q" + template.tail + "\\E")
    body = F.slice(turns, 1, F.greatest(F.size(turns) - 1, F.lit(0)))
    head, mid = len(template.head), template.mid
    split = lambda t: F.instr(t, mid)
    role = lambda t: F.substring(t, F.lit(head + 1), split(t) - head - 1)
    text = lambda t: F.substring(t, split(t) + len(mid), F.length(t))
    return F.transform(body, lambda t: F.struct(template.unescape(role(t)).alias("role"), template.unescape(text(t)).alias("text")))


def read_loss(formatted: str, loss: str, template: Template = Template()) -> Column:
    """All text under the loss spans, unescaped, nothing between."""
    piece = lambda s: template.unescape(F.substring(F.col(formatted), s["start"] + 1, s["end"] - s["start"]))
    return F.array_join(F.transform(loss, piece), "")
