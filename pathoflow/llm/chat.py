"""Training text from chat event logs.

A log holds what happened to each message: text streamed in pieces
(``delta``), replaced (``edit``), or thrown away to be streamed again
(``regenerate``).  Folding the events in sequence gives the final messages,
which are rendered into one text per conversation with the spans that count
for the loss.  All steps are built-in column functions.

The template: ``<s>text</s>`` for the assistant and ``[INST] role`` newline
``text[/INST]`` for anyone else.  A backslash breaks up such marks inside
texts, so rendering can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSISTANT = "assistant"


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of an event log.

    ``events`` has conv_id, message (its place in the conversation), seq,
    role, kind and text.  Within a message, the latest edit or regeneration
    drops all before it, and later pieces are appended in order of seq.
    Null texts are empty; a message keeps the role of its first event; events
    repeated with the same seq count each, in order of their text.
    """
    restart = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq")))
    pieces = F.array_sort(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))))
    folded = events.groupBy("conv_id", "message").agg(
        pieces.alias("pieces"), restart.alias("since"),
        F.min_by(F.coalesce("role", F.lit("")), "seq").alias("role"))
    live = F.filter("pieces", lambda p: F.col("since").isNull() | (p["seq"] >= F.col("since")))
    return folded.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"),
                         F.array_join(F.transform(live, lambda p: p["text"]), "").alias("text"))


def escape(text: Column) -> Column:
    """Break up the template's marks inside a text."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), r"([<\[])(/?(?:s>|INST\]))", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans) of every conversation.

    ``loss_spans`` gives the start (from 1) and length in code points of each
    assistant text within ``formatted``.
    """
    assistant = F.col("role") == ASSISTANT
    head = F.when(assistant, "<s>").otherwise(F.concat(
        F.lit("[INST] "), F.regexp_replace(escape(F.col("role")), "\n", "\\\\\n"), F.lit("\n")))
    turns = messages.select("conv_id", "message", assistant.alias("loss"), head.alias("head"),
                            escape(F.col("text")).alias("body"),
                            F.when(assistant, "</s>").otherwise("[/INST]").alias("tail"))
    turns = turns.withColumn("turn", F.concat("head", "body", "tail"))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("at", F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)))
    rows = F.array_sort(F.collect_list(F.struct(
        "message", "turn", "loss", (F.col("at") + F.length("head") + 1).cast("int").alias("start"),
        F.length("body").alias("length"))))
    return turns.groupBy("conv_id").agg(rows.alias("rows")).select(
        "conv_id", F.array_join(F.transform("rows", lambda r: r["turn"]), "").alias("formatted"),
        F.transform(F.filter("rows", lambda r: r["loss"]),
                    lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"))).alias("loss_spans"))


def parse(formatted: Column) -> Column:
    """The turns (role, text) that a rendered conversation holds."""
    turns = F.filter(F.split(formatted, r"(?<=</s>|\[/INST\])"), lambda t: t != "")
    role = r"(?s)^\[INST\] ((?:[^\\\n]|\\.)*)\n(.*)\[/INST\]$"
    return F.transform(turns, lambda t: F.when(t.startswith("<s>"), F.struct(
        F.lit(ASSISTANT).alias("role"), unescape(F.regexp_extract(t, r"(?s)^<s>(.*)</s>$", 1)).alias("text")))
        .otherwise(F.struct(unescape(F.regexp_extract(t, role, 1)).alias("role"),
                            unescape(F.regexp_extract(t, role, 2)).alias("text"))))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, s["start"], s["length"]))), "")
