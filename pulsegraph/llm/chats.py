"""Chat formatting: turns of typed content parts become one marked string with a loss mask.

A turn is written as ``<|turn|>role<|text|>content<|end|>``. Text parts are written
as they are; image, audio and document parts leave a placeholder such as
``<|image|>``. Whatever looks like a marker inside a text gets one more backslash
before its bar, which reading takes off again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED = "assistant"


def escaped(text: Column) -> Column:
    """``text`` without markers: ``<|`` becomes ``<\\|``, and ``<\\|`` gets another backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A turn's content when it is only a text; null counts as empty."""
    missing = F.lit(None)
    return F.array(
        F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"), missing.cast("string").alias("ref"), missing.cast("long").alias("tokens"))
    )


def format_chats(turns: DataFrame) -> DataFrame:
    """One formatted string for each conversation.

    ``turns`` has ``conv_id, turn, role`` and ``parts``, an array of structs ``kind``
    (``text``, ``image``, ``audio`` or ``document``), ``text``, ``ref`` (where an
    attachment lies) and ``tokens`` (how many tokens it expands to). Returns:

    * ``formatted``: the string
    * ``loss``: spans ``(start, length)`` of it, from 0, that hold the assistant's contents
    * ``attachments``: ``kind, ref, tokens`` of every placeholder, in order
    * ``attachment_tokens``: their sum
    * ``n_turns``

    A part of any other kind, or of none, is shown as a document; ``attachments`` keeps its kind.
    Turns are ordered by ``turn``, null first; equal ones by role and content, and
    repeated rows stay. Null roles, parts and texts count as empty, null tokens as 0.
    A null conv_id is a conversation; an empty table gives no rows; other columns are
    not read. All turns of a conversation meet in one task, since they form one string.
    """
    parts = F.coalesce("parts", F.expr("array()").cast(turns.schema["parts"].dataType))
    marker = lambda kind: F.concat(F.lit("<|"), F.when(kind.isin("image", "audio"), kind).otherwise("document"), F.lit("|>"))
    shown = F.transform(parts, lambda p: F.when(p["kind"] == "text", escaped(F.coalesce(p["text"], F.lit("")))).otherwise(marker(p["kind"])))
    attached = F.transform(
        F.filter(parts, lambda p: ~p["kind"].eqNullSafe("text")), lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), F.coalesce(p["tokens"], F.lit(0)).alias("tokens"))
    )
    written = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.concat(F.lit(TURN), escaped(F.coalesce("role", F.lit(""))), F.lit(TEXT)).alias("head"),
        F.array_join(shown, "").alias("body"),
        attached.alias("attached"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "body")
    size = F.length("head") + F.length("body") + len(END)
    placed = written.withColumn("place", F.row_number().over(order)).withColumn(
        "start", F.sum(size.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("body") - len(END)
    )
    row = F.struct("place", "role", F.concat("head", "body", F.lit(END)).alias("piece"), "start", F.length("body").alias("length"), "attached")
    grouped = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("rows"))
    learned = F.filter("rows", lambda r: r["role"] == LEARNED)
    return grouped.select(
        "conv_id",
        F.array_join("rows.piece", "").alias("formatted"),
        F.transform(learned, lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"))).alias("loss"),
        F.flatten("rows.attached").alias("attachments"),
        F.aggregate(F.flatten("rows.attached"), F.lit(0).cast("long"), lambda a, x: a + x["tokens"]).alias("attachment_tokens"),
        F.size("rows").cast("long").alias("n_turns"),
    )


def read_turns(formatted: Column) -> Column:
    """``(role, text)`` of every turn in a formatted string; placeholders stay in the text."""
    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")
    role = lambda t: F.substring_index(F.substring_index(t, TEXT, 1), TURN, -1)
    text = lambda t: F.substring_index(t, TEXT, -1)
    return F.transform(turns, lambda t: F.struct(unescaped(role(t)).alias("role"), unescaped(text(t)).alias("text")))


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"].cast("int") + 1, s["length"]))), "")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from their strings.

    ``conversations`` has ``conv_id, turn, role, text``. ``turns_sha256`` covers role
    and text of every turn, each followed by a line break; ``loss_sha256`` the text
    that a model would learn from.
    """
    chats = format_chats(conversations.withColumn("parts", text_part(F.col("text"))))
    read = chats.select(
        "conv_id",
        F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
        F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        learned_text(F.col("formatted"), F.col("loss")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return read.select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
