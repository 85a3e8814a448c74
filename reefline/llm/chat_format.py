"""Chat transcripts for training, rebuilt from event logs and rendered with a loss mask.

A chat client logs what happens, not what remains: an answer arrives as a stream of
deltas, a message is edited, an answer is generated again. ``fold_events`` keeps what is
still valid at the end, ``format_conversations`` renders it as one text per conversation,
and ``read_turns`` takes such a text apart again.

In the rendered text every turn is ``<|role|>``, a line end, the message and ``<|end|>``.
A backslash follows each ``<``, ``>``, ``[`` and backslash of a message, so that nothing a
user types can read as a control string of this template or of another; removing
those backslashes restores the message.

All steps are windows, grouped lists and column expressions. A conversation is one text,
so its turns meet in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "<|end|>\n"
_HEADER = r"(?s)^<\|(.*?)\|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<>\[\\])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<>\[\\])\\", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages, ``conv_id``, ``message``, ``role`` and ``text``, of an event log.

    ``events`` has ``conv_id``, ``seq`` (the order of events in a conversation), ``message`` (the place of a
    message), ``kind``, ``role`` and ``text``. A ``delta`` adds its text to the message; an ``edit`` replaces
    what the message held; ``regenerate`` discards the message and all after it, and begins it anew with its
    text. Other kinds are ignored. Null texts are empty; a message has the role of its first valid event.
    Events with the same ``seq`` are ordered by their text. Other columns are not read.
    """
    valid = events.where(F.col("kind").isin("delta", "edit", "regenerate")).select(
        "conv_id", "seq", "message", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    up_to = Window.partitionBy("conv_id").orderBy("message").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own = Window.partitionBy("conv_id", "message")
    discarded = F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).over(up_to)
    replaced = F.max(F.when(F.col("kind") == "edit", F.col("seq"))).over(own)
    last = F.greatest(discarded, replaced)  # ignores nulls
    kept = valid.withColumn("last", last).where(F.col("last").isNull() | (F.col("seq") >= F.col("last")))
    parts = F.sort_array(F.collect_list(F.struct("seq", "text")))
    return kept.groupBy("conv_id", "message").agg(
        F.min_by("role", F.struct("seq", "text")).alias("role"),
        F.array_join(F.transform(parts, lambda part: part["text"]), "").alias("text"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, the rendered ``formatted`` text and ``loss``, the parts of it
    to train on, as an array of ``start`` and ``length`` in characters: the messages of assistants.

    ``messages`` has ``conv_id``, ``message`` (their order), ``role`` and ``text``; null roles and texts are empty.
    """
    header = F.concat(F.lit("<|"), escape(F.coalesce("role", F.lit(""))), F.lit("|>\n"))
    turns = messages.select("conv_id", "message", header.alias("header"), escape(F.coalesce("text", F.lit(""))).alias("body"),
                            F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False)).alias("trained"))
    length = F.length("header") + F.length("body") + len(TURN_END)
    before = Window.partitionBy("conv_id").orderBy("message", "header", "body").rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("before", F.coalesce(F.sum(length).over(before), F.lit(0)))
    turn = F.struct("before", F.concat("header", "body", F.lit(TURN_END)).alias("turn"), F.when(
        F.col("trained"), F.struct((F.col("before") + F.length("header")).alias("start"),
                                   F.length("body").cast("long").alias("length"))).alias("loss"))
    rows = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return rows.select("conv_id", F.array_join("turns.turn", "").alias("formatted"),
                       F.filter("turns.loss", lambda part: part.isNotNull()).alias("loss"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """The turns of rendered conversations: ``conv_id``, ``turn`` (from 0), ``role``, ``text`` and
    ``trained``, the text of the turn that lies under the loss mask (null where none does)."""
    turns = formatted.select("conv_id", F.posexplode(F.split("formatted", r"<\|end\|>\n")).alias("turn", "raw")).where(
        F.col("raw") != "")
    before = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    header = F.length(F.regexp_extract("raw", _HEADER, 0))
    begin = F.coalesce(F.sum(F.length("raw") + len(TURN_END)).over(before), F.lit(0))
    placed = turns.withColumns({"header": header, "body_start": begin + header})
    masks = formatted.select(F.col("conv_id").alias("of"), F.inline("loss"))
    found = placed.join(masks, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("body_start") == F.col("start")), "left")
    return found.select(
        "conv_id", "turn", unescape(F.regexp_extract("raw", _HEADER, 1)).alias("role"),
        unescape(F.expr("substring(raw, header + 1)")).alias("text"),
        unescape(F.expr("substring(raw, header + 1, cast(length as int))")).alias("trained"))


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Checksums of what rendered conversations hold, to compare them with their sources.

    ``turns_sha256`` covers role, line end, text and line end of each turn; ``loss_chars`` and ``loss_sha256``
    cover the texts under the loss mask in their order.
    """
    turn = F.struct("turn", F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("all"), "trained")
    rows = read_turns(formatted).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    sizes = formatted.select(F.col("conv_id").alias("of"), F.length("formatted").cast("long").alias("formatted_chars"))
    trained = F.array_join("turns.trained", "")  # leaves out nulls
    return rows.join(sizes, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns.all", ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars")
