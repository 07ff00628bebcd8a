"""Training chats from event logs: final messages folded from events, rendered, and read back.

Everything here is column expressions. A rendered chat is an array of segments, each with a
flag that says whether its text counts in the loss; their texts in a row are the training
text. A turn reads

    <turn>role
    text</turn>

In roles and texts, a backslash is written ``\\b`` and ``</turn>`` is written ``\\e``; in roles
a line feed is ``\\n``. So the marks never occur inside a text, and every text comes back as
it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<turn>", "</turn>\n"
#: Control strings and what stands for them; the escape character itself comes first.
ESCAPES = [("\\", "\\b"), ("</turn>", "\\e")]
ROLE_ESCAPES = [*ESCAPES, ("\n", "\\n")]


def _escaped(text: Column, escapes: list[tuple[str, str]]) -> Column:
    for plain, code in escapes:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def _plain(text: Column, escapes: list[tuple[str, str]]) -> Column:
    for plain, code in reversed(escapes):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log into conv_id, message, role and text, one row per final message.

    ``events`` has conv_id, seq (order in the conversation), message (its number in the
    conversation), kind, role and text. A ``delta`` appends its text to its message. An
    ``edit`` or ``regenerate`` discards what the message held and all messages after it that
    were written before; its own text, if any, begins the new one. Other kinds, null included,
    count as ``delta``. Null texts are empty. Events of equal seq are taken in order of text.
    A message's role is that of its first remaining event, and empty if null.
    """
    so_far = Window.partitionBy("conv_id").orderBy("message").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reset = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))).over(so_far)
    parts = F.array_sort(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))))
    return (
        events.withColumn("reset", reset)
        .where("reset IS NULL OR seq >= reset")
        .groupBy("conv_id", "message")
        .agg(parts.alias("parts"))
        .select("conv_id", "message", F.col("parts")[0]["role"].alias("role"), F.array_join("parts.text", "").alias("text"))
    )


def render(messages: DataFrame) -> DataFrame:
    """conv_id and its rendered segments, array<struct<text, in_loss>>, one row per conversation.

    Only the texts of the role ``assistant`` count in the loss. A conversation is one training
    text, so its messages come together in one row, however many there are.
    """
    turns = F.array_sort(F.collect_list(F.struct("message", "role", "text")))

    def segments(turn: Column) -> Column:
        segment = lambda text, in_loss: F.struct(text.alias("text"), in_loss.alias("in_loss"))
        return F.array(
            segment(F.concat(F.lit(START), _escaped(turn["role"], ROLE_ESCAPES), F.lit("\n")), F.lit(False)),
            segment(_escaped(turn["text"], ESCAPES), turn["role"] == "assistant"),
            segment(F.lit(END), F.lit(False)),
        )

    return messages.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def read_back(chats: DataFrame) -> DataFrame:
    """conv_id, formatted text, its turns (array<struct<role, text>>) and the text under the loss mask."""
    formatted = chats.select(
        "conv_id",
        F.array_join("segments.text", "").alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: _plain(s["text"], ESCAPES)), "").alias("loss_text"),
    )
    cut = F.split("formatted", END)

    def turn(piece: Column) -> Column:
        line = F.instr(piece, F.lit("\n"))
        return F.struct(
            _plain(F.substring(piece, F.lit(len(START) + 1), line - len(START) - 1), ROLE_ESCAPES).alias("role"),
            _plain(F.substring(piece, line + 1, F.length(piece)), ESCAPES).alias("text"),
        )

    return formatted.withColumn("turns", F.transform(F.slice(cut, 1, F.size(cut) - 1), turn))


def as_events(conversations: DataFrame) -> DataFrame:
    """Finished conversations (conv_id, turn, role, text) as an event log, each row a message.

    Rows that share a turn stay messages of their own, in order of role and text.
    """
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return conversations.select("conv_id", number.alias("message"), number.alias("seq"), F.lit("delta").alias("kind"), "role", "text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and digest what the formatted chats hold when read back.

    Per conversation: its turns, a hash over roles and texts, length and hash of the text
    under the loss mask, and the length of the whole. An empty table gives an empty result.
    """
    chats = read_back(render(final_messages(as_events(conversations))))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
