"""Conversations as training examples: every assistant turn becomes one, with the turns before it as context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A turn reads <|turn|>role<|says|>text<|end|>. Inside roles and texts "<|" becomes "<||", so no mark can occur there.
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
MARK, ESCAPED = "<|", "<||"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit(MARK), F.lit(ESCAPED))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit(ESCAPED), F.lit(MARK))


def training_examples(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                      text: str = "text", target: str = "assistant") -> DataFrame:
    """One example per turn of the role `target`: all turns before it as context, then the turn itself.

    Returns `conv_id`, `example` (counted from 0), `examples` (how many the conversation has), `text`, `loss_start` and `loss_chars`: the model is trained on the
    `loss_chars` characters (code points) from `loss_start` on, which are that reply's escaped text and nothing else.
    Turns that follow the last reply form one more example without trainable text, so that the examples hold every
    turn of the input; a conversation without a reply has only that one.

    Turns are ordered by number, NULL first; equal numbers by role and text. NULL roles and texts count as empty.
    NULL conversation ids form one conversation. An empty table gives an empty result. An example has to hold its
    whole context, so a conversation is brought together in one row before it is expanded.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    talks = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    shown = F.transform("turns", lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(SAYS), escape(t["text"]), F.lit(END)))
    replies = F.filter(F.transform("turns", lambda t, i: F.when(t["role"] == target, i + 1)), lambda i: i.isNotNull())
    last = F.size("turns")
    ends = F.when(F.coalesce(F.array_max(replies), F.lit(0)) < last, F.array_append(replies, last)).otherwise(replies)
    cut = talks.select("conv_id", "turns", shown.alias("shown"), ends.alias("ends")).select(
        "conv_id", "turns", "shown", F.size("ends").alias("examples"), F.posexplode("ends").alias("example", "end"))
    final = F.get("turns", F.col("end") - 1)
    loss = F.when(final["role"] == target, F.length(escape(final["text"]))).otherwise(0)
    return (cut.select("conv_id", "example", "examples", F.array_join(F.slice("shown", F.lit(1), F.col("end")), "").alias("text"),
                       loss.cast("long").alias("loss_chars"))
            .select("conv_id", "example", "examples", "text", (F.length("text") - len(END) - F.col("loss_chars")).alias("loss_start"), "loss_chars"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text), with escapes undone."""
    pieces = F.slice(F.split(text, r"<\|turn\|>"), F.lit(2), F.greatest(F.size(F.split(text, r"<\|turn\|>")) - 1, F.lit(0)))
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(p, SAYS, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, SAYS, -1), END, 1)).alias("text")))


def digest_examples(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold, read back from their text: turns, trainable characters, and SHA-256
    digests of both. Digests are lowercase hex; turns enter as role, newline, text, newline, and the trainable texts
    follow one another without anything between."""
    turns = read_turns(F.col("text"))
    whole = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    last = F.col("example") == F.col("examples") - 1
    loss = unescape(F.substring("text", F.col("loss_start").cast("int") + 1, F.col("loss_chars").cast("int")))
    read = examples.select(
        "conv_id", F.length("text").alias("chars"), F.when(last, F.struct(F.size(turns).cast("long").alias("n"), F.sha2(whole, 256).alias("sha"))).alias("turns"),
        F.struct("example", loss.alias("text")).alias("loss"))
    held = read.groupBy("conv_id").agg(F.max("turns").alias("turns"), F.sum("chars").alias("formatted_chars"),
                                       F.sort_array(F.collect_list("loss")).alias("loss"))
    trained = F.array_join(F.col("loss.text"), "")
    return held.withColumn("trained", trained).select(
        "conv_id", F.col("turns.n").alias("n_turns"), F.col("turns.sha").alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")
