"""Chat conversations as training texts, in built-in column expressions only.

A conversation's turns are collected and sorted, neighbours of the same role
become one block, and the blocks are written one after the other::

    <turn:user>first text<next>second text</turn>
    <turn:assistant>answer</turn>

``<turn``, ``<next`` and ``</turn`` are control strings. Where a text holds one,
a backslash goes in behind its ``<``, and behind the ``<`` of every text that
already has such backslashes. No text can therefore open or close a turn, and
removing one backslash in each of these places gives back the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import named

NEXT, CLOSE = "<next>", "</turn>\n"
TRAINED_ROLE = "assistant"
_CONTROL = r"(\\*(?:/?turn|next))"


def escape(text: Column) -> Column:
    """``text`` with its control strings defused."""
    return F.regexp_replace(text, "<" + _CONTROL, r"<\\$1")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\" + _CONTROL, "<$1")


def _opening(role: Column) -> Column:
    """The mark that opens a block; a null role has no colon, unlike an empty one."""
    return F.concat(F.lit("<turn"), F.coalesce(F.concat(F.lit(":"), F.url_encode(role)), F.lit("")), F.lit(">"))


def merged_turns(turns: Column) -> Column:
    """Blocks ``(role, texts)`` of neighbouring turns with the same role, from an array of turns ``(role, text)``."""
    last = F.size(turns)
    starts = F.filter(F.sequence(F.lit(1), last), lambda i: (i == 1) | ~F.get(turns, i - 1)["role"].eqNullSafe(F.get(turns, i - 2)["role"]))

    def block(start, k, starts):
        end = F.coalesce(F.get(starts, k + 1), last + 1)
        run = F.slice(turns, start, end - start)
        return F.struct(F.get(turns, start - 1)["role"].alias("role"), F.transform(run, lambda t: t["text"]).alias("texts"))
    return named(starts, lambda s: F.transform(s, lambda start, k: block(start, k, s)))


def _pieces(block: Column, trained_role: str) -> Column:
    """The strings that a block consists of, each with whether the loss counts it."""
    piece = lambda s, trained: F.struct(s.alias("s"), trained.alias("trained"))
    mark = lambda s: piece(s, F.lit(False))
    trained = F.coalesce(block["role"] == trained_role, F.lit(False))
    texts = F.flatten(F.transform(block["texts"], lambda text, i: F.array(
        mark(F.when(i == 0, _opening(block["role"])).otherwise(F.lit(NEXT))), piece(escape(text), trained))))
    return F.concat(texts, F.array(mark(F.lit(CLOSE))))


def _loss_spans(pieces: Column) -> Column:
    """Start and end of each counted piece in the joined text, in characters."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state, piece):
        end = state["at"] + F.length(piece["s"])
        span = F.struct(state["at"].alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(piece["trained"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))
    return F.aggregate(pieces, start, step, lambda state: state["spans"])


def format_conversations(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per conversation: ``(conv_id, formatted, loss_spans)``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not read. Turns are in the order of ``turn`` (null first), equal ones by role and
    text; repeated rows are repeated turns. A null text is an empty one and a
    null role a role of its own. Equal rows without ``conv_id`` form a conversation; different ones
    do not belong together. ``loss_spans`` are the character
    positions, ends exclusive, of the texts of ``trained_role`` in
    ``formatted``. A conversation has to fit into one string (2 GB).
    """
    turn = F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    stray = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    sorted_turns = (turns.select("conv_id", stray.alias("stray"), turn.alias("t")).groupBy("conv_id", "stray")
                    .agg(F.sort_array(F.collect_list("t")).alias("turns")))
    written = sorted_turns.select("conv_id", named(merged_turns(F.col("turns")), lambda blocks: named(
        F.flatten(F.transform(blocks, lambda b: _pieces(b, trained_role))),
        lambda pieces: F.struct(F.array_join(F.transform(pieces, lambda p: p["s"]), "").alias("formatted"),
                                _loss_spans(pieces).alias("loss_spans")))).alias("out"))
    return written.select("conv_id", "out.formatted", "out.loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` that a formatted conversation was written from, in order."""
    blocks = F.filter(F.split(formatted, CLOSE, -1), lambda b: b != "")

    def turns(block):
        head = F.substring_index(block, ">", 1)
        role = F.when(head.contains(":"), F.url_decode(F.substring(head, F.lit(len("<turn:") + 1), F.length(head))))
        texts = F.split(F.substring(block, F.length(head) + 2, F.length(block)), NEXT, -1)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))
    return F.flatten(F.transform(blocks, turns))


def read_loss(formatted: Column, loss_spans: Column) -> Column:
    """All text that the loss counts, as it was before it was escaped."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation with counts and digests, all read back from its formatted text.

    ``turns_sha256`` is over role, line feed, text and line feed of each turn, ``loss_sha256`` over
    the text that the loss counts.
    """
    line = lambda t: F.concat(F.coalesce(t["role"], F.lit("")), F.lit("\n"), t["text"], F.lit("\n"))
    read = format_conversations(turns).select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
        named(read_turns(F.col("formatted")), lambda ts: F.struct(
            F.size(ts).cast("long").alias("n"), F.sha2(F.array_join(F.transform(ts, line), ""), 256).alias("sha"))).alias("turns"),
        named(read_loss(F.col("formatted"), F.col("loss_spans")), lambda loss: F.struct(
            F.length(loss).cast("long").alias("n"), F.sha2(loss, 256).alias("sha"))).alias("loss"))
    return read.select("conv_id", F.col("turns.n").alias("n_turns"), F.col("turns.sha").alias("turns_sha256"),
                       F.col("loss.n").alias("loss_chars"), F.col("loss.sha").alias("loss_sha256"), "formatted_chars")
