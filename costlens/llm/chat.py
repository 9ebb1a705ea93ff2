"""Chat transcripts as training text that reads back exactly.

A turn is written as ``<s>role``, a line break, its text and ``</s>``. After writing, a
parser takes the transcript apart again. Texts that do not come back as they were (because
they hold control strings, or what escaped ones look like) are written escaped: a backslash
goes between ``<`` and the rest of the control string, after any that are there already.
Reading removes one, so every text comes back whole. All of it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?s>)", r"<\\$1$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?s>)", "<$1$2")


def _written_role(role: Column) -> Column:
    """Roles end at the line break, so their own ones are written as ``%0A``."""
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _read_role(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def parsed(transcript: Column) -> Column:
    """The turns of a transcript: an array of role and text. Every control string is a mark to it."""
    turns = F.filter(F.split(transcript, f"{OPEN}|{CLOSE}"), lambda _, i: i % 2 == 1)
    return F.transform(
        turns,
        lambda turn: F.struct(
            _read_role(F.substring_index(turn, "\n", 1)).alias("role"),
            unescaped(F.substr(turn, F.instr(turn, F.lit("\n")) + 1)).alias("text"),
        ),
    )


def _written(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit("\n"), text, F.lit(CLOSE))


def format_turns(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation: ``formatted`` and ``loss_spans``.

    ``loss_spans`` holds start and end (code points, end exclusive) of each assistant text in
    ``formatted``, where training counts its loss. Turns stand by ``turn``, equal ones by role
    and text, rows without a turn number first; repeated rows stay. A null role or text is an
    empty one; rows without a conversation id form one conversation; an empty table gives no
    rows; other columns are ignored. A conversation is one training text and must fit a row.
    """
    source = df.select(
        F.col(conversation).alias("_conversation"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(role, F.lit("")).alias("role"),
            F.coalesce(text, F.lit("")).alias("text"),
        ).alias("_turn"),
    )
    plain = _written(_written_role(F.col("_turn.role")), F.col("_turn.text"))
    returned = parsed(plain)
    same = (F.size(returned) == 1) & (F.element_at(returned, 1)["text"] == F.col("_turn.text"))
    body = F.when(same, F.col("_turn.text")).otherwise(escaped(F.col("_turn.text")))
    written = source.select(
        "_conversation",
        F.struct(
            "_turn.*", _written(_written_role(F.col("_turn.role")), body).alias("written"),
            F.char_length(body).alias("length"),
        ).alias("_turn"),
    )
    whole = written.groupBy("_conversation").agg(F.sort_array(F.collect_list("_turn")).alias("turns"))
    whole = whole.withColumn("formatted", F.array_join("turns.written", ""))
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def advance(done: Column, turn: Column) -> Column:
        end = done["at"] + F.char_length(turn["written"])
        last = end - len(CLOSE)
        span = F.struct((last - turn["length"]).alias("start"), last.alias("end"))
        spans = F.when(turn["role"] == LEARNED_ROLE, F.concat(done["spans"], F.array(span)))
        return F.struct(end.alias("at"), spans.otherwise(done["spans"]).alias("spans"))

    original = F.transform("turns", lambda t: F.struct(t["role"], t["text"]))
    exact = parsed(F.col("formatted")) == original.cast("array<struct<role:string,text:string>>")
    return whole.select(
        F.col("_conversation").alias(conversation),
        F.when(exact, F.col("formatted"))
        .otherwise(F.raise_error(F.lit("a transcript does not read back as it was")))
        .alias("formatted"),
        F.aggregate("turns", state, advance)["spans"].alias("loss_spans"),
    )


def transcript_digests(formatted: DataFrame, conversation: str) -> DataFrame:
    """Counts and digests of the turns and of the learned texts, read back from the transcripts."""
    turns = F.transform(
        parsed(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    learned = F.array_join(
        F.transform(
            "loss_spans",
            lambda s: unescaped(F.substr("formatted", s["start"] + 1, s["end"] - s["start"])),
        ),
        "",
    )
    return formatted.select(
        conversation,
        F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(turns, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
