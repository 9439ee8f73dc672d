"""Formatting chats of any layout with one template, with a mask of the text to learn.

The nested field names of a record, hashed, select a declarative mapping that turns the record
into turns of role and text. A turn is written as ``### role:``, a line break, the text and
``</turn>``. Where texts hold these control strings, a backslash inside breaks them up, so the
formatted text can always be read back exactly.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</turn>\n"
LEARNED_ROLES = ("assistant", "gpt", "model")


class Layout(NamedTuple):
    """How a record of given fields becomes turns.

    ``fields`` are the nested field names as :func:`field_names` writes them. ``turns`` is the path
    of a list whose ``role`` and ``text`` fields are named; or ``parts`` has (role, path) pairs.
    """

    fields: str
    turns: str = ""
    role: str = ""
    text: str = ""
    parts: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout("<turns: ARRAY<<role, text>>>", "$.turns", "role", "text"),
    Layout("<messages: ARRAY<<content, role>>>", "$.messages", "role", "content"),
    Layout("<conversations: ARRAY<<from, value>>>", "$.conversations", "from", "value"),
    Layout("<prompt, response>", parts=(("user", "$.prompt"), ("assistant", "$.response"))),
    Layout("<completion, prompt>", parts=(("user", "$.prompt"), ("assistant", "$.completion"))),
    Layout("<instruction, output>", parts=(("user", "$.instruction"), ("assistant", "$.output"))),
    Layout("<input, instruction, output>", parts=(("user", "$.instruction"), ("user", "$.input"), ("assistant", "$.output"))),
)


def field_names(record: Column) -> Column:
    """The nested field names of a variant record, in order, without the types of single values."""
    return F.regexp_replace(F.regexp_replace(F.schema_of_variant(record), r": [A-Z_]+(\([0-9, ]+\))?(?=[,>])", ""), "OBJECT<", "<")


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Turns (role, text) of a variant record; null if no layout has its fields. Null roles and texts are empty."""
    fingerprint, turns = F.xxhash64(field_names(record)), None
    blank = lambda x: F.coalesce(x, F.lit(""))
    for layout in layouts:
        if layout.turns:
            held = F.try_variant_get(record, layout.turns, f"array<struct<`{layout.role}`: string, `{layout.text}`: string>>")
            made = F.transform(held, lambda m: F.struct(blank(m[layout.role]).alias("role"), blank(m[layout.text]).alias("text")))
        else:
            made = F.array(*[F.struct(F.lit(role).alias("role"), blank(F.try_variant_get(record, path, "string")).alias("text"))
                             for role, path in layout.parts])
        is_it = fingerprint == F.xxhash64(F.lit(layout.fields))
        turns = F.when(is_it, made) if turns is None else turns.when(is_it, made)
    return turns


def escape(text: Column) -> Column:
    """Text without control strings: backslashes are doubled, and one is put into each control string."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>")), "#(?=##)", r"#\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.?)", "$1")


def format_turns(turns: Column) -> Column:
    """``formatted`` text of turns, and ``mask``: start and length (code points, from 1) of each stretch to learn."""
    head = lambda t: F.concat(F.lit("### "), F.replace(escape(t["role"]), F.lit(":"), F.lit(":\\")), F.lit(":\n"))
    parts = F.transform(turns, lambda t: F.struct(head(t).alias("head"), escape(t["text"]).alias("text"),
                                                  F.lower(t["role"]).isin(*LEARNED_ROLES).alias("learned")))
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("mask"))

    def add(done, part):
        text_at = done["at"] + F.length(part["head"])
        own = F.struct(text_at.alias("start"), F.length(part["text"]).alias("length"))
        return F.struct((text_at + F.length(part["text"]) + len(END)).alias("at"),
                        F.when(part["learned"], F.array_append(done["mask"], own)).otherwise(done["mask"]).alias("mask"))

    return F.struct(F.array_join(F.transform(parts, lambda p: F.concat(p["head"], p["text"], F.lit(END))), "").alias("formatted"),
                    F.aggregate(parts, start, add)["mask"].alias("mask"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text was made of."""
    pieces = F.split(formatted, END)
    end = lambda piece: F.instr(piece, ":\n")
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        unescape(F.substr(p, F.lit(5), end(p) - 5)).alias("role"), unescape(F.substr(p, end(p) + 2)).alias("text")))


def masked_text(formatted: Column, mask: Column) -> Column:
    """All text under the mask, unescaped, in order."""
    return F.array_join(F.transform(mask, lambda m: unescape(F.substr(formatted, m["start"], m["length"]))), "")


def gather_turns(rows: DataFrame) -> DataFrame:
    """One variant ``record`` per ``conv_id`` from rows of ``turn``, ``role`` and ``text``; repeated rows stay."""
    held = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    turns = F.transform(held, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", F.to_variant_object(F.struct("turns")).alias("record"))


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` (any columns and a variant ``record``) with ``turns``, ``formatted`` and ``mask``.

    Records whose fields no layout knows keep their row, with nulls there; :func:`field_names`
    tells what a layout for them must name.
    """
    done = records.withColumn("turns", canonical_turns(F.col("record"), layouts)).withColumn("chat", format_turns(F.col("turns")))
    return done.withColumns({"formatted": F.col("chat.formatted"), "mask": F.col("chat.mask")}).drop("chat")


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given as rows of turns, and check values read back from the formatted text."""
    chats = format_chats(gather_turns(rows)).select("conv_id", "formatted", "mask")
    turns, learned = F.col("turns"), F.col("learned")
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.withColumn("turns", read_turns(F.col("formatted"))).withColumn("learned", masked_text(F.col("formatted"), F.col("mask"))).select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
