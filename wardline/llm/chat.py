"""Chat conversations as training text, with a loss mask and attachment references.

A turn is a list of typed parts. A visitor turns each part into text: a text part
into its escaped text, an image, audio or document part into a placeholder, for
which it also records the reference and the number of tokens that the
attachment will take. Every turn is rendered as::

    <s>role[/ROLE]text</s>

Control strings inside roles and texts get a backslash after their first
character, and one more if they already have some. So no text can open or close a
turn, and removing one backslash restores it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_TYPE = ("array<struct<kind:string,text:string,uri:string,width:int,height:int,"
             "seconds:double,pages:int>>")

TURN, ROLE_END, TURN_END = "<s>", "[/ROLE]", "</s>"
PLACEHOLDERS = {"image": "<image>", "audio": "<audio>", "document": "<document>"}
CONTROL_STRINGS = [TURN, TURN_END, "[ROLE]", ROLE_END, "[INST]", "[/INST]", *PLACEHOLDERS.values()]

# Tokens of an attachment: an image by patches of this many pixels a side, audio by
# seconds, a document by pages.
PATCH_PIXELS = 28
TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 256

_BODIES = "|".join(re.escape(c[1:]) for c in CONTROL_STRINGS)
_ESCAPABLE = rf"([<\[])(\\*(?:{_BODIES}))"
_ESCAPED = rf"([<\[])\\(\\*(?:{_BODIES}))"


def escape(text: Column) -> Column:
    """Make control strings in a text harmless."""
    return F.regexp_replace(text, _ESCAPABLE, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Restore an escaped text."""
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def text_parts(text: Column) -> Column:
    """A turn of one text part; a null text is empty."""
    absent = (("uri", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            *[F.lit(None).cast(kind).alias(name) for name, kind in absent]))


def visit_part(part: Column) -> Column:
    """The text that stands for one part; a part of an unknown kind is rendered as its text."""
    rendered = escape(F.coalesce(part["text"], F.lit("")))
    for kind, placeholder in PLACEHOLDERS.items():
        rendered = F.when(part["kind"] == kind, F.lit(placeholder)).otherwise(rendered)
    return rendered


def attachment_tokens(part: Column) -> Column:
    """Tokens that an attachment expands to: at least one, also where its size is unknown."""
    tokens = (F.when(part["kind"] == "image",
                     F.ceil(part["width"] / PATCH_PIXELS) * F.ceil(part["height"] / PATCH_PIXELS))
              .when(part["kind"] == "audio", F.ceil(part["seconds"] * TOKENS_PER_SECOND))
              .when(part["kind"] == "document", part["pages"].cast("long") * TOKENS_PER_PAGE))
    return F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)).cast("long")


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", parts: str = "parts", learned_role: str = "assistant") -> DataFrame:
    """Render every conversation as one text.

    ``parts`` holds each turn's typed parts (:data:`PART_TYPE`), joined by
    newlines. Turns are ordered by ``turn``, then role and text; null roles and
    texts are empty, and repeated rows are repeated turns. Returns per
    conversation the ``formatted`` text; ``loss_spans``, the start and length in
    code points of every text of ``learned_role``; and ``attachments``, in the
    order of their placeholders, with turn number, kind, reference and tokens.
    """
    attached = F.filter(F.col(parts), lambda p: p["kind"].isin(*PLACEHOLDERS))
    rendered = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.array_join(F.transform(F.col(parts), visit_part), "\n"), F.lit("")).alias("text"),
        F.transform(attached, lambda p: F.struct(
            p["kind"].alias("kind"), p["uri"].alias("uri"), attachment_tokens(p).alias("tokens"))).alias("attached"))
    opening = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(ROLE_END))
    rendered = rendered.withColumn("opening", opening).withColumn(
        "piece", F.concat("opening", "text", F.lit(TURN_END)))
    order = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    placed = rendered.select(
        "conversation", "piece", "attached", F.row_number().over(order).alias("number"),
        (F.col("role") == learned_role).alias("learned"), F.char_length("text").alias("length"),
        (F.sum(F.char_length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0))
         - F.char_length("text") - len(TURN_END)).alias("start"))
    whole = placed.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct(
        "number", "piece", "learned", "start", "length", "attached"))).alias("turns"))
    return whole.select(
        F.col("conversation").alias(conversation),
        F.array_join(F.col("turns.piece"), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]),
                    lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: F.transform(
            F.coalesce(t["attached"], F.array()), lambda a: F.struct(
                t["number"].alias("turn"), a["kind"].alias("kind"), a["uri"].alias("uri"),
                a["tokens"].alias("tokens"))))).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """Roles and texts of all turns, read back from a formatted conversation."""
    pieces = F.filter(F.split(formatted, re.escape(TURN_END)), lambda p: p != "")
    body = lambda p: F.substr(p, F.lit(len(TURN) + 1))
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(body(p), ROLE_END, 1)).alias("role"),
        unescape(F.substring_index(p, ROLE_END, -1)).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order and restored."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"]))), "")
