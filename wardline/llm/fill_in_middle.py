"""Fill-in-the-middle training texts.

A text is cut into a prefix, a middle and a suffix at two token bounds, and the
parts are put in an order in which a model can learn to write the middle last.
Tokens are words of ASCII letters and all other single characters. Their number
is counted first; then each row gets a pattern of its own that takes exactly the
wanted numbers of tokens, so one match captures all three parts. The counted
groups are possessive: they never give back what they took, which keeps the
match linear and its stack flat however long the text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = "[A-Za-z]+|[^A-Za-z]"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Orders of the parts, as replacements of the match: prefix first, or suffix first.
PSM = f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2"
SPM = f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"


def _random_numbers(key: Column, seed: int) -> list[Column]:
    """Four 32-bit numbers that depend on the key and the seed alone."""
    digest = F.sha2(F.encode(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), "UTF-8"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange every whole text for filling in its middle.

    Both cuts are drawn from all token bounds by the key and the seed, so a
    document always gets the same ones. ``form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix first) or ``plain``: the text as it is, for a share
    of the documents, empty texts and texts that hold one of the markers.
    Returns ``key``, ``text``, ``n`` (tokens), ``form``, ``output`` and, null if
    plain, ``prefix_chars`` and ``middle_chars``. A null text counts as empty, a
    null key as an empty one; repeated rows give repeated results. Other columns
    of ``docs`` are ignored.
    """
    counted = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).withColumns({
        "n": F.regexp_count("text", F.lit(TOKEN)).cast("long"), "draws": F.array(*_random_numbers(F.col("key"), seed))})
    first, second, plain, order = (F.col("draws")[i] for i in range(4))
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(marker))
    planned = counted.select(
        "key", "text", "n", F.least(first % (F.col("n") + 1), second % (F.col("n") + 1)).alias("start"),
        F.greatest(first % (F.col("n") + 1), second % (F.col("n") + 1)).alias("end"),
        F.when((F.col("n") == 0) | marked | (plain % 100 >= 100 - plain_percent), "plain")
        .when(order % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"))
    pattern = F.format_string(rf"(?s)\A((?:{TOKEN}){{%d}}+)((?:{TOKEN}){{%d}}+)(.*)",
                              F.col("start"), F.col("end") - F.col("start"))
    arranged = planned.withColumn("output", F.when(F.col("form") == "plain", F.col("text")).otherwise(
        F.regexp_replace("text", pattern, F.when(F.col("form") == "spm", SPM).otherwise(PSM))))
    # No text holds a marker, and no marker can arise where a part meets one, so each occurs once.
    at = {m: F.locate(m, F.col("output")).cast("long") for m in (PREFIX, SUFFIX, MIDDLE)}
    prefix_end = F.when(F.col("form") == "spm", at[MIDDLE]).otherwise(at[SUFFIX])
    shaped = F.col("form") != "plain"
    return arranged.select(
        F.col("key").alias(key), F.col("text").alias(text), "n", "form", "output",
        F.when(shaped, prefix_end - at[PREFIX] - len(PREFIX)).alias("prefix_chars"),
        F.when(shaped, F.char_length("output") - at[MIDDLE] - len(MIDDLE) + 1).alias("middle_chars"))


def restored(output: Column, form: Column) -> Column:
    """The exact text that an output was made from."""
    return (F.when(form == "psm", F.regexp_replace(
        output, rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)", "$1$3$2"))
        .when(form == "spm", F.regexp_replace(
            output, rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)", "$2$3$1"))
        .otherwise(output))
