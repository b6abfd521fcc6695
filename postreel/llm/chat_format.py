r"""Format conversations as training text with a loss mask, and read them back.

Grammar: a conversation is a run of turns, a turn is
``<turn ROLE>TEXT</turn>`` and a line break, and TEXT holds neither ``<turn ``
nor ``</turn>``. A text is written as it is when the parser reads it back
unchanged; otherwise its backslashes and angle brackets are escaped (``\b``,
``\l``, ``\g``) and it is read back again. The whole conversation is parsed
once more and compared with its source; a difference fails the job.

Defined results: a null role or text is empty; turns with the same number are
ordered by role and text, repeated rows stay; rows without conv_id form one
conversation; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE, BREAK = "<turn ", "</turn>", "\n"
ESCAPES = {"\\": "\\b", "<": "\\l", ">": "\\g"}


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _read_turn(piece: Column) -> Column:
    """Role and text of what stands before a closing mark; null where the grammar doesn't allow it."""
    parts = F.split(F.substring(piece, len(OPEN) + 1, (1 << 31) - 1), ">", 2)
    text = F.get(parts, F.lit(1))
    allowed = F.startswith(piece, F.lit(OPEN)) & ~F.contains(text, F.lit(OPEN))
    return F.when(allowed, F.struct(unescape(parts[0]).alias("role"), unescape(text).alias("text")))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    pieces = F.split(formatted, CLOSE + BREAK + "|" + CLOSE)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), _read_turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, formatted text and loss mask: the ranges of assistant texts, in
    characters of the formatted text, from 0, end exclusive."""
    source = turns.select("conv_id", "turn", *[
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(">"))
    end = F.lit(CLOSE + BREAK)
    same = parse(F.concat(head, "text", end)).eqNullSafe(F.array(F.struct("role", "text")))
    written = (source.withColumn("written", F.when(same, F.col("text")).otherwise(escape(F.col("text"))))
               .withColumn("head", head)
               .withColumn("length", F.length("head") + F.length("written") + F.length(end)))
    earlier = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = written.select(
        "conv_id", "role", "text", "head", "written", F.row_number().over(earlier).alias("number"),
        (F.sum("length").over(earlier.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")
         + F.length("head")).alias("start"))
    turn = F.struct("number", "role", "text", F.concat("head", "written", end).alias("piece"), "start",
                    (F.col("start") + F.length("written")).alias("stop"))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.array_join(F.col("turns.piece"), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t.role == "assistant"),
                    lambda t: F.struct(t.start.alias("start"), t.stop.alias("stop"))).alias("loss_mask"),
        F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("source"))
    read_back = F.when(parse(F.col("formatted")).eqNullSafe(F.col("source")), F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("conversation can't be read back: "), F.col("conv_id").cast("string"))))
    return whole.select("conv_id", read_back.cast("string").alias("formatted"), "loss_mask")


def summarise_formatted(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, both read back from the output."""
    turns = F.transform(parse(F.col("formatted")), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    masked = F.array_join(F.transform("loss_mask", lambda m: unescape(
        F.substring(F.col("formatted"), m.start.cast("int") + 1, (m.stop - m.start).cast("int")))), "")
    read = formatted.select("conv_id", "formatted", turns.alias("turns"), masked.alias("masked"))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("masked").cast("bigint").alias("loss_chars"), F.sha2("masked", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
