"""Chat formatting with a grammar that can be read back.

A turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``. Texts may hold the
control strings themselves, so every turn is rendered plainly, read back with
the parser and compared with its source; a turn that does not come back
identical is rendered again with its conflicting strings escaped. Escaping puts
one backslash behind the ``<`` of every ``<|``, ``<\\|``, ``<\\\\|`` and so on, and
the parser always takes one away, so escaped text holds no control string and
any text survives the round trip.

NULL roles and texts count as empty. Rows of a conversation are ordered by
turn, then role and text, so repeated turns have a defined place. Roles escape
line breaks as well (``%0A``), since a line break ends them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "<|im_start|>"
END = "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def parse(formatted: Column) -> Column:
    """Turns of a formatted conversation: array of (role, text). Either control
    string ends what stands before it, wherever it appears."""
    parts = F.split(formatted, r"<\|im_end\|>\n?|(?=<\|im_start\|>)", -1)

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        return F.struct(
            _unescape_role(F.regexp_replace(head, r"^<\|im_start\|>", "")).alias("role"),
            unescape(F.substring(part, F.length(head) + 2, F.length(part))).alias("text"))

    return F.transform(F.filter(parts, lambda p: p != ""), turn)


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text",
                         loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted`` text and ``loss_spans``, the
    (start, length) in code points, from 0, of each ``loss_role`` text in it.
    Rows without a conversation id form one conversation of their own; columns
    other than the four named ones are ignored."""
    rows = turns.select(F.col(conversation).alias("_conv"), F.col(turn).alias("_turn"),
                        F.coalesce(role, F.lit("")).alias("_role"),
                        F.coalesce(text, F.lit("")).alias("_text"))
    plain = _render(F.col("_role"), F.col("_text"))
    source = F.array(F.struct(F.col("_role").alias("role"), F.col("_text").alias("text")))
    safe = _render(_escape_role(F.col("_role")), escape(F.col("_text")))
    rendered = (rows.withColumn("_part", F.when(parse(plain) == source, plain).otherwise(safe))
                .withColumn("_head", F.length(F.substring_index("_part", "\n", 1)) + 1))
    in_order = Window.partitionBy("_conv").orderBy("_turn", "_role", "_text")
    before = F.sum(F.length("_part").cast("long")).over(
        in_order.rowsBetween(Window.unboundedPreceding, -1))
    placed = rendered.select(
        "_conv", F.row_number().over(in_order).alias("n"), F.col("_part").alias("part"),
        (F.col("_role") == loss_role).alias("loss"),
        (F.coalesce(before, F.lit(0)) + F.col("_head")).alias("start"),
        (F.length("_part") - F.col("_head") - len(END) - 1).cast("long").alias("length"))
    grouped = placed.groupBy("_conv").agg(F.sort_array(F.collect_list(
        F.struct("n", "part", "loss", "start", "length"))).alias("t"))
    return grouped.select(
        F.col("_conv").alias(conversation),
        F.array_join(F.col("t.part"), "").alias("formatted"),
        F.transform(F.filter("t", lambda x: x["loss"]),
                    lambda x: F.struct(x["start"], x["length"])).alias("loss_spans"))


def read_back(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What a trainer sees in formatted conversations: turns and their digest,
    and the unescaped text under the loss spans."""
    masked = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(
        F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    parsed = formatted.select(conversation, F.length("formatted").cast("long").alias("formatted_chars"),
                              parse(F.col("formatted")).alias("turns"), masked.alias("loss"))
    lines = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        conversation, F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
