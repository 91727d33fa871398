"""Conversations as training texts of limited length with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gemstar.llm.common import stored

# <|role|>text<|end|>; a "<|" inside a text gets a backslash more than it has.
END = "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("|"), F.lit("%7C"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%7C"), F.lit("|")), F.lit("%25"), F.lit("%"))


def token_estimate(text: Column) -> Column:
    """Words and single signs of a text."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]"))


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """Turn conversations (``conv_id``, ``turn``, ``role``, ``text``) into training windows.

    Running sums of turn tokens cut each conversation into spans of whole
    turns.  A window holds the conversation's system turn (if it comes first),
    up to ``history`` tokens of the turns before the span, and the span; all
    three share the ``budget``, and history gives way to the span where the
    system turn leaves little.  A turn too long for that has a window of its
    own.  A system turn of over half the budget is not repeated: it is a turn
    like any other.  Only assistant texts of the span itself are targets, so each is
    learned once however often it is repeated as history.

    Returns ``conv_id``, ``window`` (ascending), ``text``, ``repeated`` (turns
    at the start that earlier windows hold) and ``loss`` (``start`` and ``end``
    of each target in ``text``, in characters).  Turns with equal numbers are
    ordered by role and text, repeated rows are turns like any other, and NULL
    roles and texts count as empty.  An empty table gives no windows.
    """
    if not 0 <= history <= budget - history:
        raise ValueError("history may take up to half of the budget")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn(
        "tokens", token_estimate(F.col("text")) + 3)
    retained = (F.col("place") == 1) & (F.col("role") == "system") & (F.col("tokens") * 2 <= budget)
    sums = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("free", budget - F.first(F.when(retained, F.col("tokens")).otherwise(0)).over(sums))
    rows = rows.withColumn("history", F.least(F.lit(history), F.floor(F.col("free") / 2)))
    rows = rows.withColumn("room", F.col("free") - F.col("history"))
    room = F.col("room")
    rows = rows.withColumn("stop", F.sum(F.when(retained, 0).otherwise(F.col("tokens"))).over(sums))
    rows = rows.withColumn("start", F.when(retained, 0).otherwise(F.col("stop") - F.col("tokens")))
    block = F.floor(F.col("start") / room)
    over = F.floor((F.greatest(F.col("stop"), F.lit(1)) - 1) / room) > block
    head = F.concat(F.lit("<|"), _escape_role(F.col("role")), F.lit("|>"))
    rows = stored(rows.select(
        "conv_id", "place", "start", "stop", "room", "history", retained.alias("retained"),
        (2 * block + over.cast("int")).alias("window"), (F.col("role") == "assistant").alias("target"),
        head.alias("head"), escape(F.col("text")).alias("body")), "turns")

    windows = rows.groupBy("conv_id", "window", "room").agg(F.min("start").alias("opens"), F.min("place").alias("first"))
    windows = windows.select(F.col("conv_id").alias("of"), F.col("window").alias("into"), "opens", "first",
                             F.floor(F.col("opens") / room).alias("near"))
    part = ["place", "head", "body"]
    new = rows.select("conv_id", "window", *part, "target", F.lit(False).alias("repeated"))
    same = F.col("conv_id").eqNullSafe(F.col("of"))
    ends_in = F.floor(F.col("stop") / room)
    before = (rows.where("not retained").withColumn("near_to", F.explode(F.array(ends_in, ends_in + 1)))
              .join(windows, same & (F.col("near_to") == F.col("near")) & (F.col("place") < F.col("first"))
                    & (F.col("start") >= F.col("opens") - F.col("history"))))
    system = rows.where("retained").join(windows, same & (F.col("first") > 1))
    again = before.select("conv_id", "into", *part).union(system.select("conv_id", "into", *part)).select(
        "conv_id", F.col("into").alias("window"), *part, F.lit(False).alias("target"), F.lit(True).alias("repeated"))

    whole = new.union(again).groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(
        F.struct("place", "head", "body", "target", "repeated"))).alias("turns"))
    empty = F.expr("cast(array() as array<struct<start:int,end:int>>)")

    def add(acc: Column, t: Column) -> Column:
        start = acc["at"] + F.char_length(t["head"])
        end = start + F.char_length(t["body"])
        return F.struct((end + len(END)).alias("at"), F.when(t["target"], F.concat(acc["loss"], F.array(
            F.struct(start.alias("start"), end.alias("end"))))).otherwise(acc["loss"]).alias("loss"))

    return whole.select(
        "conv_id", "window",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("text"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("repeated"),
        F.aggregate("turns", F.struct(F.lit(0).alias("at"), empty.alias("loss")), add,
                    lambda acc: acc["loss"]).alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """The conversations that :func:`format_windows` wrote, read back from its texts.

    Returns ``conv_id``, ``turns`` (``role`` and ``text`` in order), ``targets``
    (the texts under the loss mask) and ``formatted_chars``.
    """
    def turn(part: Column) -> Column:
        at = F.instr(part, "|>")
        return F.struct(_unescape_role(F.substring(part, F.lit(3), at - 3)).alias("role"),
                        unescape(F.substring(part, at + 2, F.char_length(part))).alias("text"))

    parts = F.split("text", r"<\|end\|>")
    own = F.slice(parts, F.col("repeated") + 1, F.size(parts) - 1 - F.col("repeated"))
    targets = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    read = windows.select("conv_id", F.struct(
        "window", F.transform(own, turn).alias("turns"), targets.alias("targets"),
        F.char_length("text").cast("long").alias("chars")).alias("read"))
    read = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("read")).alias("read"))
    return read.select("conv_id", F.flatten("read.turns").alias("turns"), F.flatten("read.targets").alias("targets"),
                       F.aggregate("read.chars", F.lit(0).cast("long"), lambda a, n: a + n).alias("formatted_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and return one row of digests for each."""
    read = read_windows(format_windows(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("targets", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars")
