"""Conversations as training texts of a limited number of tokens.

Prefix sums of the turns' tokens cut a conversation into windows between
turns.  Every window begins with the conversation's system turn and repeats
the last turns of the window before, as far as a limit allows.  What is
repeated is masked, so the loss sees each assistant text exactly once.

A turn reads ``<|turn|>role``, a line break, its text, ``<|end|>`` and a line
break.  Control strings inside roles and texts are broken by a backslash,
and backslashes doubled, which ``unescaped`` undoes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens of a window, and of the turns repeated from the one before.
BUDGET, HISTORY = 1024, 128
#: First characters of control strings of this and other common templates.
_CONTROL = r"\\|<(?=\||/?s>|/?<|/?SYS>|(?:start|end)_of_turn>)|\[(?=/?INST\])"
_TURN = r"(?s)<\|turn\|>((?:[^\\\n]|\\.)*)\n(.*?)<\|end\|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_CONTROL), F.lit(r"$0\\"))


def _role(role: Column) -> Column:
    # The head of a turn ends at its first line break without a backslash.
    return F.regexp_replace(escaped(role), F.lit("\n"), F.lit("\\\\\n"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def token_count(text: Column) -> Column:
    """Words of any script and single punctuation marks."""
    return F.regexp_count(text, F.lit(r"(?U)\w+|[^\w\s]"))


def _placed(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """The turns of each window, with ``repeated`` for those shown before."""
    conv = Window.partitionBy("conv_id")
    by_turn = conv.orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    rows = rows.withColumn("nth", F.row_number().over(by_turn)).withColumn("tokens", token_count(F.col("text")) + 1)
    by_turn = conv.orderBy("nth")
    system = (F.col("nth") == 1) & (F.col("role") == "system")
    rows = rows.withColumn("system", system).withColumn("own", F.when(F.col("system"), 0).otherwise(F.col("tokens")))
    # Turns of up to half the room that end in the same half fit together;
    # a longer turn has a window of its own.
    room = budget - history - F.max(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(conv)
    rows = rows.withColumn("half", F.greatest(F.lit(1.0), room / 2))
    rows = rows.withColumn("step", F.ceil(F.sum("own").over(by_turn) / F.col("half"))).withColumn("long", F.col("own") > F.col("half"))

    def before(column: str) -> Column:
        return F.lag(column).over(by_turn)

    begins = (F.col("step") != before("step")) | F.col("long") | before("long")
    begins = F.when(F.col("system") | before("system") | before("system").isNull(), False).otherwise(begins)
    rows = rows.withColumn("begins", begins.cast("int")).withColumn("window", F.sum("begins").over(by_turn))
    rows = rows.withColumn("final", F.max("window").over(conv))
    onward = Window.partitionBy("conv_id", "window").orderBy(F.desc("nth"))
    again = (F.sum("own").over(onward) <= history) & (F.col("window") < F.col("final"))
    shown = (
        F.when(F.col("system"), F.sequence(F.lit(0).cast("bigint"), F.col("final")))
        .when(again, F.array(F.col("window"), F.col("window") + 1))
        .otherwise(F.array("window"))
    )
    rows = rows.withColumn("shown", shown).withColumn("first", F.col("window"))
    return rows.select("conv_id", "nth", "role", "text", "first", F.explode("shown").alias("window")).withColumn(
        "repeated", F.col("window") > F.col("first")
    )


def formatted(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Per conversation and ``window``: the ``text``, how many ``repeated``
    turns it begins with, and ``loss``, the (start, length) in characters of
    each text that the loss counts.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns come in
    the order of ``turn`` (NULL last), then of role and text; repeated rows
    are turns of their own.  NULL roles and texts count as empty.  No turn is
    ever cut: a window exceeds ``budget`` only if a single turn with the
    system turn does.
    """
    rows = _placed(turns, budget, history)
    rows = rows.withColumn("head", F.concat(F.lit("<|turn|>"), _role(F.col("role")), F.lit("\n")))
    rows = rows.withColumn("body", escaped(F.col("text")))
    rows = rows.withColumn("whole", F.concat("head", "body", F.lit("<|end|>\n")))
    inside = Window.partitionBy("conv_id", "window").orderBy("nth")
    start = F.sum(F.length("whole")).over(inside) - F.length("whole") + F.length("head")
    counted = (F.col("role") == "assistant") & ~F.col("repeated")
    span = F.when(counted, F.struct(start.alias("start"), F.length("body").alias("length")))
    parts = F.sort_array(F.collect_list(F.struct("nth", "whole", "span", "repeated")))
    return (
        rows.withColumn("span", span)
        .groupBy("conv_id", "window")
        .agg(parts.alias("parts"))
        .select(
            "conv_id",
            "window",
            F.array_join("parts.whole", "").alias("text"),
            F.size(F.filter("parts.repeated", lambda r: r)).alias("repeated"),
            F.filter("parts.span", lambda s: s.isNotNull()).alias("loss"),
        )
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What ``windows``, as ``formatted`` returns them, say of each
    conversation when read back: its number of turns, the SHA-256 of all
    roles and texts, and the length and SHA-256 of what the loss counts."""
    text, fresh = F.col("text"), F.col("repeated") + 1
    roles, texts = (F.regexp_extract_all(text, F.lit(_TURN), F.lit(i)) for i in (1, 2))
    turns = F.zip_with(roles, texts, lambda r, t: F.concat(unescaped(r), F.lit("\n"), unescaped(t), F.lit("\n")))
    loss = F.transform("loss", lambda s: unescaped(text.substr(s["start"] + 1, s["length"])))
    read = windows.select(
        "conv_id",
        "window",
        F.slice(turns, fresh, F.greatest(F.size(turns), F.lit(1))).alias("turns"),
        F.array_join(loss, "").alias("loss"),
        F.length("text").alias("chars"),
    )
    parts = F.sort_array(F.collect_list(F.struct("window", "turns", "loss")))
    whole = read.groupBy("conv_id").agg(parts.alias("p"), F.sum("chars").alias("formatted_chars"))
    whole = whole.select(
        "conv_id", F.flatten("p.turns").alias("turns"), F.array_join("p.loss", "").alias("loss"), "formatted_chars"
    )
    return whole.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("bigint").alias("formatted_chars"),
    )
