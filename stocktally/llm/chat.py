"""Chat conversations as training windows within a token budget.

A turn is written as ``<s>role``, a line break, its text and ``</s>``.  Control strings inside texts
get a backslash after their first character, which reading takes off again.  A turn's size is its UTF-8
length, which byte-level BPE never exceeds, or a given token count.  Questions stay with their answers:
prefix sums of the sizes of such exchanges choose which of them a window brings; before them it repeats the
system turn and a little history.  An exchange that is too large for a window is split at its turns, and the
question is repeated before each answer.  Only assistant turns count for the loss, each in the one window that
brings it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET_TOKENS = 1024
HISTORY_TOKENS = 128
# Strings that templates of chat models use as marks; none may come from a text.
_REST = r"/?s>|/?INST\]|\|im_start\|>|\|im_end\|>"


def escape_marks(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_REST})", r"$1\\$2$3")


def unescape_marks(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_REST})", r"$1$2$3")


def _line(role: Column) -> Column:
    """A role on one line: line breaks and backslashes are written as two characters."""
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _role(line: Column) -> Column:
    parts = F.transform(F.split(line, r"\\\\"), lambda p: F.replace(p, F.lit("\\n"), F.lit("\n")))
    return F.array_join(parts, "\\")


def chat_windows(turns: DataFrame, budget: int = BUDGET_TOKENS, history: int = HISTORY_TOKENS,
                 tokens: str | None = None, system_share: float = 0.5) -> DataFrame:
    """(conv_id, window, text, new_from, loss): windows of whole turns, in order by ``window``.

    ``turns`` has conv_id, turn, role and text.  ``new_from`` is where the turns that no earlier window
    brought begin; ``loss`` lists [start, end) of the assistant texts among them, in characters.  A whole
    window fits the budget, unless one turn is larger; history that doesn't fit is left out.  An answer stands
    behind its question wherever both fit.  A system turn that takes more than ``system_share`` of the budget is
    only in the window that brings it.  ``tokens`` names a column with the token count of each text, which lets windows
    hold more than the UTF-8 length does.  Null roles and texts count as empty, turns of equal number stand in order of role and text, and repeated rows
    stay repeated turns.  Other columns are left out."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("body"),
                        (F.lit(None) if tokens is None else F.col(tokens)).cast("bigint").alias("tokens"))
    head = F.concat(F.lit("<s>"), escape_marks(_line(F.col("role"))), F.lit("\n"))
    escaped = escape_marks(F.col("body"))  # the count of a text that this changes doesn't hold any more
    inner = F.coalesce(F.when(escaped == F.col("body"), F.col("tokens")), F.octet_length(escaped))
    rows = (rows.withColumn("head", head).withColumn("size", F.octet_length("head") + inner + 4)
            .withColumn("body", escaped))
    place = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    so_far = place.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turn = F.struct("at", "role", "head", "body", "size")
    short_system = (F.col("role") == "system") & (F.col("size") <= system_share * budget)
    first_system = F.first(F.when(short_system, F.struct("head", "body", "size")), ignorenulls=True)
    answers, asks = F.col("role") == "assistant", ~F.col("role").isin("assistant", "system")
    opens = ~answers & F.coalesce(F.lag("role").over(place) == "assistant", F.lit(True))
    rows = rows.withColumns({"at": F.row_number().over(place), "opens": opens.cast("int")}).withColumns({
        "stop": F.sum("size").over(so_far), "system": first_system.over(so_far), "exchange": F.sum("opens").over(so_far)})
    rows = rows.withColumns({
        "start": F.col("stop") - F.col("size"),
        "question": F.last(F.when(asks, turn), ignorenulls=True).over(place.rowsBetween(Window.unboundedPreceding, -1))})
    # The system turn takes its room off every window.
    whole = place.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("room", F.greatest(F.lit(1), budget - history - F.coalesce(first_system.over(whole)["size"], F.lit(0))))
    exchange = Window.partitionBy("conv_id", "exchange")
    rows = rows.withColumn("part", F.when(F.sum("size").over(exchange) > F.col("room"), F.col("at")).otherwise(0))
    # Parts (exchanges, or turns of large ones) that end in the same half of the room go together.  The first of them
    # may begin in the half before, so together they fit; a part of more than half the room gets a window of its own,
    # and so does each turn of a large exchange, which leaves room for the question.
    part, half_room = Window.partitionBy("conv_id", "exchange", "part"), F.greatest(F.lit(1), F.floor(F.col("room") / 2))
    rows = (rows.withColumn("half", F.floor((F.max("stop").over(part) - 1) / half_room))
            .withColumn("rest", F.when(F.col("part") > 0, -F.col("part"))
                        .when(F.sum("size").over(part) > half_room, 0).otherwise(1)))
    before = Window.partitionBy("conv_id").orderBy("start").rangeBetween(-history, -1)
    rows = rows.withColumn("earlier", F.collect_list(turn).over(before))
    windows = rows.groupBy("conv_id", "half", "rest").agg(
        F.sort_array(F.collect_list(turn)).alias("new"), F.min_by("earlier", "at").alias("earlier"),
        F.min_by("system", "at").alias("system"), F.min_by("question", "at").alias("question"),
        F.min("at").alias("window"), F.sum("size").alias("size"))
    taken = F.col("size") + F.coalesce("system.size", F.lit(0))
    none = F.slice("earlier", 1, 0)
    starts_with_answer = F.col("new")[0]["role"] == "assistant"
    asked = F.when(taken + F.col("question.size") <= budget, F.array("question")).otherwise(none)
    windows = windows.withColumn("earlier", F.when(starts_with_answer, asked).when(taken + history <= budget, F.col("earlier"))
                                 .otherwise(none))

    def written(turns: Column) -> Column:
        return F.array_join(F.transform(turns, lambda t: F.concat(t["head"], t["body"], F.lit("</s>"))), "")

    repeated = F.sort_array("earlier")
    has_system = F.exists(F.concat("new", "earlier"), lambda t: t["role"] == "system")
    system = F.when(has_system | F.col("system").isNull(), "").otherwise(
        F.concat("system.head", "system.body", F.lit("</s>")))
    windows = (windows.withColumn("old", F.concat(system, written(repeated)))
               .withColumn("new_from", F.length("old")))

    def follow(state: Column, t: Column) -> Column:
        begin = state["at"] + F.length(t["head"])
        end = begin + F.length(t["body"])
        span = F.when(t["role"] == "assistant", F.array(F.struct(begin.alias("start"), end.alias("end")))).otherwise(
            F.array().cast("array<struct<start: int, end: int>>"))
        return F.struct((end + 4).alias("at"), F.concat(state["loss"], span).alias("loss"))

    start = F.struct(F.col("new_from").alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("loss"))
    return windows.select("conv_id", F.col("window").alias("window"), F.concat("old", written(F.col("new"))).alias("text"),
                          "new_from", F.aggregate("new", start, follow)["loss"].alias("loss"))


def read_turns(windows: DataFrame) -> DataFrame:
    """(conv_id, window, text, turns, answers) read back from written windows.

    ``turns`` are the roles and texts that each window brings, and ``answers`` the texts under its loss."""
    new = F.substring("text", F.col("new_from") + 1, F.length("text"))
    pieces = F.filter(F.split(new, "</s>"), lambda p: p != "")
    turns = F.transform(pieces, lambda p: F.struct(
        _role(unescape_marks(F.substring_index(F.substring(p, 4, F.length(p)), "\n", 1))).alias("role"),
        unescape_marks(F.substring(p, F.length(F.substring_index(p, "\n", 1)) + 2, F.length(p))).alias("text")))
    answers = F.transform("loss", lambda s: unescape_marks(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    return windows.select("conv_id", "window", "text", turns.alias("turns"), answers.alias("answers"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, what its training windows hold when they are read back."""
    read = read_turns(chat_windows(conversations))
    whole = read.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("window", "turns", "answers"))).alias("all"),
        F.sum(F.length("text")).cast("bigint").alias("formatted_chars"))
    turns = F.flatten(F.transform("all", lambda w: w["turns"]))
    told = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    answers = F.array_join(F.flatten(F.transform("all", lambda w: w["answers"])), "")
    return whole.select("conv_id", F.size(turns).cast("bigint").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                        F.length(answers).cast("bigint").alias("loss_chars"), F.sha2(answers, 256).alias("loss_sha256"),
                        "formatted_chars")
