"""Chat formatting of reply trees.

Messages answer messages, so a conversation is a tree and each way from its
root to a leaf is one possible dialogue.  Ways are found by self-joins that
double the distance each time: the table of parents joined with itself gives
grandparents, that one great-great-grandparents, and so on.  The best-scored
ways of each tree are formatted as one conversation each.

The template marks turns with control strings.  Where a text holds such a
string itself, a backslash goes behind its first character (one more, if some
are there already), so a text can't fake a turn and reads back exactly.

Edge cases: a null text or role is empty; a message whose parent is missing is
a root; of messages with the same id in one conversation the first by parent,
role and text counts; rows without a conversation id are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masque.shared import settled

BEGIN, END = "<|im_start|>", "<|im_end|>"
_REST = r"\|im_start\|>|\|im_end\|>|/?s>|/?INST\]"
_CONTROL = rf"([<\[])(\\*)({_REST})"
_ESCAPED = rf"([<\[])\\(\\*)({_REST})"
_TURN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def replies(turns: DataFrame) -> DataFrame:
    """Plain dialogues (``conv_id``, ``turn``, ``role``, ``text``) as trees of one branch.

    Each row answers the one before it by turn; rows with equal turns follow each other by role and text.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(by_turn).cast("long")
    return turns.select("conv_id", node.alias("node"), "role", "text").withColumn(
        "parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0))


def best_ways(messages: DataFrame, ways: int = 1) -> DataFrame:
    """The ``ways`` best root-to-leaf ways of each tree: ``conv_id``, ``leaf``, ``node`` and ``above``, the
    number of messages between node and leaf.  A way scores the mean of its messages, null as 0; ties go to
    the smaller leaf."""
    known = settled(messages.select("conv_id", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score")))
    ids = known.select("conv_id", F.col("node").alias("parent"))
    jumps = [settled(known.select("conv_id", "node", "parent").join(ids, ["conv_id", "parent"])
                     .select("conv_id", "node", F.col("parent").alias("up")))]
    most = known.count()
    while not jumps[-1].isEmpty() and 2 ** len(jumps) < most:
        last = jumps[-1]
        jumps.append(settled(last.join(last.select("conv_id", F.col("node").alias("up"), F.col("up").alias("further")),
                                       ["conv_id", "up"]).select("conv_id", "node", F.col("further").alias("up"))))
    way = known.select("conv_id", "node").join(jumps[0].select("conv_id", F.col("up").alias("node")),
                                               ["conv_id", "node"], "left_anti")
    way = way.select("conv_id", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("above"))
    for n in range(len(jumps) - 1, -1, -1):
        higher = way.join(jumps[n], ["conv_id", "node"]).select(
            "conv_id", "leaf", F.col("up").alias("node"), (F.col("above") + 2 ** n).alias("above"))
        way = settled(way.unionByName(higher))
    scored = way.join(known.select("conv_id", "node", "score"), ["conv_id", "node"]).groupBy("conv_id", "leaf").agg(
        F.avg("score").alias("score"))
    order = Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf")
    best = scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= ways)
    return way.join(best.select("conv_id", "leaf"), ["conv_id", "leaf"])


def format_ways(messages: DataFrame, ways: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One row per chosen way: ``conv_id``, ``leaf``, the ``formatted`` conversation, and ``loss_spans``, where
    in it (from 0, in code points) the texts of ``trained_role`` stand."""
    messages = settled(messages.where(F.col("conv_id").isNotNull()).groupBy("conv_id", "node").agg(
        F.min(F.struct("parent", F.translate(F.coalesce("role", F.lit("")), "\n", " ").alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"), "score")).alias("m")).select("conv_id", "node", "m.*"))
    head = F.concat(F.lit(BEGIN), escape(F.col("role")), F.lit("\n"))
    turns = best_ways(messages, ways).join(messages.select(
        "conv_id", "node", "role", head.alias("head"), escape(F.col("text")).alias("body")), ["conv_id", "node"])
    piece = F.concat("head", "body", F.lit(END + "\n"))
    so_far = Window.partitionBy("conv_id", "leaf").orderBy(F.desc("above"))
    placed = turns.withColumn("piece", piece).withColumn(
        "start", F.sum(F.length("piece")).over(so_far) - F.length("piece") + F.length("head"))
    span = F.when(F.col("role") == trained_role, F.struct("start", F.length("body").cast("long").alias("length")))
    return placed.groupBy("conv_id", "leaf").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "piece"))), lambda t: t["piece"]), "")
        .alias("formatted"),
        F.array_sort(F.collect_list(span)).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """Role and text of each turn of a formatted conversation."""
    role, text = (F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(n)) for n in (1, 2))
    return F.zip_with(role, text, lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text that the loss covers, in order, nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def digests(conversations: DataFrame) -> DataFrame:
    """What reads back from ``format_ways``: turns, the trained text, their SHA-256 digests and lengths."""
    read = conversations.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
