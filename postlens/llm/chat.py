"""Reply trees as training conversations.

Messages form trees by their parent links.  Every root-to-leaf path is a
possible conversation; paths are ranked by the total score of their messages
and the chosen ones are written out as text, with a mask of what to learn from.

Ancestors are found by repeated self-joins that double the distance covered,
so a chain of n messages takes about log2(n) joins, keyed by single messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.storage import stored

TURN, SAYS, END = "<turn>", "<says>", "</turn>\n"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    r"""``text`` without any ``<``, so it can hold no control string: ``\`` is written ``\b`` and ``<`` is ``\l``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def turns_as_tree(turns: DataFrame) -> DataFrame:
    """Linear conversations (``conv_id, turn, role, text``) as reply trees of one branch each.

    Turns follow their number; a missing number comes first, and equal numbers
    are ordered by role and text.  Every row is a message, repeated ones too.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (turns.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("node"))
            .select(F.col("conv_id").alias("tree"), "node",
                    F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text",
                    F.lit(0.0).alias("score")))


def _ancestors(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Jump tables (``tree, node, up``: the ancestor 1, 2, 4, ... steps up) and each message's path score."""
    known = messages.select("tree", F.col("node").alias("up"))
    reach = stored(messages.select("tree", "node", F.col("parent").alias("up"), F.col("score").alias("total"))
                   .join(known, ["tree", "up"], "left_semi").select("tree", "node", "up", "total")
                   .unionByName(messages.join(known.withColumnRenamed("up", "parent"), ["tree", "parent"], "left_anti")
                                .select("tree", "node", F.lit(None).cast("long").alias("up"),
                                        F.col("score").alias("total"))), "reach")
    jumps = []
    # A path of n messages ends after log2(n) + 1 rounds; what still has an ancestor then is on or below a cycle.
    for _ in range(messages.count().bit_length() + 1):
        if not reach.where("up is not null").limit(1).count():
            break
        jumps.append(reach.where("up is not null").select("tree", "node", "up"))
        above = reach.select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"))
        reach = stored(reach.join(above, ["tree", "up"], "left").select(
            "tree", "node", F.col("next").alias("up"),
            (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total")), "reach")
    return jumps, reach.where("up is null")


def conversation_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of the best ``branches`` root-to-leaf paths of each tree: ``tree, leaf, node, height``.

    Branches rank by total score, equal ones by the smaller leaf; ``height`` counts from the leaf up.
    """
    jumps, totals = _ancestors(messages)
    parents = messages.select("tree", F.col("parent").alias("node"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "node"))
    path = (totals.join(parents, ["tree", "node"], "left_anti").withColumn("rank", rank)
            .where(F.col("rank") <= branches)
            .select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("height")))
    for k, jump in enumerate(jumps):
        here = F.struct("node", "height")
        there = F.struct(F.col("up").alias("node"), (F.col("height") + 2**k).alias("height"))
        both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, there))
        path = path.join(jump, ["tree", "node"], "left").select("tree", "leaf", F.explode(both).alias("at")).select(
            "tree", "leaf", "at.node", "at.height")
    return path


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One training text per chosen path of ``messages`` (``tree, node, parent, role, text, score``).

    Returns ``tree, leaf, formatted`` and ``loss``: for each turn the start and
    length, within that turn, of the text to learn from (length -1: none).  NULL
    roles and texts are written empty and a NULL score counts as zero.  A message whose parent is
    missing starts a tree of its own.  Left out are messages that reply to each other in a circle, replies
    to those, and rows without a tree;
    ``node`` must be unique in its tree.
    """
    messages = stored(messages.where("tree is not null and node is not null").select(
        "tree", "node", "parent", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")), "messages")
    role, text = escape(F.col("role")), escape(F.col("text"))
    head = F.concat(F.lit(TURN), role, F.lit(SAYS))
    learnt = F.col("role") == LEARNT_ROLE
    turn = F.struct((-F.col("height")).alias("at"), F.concat(head, text, F.lit(END)).alias("turn"),
                    F.struct(F.char_length(head).alias("start"),
                             F.when(learnt, F.char_length(text)).otherwise(-1).alias("length")).alias("loss"))
    return (conversation_paths(messages, branches).join(messages, ["tree", "node"])
            .groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("tree", "leaf", F.array_join("turns.turn", "").alias("formatted"),
                    F.col("turns.loss").alias("loss")))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: add ``turns`` (``role, text``) and ``learnt``, the texts under the mask."""
    pieces = F.slice(F.split("formatted", F.lit(TURN)), F.lit(2), F.size(F.split("formatted", F.lit(TURN))))
    cut = formatted.withColumn("pieces", pieces)
    turns = F.transform("pieces", lambda p: F.struct(
        unescape(F.substring_index(p, SAYS, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, SAYS, -1), END, 1)).alias("text")))
    masked = F.filter(F.arrays_zip("pieces", "loss"), lambda x: x["loss"]["length"] >= 0)
    learnt = F.transform(masked, lambda x: unescape(F.substr(
        x["pieces"], x["loss"]["start"] - len(TURN) + 1, x["loss"]["length"])))
    return cut.withColumns({"turns": turns, "learnt": learnt}).drop("pieces")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations and describe what reads back: sizes and digests of turns and learnt text."""
    back = read_conversations(format_conversations(turns_as_tree(turns)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    return back.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"), F.char_length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt.cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
