"""Reply trees to training conversations.

``conversation_paths`` finds each tree's paths from root to leaf and ranks them
by the sum of their messages' scores. ``format_paths`` writes each path as one
text with marked turns, and ``read_turns`` and ``loss_texts`` read that text back.

Paths grow by doubling. The table of parents joins itself, so that each message
knows its ancestor 1, 2, 4, 8 ... replies up, and the messages known on a path
lead to as many new ones. A conversation of n turns takes about log2(n) rounds.

Template: ``<|im_start|>role\\ntext<|im_end|>\\n`` for each turn. Control strings
inside roles and texts are escaped reversibly, so no message can open or close
a turn. Null roles and texts count as empty. Messages whose parent is unknown
start trees of their own. Turns without a conversation are left out, and so are
messages that answer each other in a circle, with all replies to them: they have
no root. Message ids are unique within a tree. Equal scores rank the path with the
smaller leaf first; repeated turns stay, one after another; an empty table gives
no rows. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall.llm.storage import saved

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """After this no ``<|`` is left, and each backslash is followed by s, c or n."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\s"))
    return F.replace(text, F.lit("<|"), F.lit("\\c"))


def unescape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\n"), F.lit("\n"))
    return F.replace(F.replace(text, F.lit("\\c"), F.lit("<|")), F.lit("\\s"), F.lit("\\"))


def chain_replies(turns: DataFrame, conversation: str = "conv_id", order: str = "turn") -> DataFrame:
    """Linear conversations as reply trees: each row answers the one before it.

    Returns ``tree, message, parent, role, text, score``. Rows of equal order
    stand by role, then text.
    """
    by = Window.partitionBy("tree").orderBy("order", "role", "text")
    known = turns.where(F.col(conversation).isNotNull()).select(F.col(conversation).alias("tree"), F.col(order).alias("order"), "role", "text")
    at = known.withColumn("message", F.row_number().over(by))
    return at.select("tree", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"), "role", "text", F.lit(1.0).alias("score"))


def conversation_paths(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Root-to-leaf paths: ``tree, branch`` (1 is the best), ``score`` and ``path`` (message ids from the root).

    Rounds move ids and scores alone, never texts. Each round's new rows are kept
    in the shared folder. ``best`` keeps so many branches of a tree.
    """
    links = saved(messages.select("tree", "message", "parent", F.coalesce("score", F.lit(0.0)).alias("score")), "replies")
    up = saved(links.select("tree", "message", F.col("parent").alias("up")).join(links.select("tree", F.col("message").alias("up")), ["tree", "up"]), "ancestors")
    leaves = links.join(up.select("tree", F.col("up").alias("message")), ["tree", "message"], "left_anti")
    on_path = saved(leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).alias("above")), "path-messages")
    most = links.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    reach = 1  # replies between a message and its ancestor in ``up``
    while reach <= most and not up.isEmpty():
        new = on_path.join(up, ["tree", "message"]).select("tree", "leaf", F.col("up").alias("message"), (F.col("above") + reach).alias("above"))
        on_path = on_path.unionByName(saved(new, "path-messages"))
        further = up.select("tree", F.col("message").alias("up"), F.col("up").alias("next"))
        up = saved(up.join(further, ["tree", "up"]).select("tree", "message", F.col("next").alias("up")), "ancestors")
        reach *= 2
    # whoever still has an ancestor that far up goes round in a circle
    rooted = on_path.join(up.select("tree", F.col("message").alias("leaf")), ["tree", "leaf"], "left_anti")
    steps = F.array_sort(F.collect_list(F.struct((-F.col("above")).alias("step"), "message", "score")))
    paths = rooted.join(links.select("tree", "message", "score"), ["tree", "message"]).groupBy("tree", "leaf").agg(steps.alias("steps"))
    scored = paths.select("tree", "leaf", F.aggregate("steps", F.lit(0.0), lambda total, s: total + s["score"]).alias("score"), F.col("steps.message").alias("path"))
    ranked = scored.withColumn("branch", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")))
    return (ranked.where(F.col("branch") <= best) if best else ranked).select("tree", "branch", "score", "path")


def format_paths(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """One conversation per path: ``tree, branch, score, formatted``."""
    steps = paths.select("tree", "branch", "score", F.posexplode("path").alias("step", "message"))
    turn = F.concat(F.lit(OPEN), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\n")), F.lit("\n"), escape(F.col("text")), F.lit(CLOSE))
    turns = steps.join(messages.select("tree", "message", turn.alias("turn")), ["tree", "message"])
    return turns.groupBy("tree", "branch", "score").agg(F.array_sort(F.collect_list(F.struct("step", "turn"))).alias("turns")).select(
        "tree", "branch", "score", F.array_join("turns.turn", "").alias("formatted")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role, text``."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(OPEN) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(t, F.locate("\n", t) + 1)).alias("text"),
    ))


def loss_texts(turns: Column, role: str = "assistant") -> Column:
    """The texts a model is trained to write: those of ``role``, in order."""
    return F.transform(F.filter(turns, lambda t: t["role"] == role), lambda t: t["text"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and digest what was read, one row per conversation."""
    messages = chain_replies(turns)
    done = format_paths(conversation_paths(messages), messages).withColumn("turns", read_turns(F.col("formatted")))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(loss_texts(F.col("turns")), "")
    return done.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
