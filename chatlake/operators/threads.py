"""Reply threads: each message's thread root and depth.

Following reply links one hop at a time would need as many joins as the
deepest thread.  Pointer doubling needs only about log2(depth): every round
replaces each message's pointer by its pointer's pointer and adds the
distances, so after ``r`` rounds a pointer has moved ``2^r`` links.

A walk stops at a message with no reply target in its chat, or just before it
would reach an id it already visited.  Walks that never stop by themselves run
into a cycle; they are resolved in two further doubling passes: the cycle's
length and entry node, then the last node before the entry, which is the root.
Every round is a shuffle join keyed by ``(account_id, chat_id, id)``, so a chat
with a large share of the rows spreads over all tasks, and each round's result
is checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHAT = ["account_id", "chat_id"]


def reply_edges(rich: DataFrame) -> DataFrame:
    """One node per (account, chat, id), standing for its first row in input order, with its reply target."""
    first = (
        rich.select(*CHAT, "id", "source_file", "msg_pos", "reply_to_msg_id")
        .groupBy(*CHAT, "id")
        .agg(F.min_by("reply_to_msg_id", F.struct("source_file", "msg_pos")).alias("target"))
    )
    present = first.select(*CHAT, F.col("id").alias("target"), F.lit(True).alias("target_present"))
    return first.join(present, CHAT + ["target"], "left").select(
        *CHAT,
        "id",
        F.when(F.col("target_present") & (F.col("target") != F.col("id")), F.col("target")).alias("parent"),
    )


def _cut(df: DataFrame) -> DataFrame:
    """Checkpoint a round's result to the shared checkpoint folder."""
    return df.checkpoint(eager=True)


def _double(state: DataFrame) -> DataFrame:
    """One doubling round over ``state(account_id, chat_id, id, ptr, dist, done)``."""
    hop = state.select(
        *CHAT,
        F.col("id").alias("ptr"),
        F.col("ptr").alias("ptr2"),
        F.col("dist").alias("dist2"),
        F.col("done").alias("done2"),
    )
    moved = state.join(hop, CHAT + ["ptr"], "left")
    stay = F.col("done") | F.col("ptr2").isNull()
    return moved.select(
        *CHAT,
        "id",
        F.when(stay, F.col("ptr")).otherwise(F.col("ptr2")).alias("ptr"),
        F.when(stay, F.col("dist")).otherwise(F.col("dist") + F.col("dist2")).alias("dist"),
        F.when(stay, F.col("done")).otherwise(F.col("done2")).alias("done"),
        *[c for c in state.columns if c not in (*CHAT, "id", "ptr", "dist", "done")],
    )


def _walk(state: DataFrame, limit: DataFrame | None) -> DataFrame:
    """Double until every walk is done, or has moved at least ``limit.n`` links (its chat's size)."""
    step = 1
    while True:
        if limit is None:
            pending = state.filter(~F.col("done")).limit(1).count()
        else:
            pending = (
                state.filter(~F.col("done"))
                .join(limit, CHAT)
                .filter(F.col("n") > F.lit(step))
                .limit(1)
                .count()
            )
        if pending == 0:
            return state
        state = _cut(_double(state))
        step *= 2


def reply_thread_roots(rich: DataFrame) -> DataFrame:
    """Thread root and depth of every message id of every chat."""
    nodes = _cut(reply_edges(rich))
    sizes = nodes.groupBy(*CHAT).agg(F.count(F.lit(1)).alias("n"))

    # Pass 1: walk towards a message without a reply target.
    state = nodes.select(
        *CHAT,
        "id",
        F.coalesce("parent", "id").alias("ptr"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("dist"),
        F.lit(False).alias("done"),
    )
    roots = nodes.filter(F.col("parent").isNull()).select(*CHAT, F.col("id").alias("ptr"), F.lit(True).alias("r"))
    state = state.join(roots, CHAT + ["ptr"], "left").withColumn("done", F.coalesce("r", F.lit(False))).drop("r")
    state = _walk(_cut(state), sizes)
    finished = state.filter("done").select(*CHAT, "id", F.col("ptr").alias("root_id"), F.col("dist").alias("depth"))
    looping = state.filter(~F.col("done")).select(*CHAT, "id", "ptr")

    # Nodes on cycles: after at least n links every looping walk sits on its cycle.
    on_cycle = looping.select(*CHAT, F.col("ptr").alias("id")).distinct()
    cycle_edges = nodes.join(on_cycle, CHAT + ["id"], "left_semi")

    # Pass 2: cycle label (smallest id) and length, by doubling along the cycle.
    cyc = cycle_edges.select(*CHAT, "id", F.col("parent").alias("ptr"), F.col("id").alias("label"))
    cyc_sizes = cyc.groupBy(*CHAT).agg(F.count(F.lit(1)).alias("n"))
    step = 1
    while cyc.join(cyc_sizes, CHAT).filter(F.col("n") > F.lit(step)).limit(1).count() > 0:
        hop = cyc.select(*CHAT, F.col("id").alias("ptr"), F.col("ptr").alias("ptr2"), F.col("label").alias("label2"))
        cyc = _cut(
            cyc.join(hop, CHAT + ["ptr"]).select(
                *CHAT, "id", F.col("ptr2").alias("ptr"), F.least("label", "label2").alias("label")
            )
        )
        step *= 2
    lengths = cyc.groupBy(*CHAT, "label").agg(F.count(F.lit(1)).alias("cycle_len"))
    cycle_info = cyc.join(lengths, CHAT + ["label"]).select(*CHAT, "id", "cycle_len")
    before_entry = cycle_edges.select(*CHAT, F.col("parent").alias("entry"), F.col("id").alias("last"))

    # Pass 3: distance from each looping node to the first cycle node on its walk.
    tail = nodes.join(looping.select(*CHAT, "id"), CHAT + ["id"], "left_semi").join(
        on_cycle.withColumn("c", F.lit(True)), CHAT + ["id"], "left"
    )
    tail_state = tail.select(
        *CHAT,
        "id",
        F.when(F.col("c"), F.col("id")).otherwise(F.col("parent")).alias("ptr"),
        F.when(F.col("c"), 0).otherwise(1).cast("long").alias("dist"),
        F.coalesce("c", F.lit(False)).alias("done"),
    )
    entry_flag = on_cycle.select(*CHAT, F.col("id").alias("ptr"), F.lit(True).alias("e"))
    tail_state = tail_state.join(entry_flag, CHAT + ["ptr"], "left").withColumn(
        "done", F.col("done") | F.coalesce("e", F.lit(False))
    ).drop("e")
    tail_state = _walk(_cut(tail_state), None)
    looped = (
        tail_state.select(*CHAT, "id", F.col("ptr").alias("entry"), F.col("dist").alias("tail"))
        .join(before_entry, CHAT + ["entry"])
        .join(cycle_info.select(*CHAT, F.col("id").alias("entry"), "cycle_len"), CHAT + ["entry"])
        .select(*CHAT, "id", F.col("last").alias("root_id"), (F.col("tail") + F.col("cycle_len") - 1).alias("depth"))
    )
    return finished.unionByName(looped).select(*CHAT, "id", "root_id", F.col("depth").cast("int").alias("depth"))

