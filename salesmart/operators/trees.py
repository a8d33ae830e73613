"""Walks over a parent-pointer forest (e.g. employee -> manager) as Spark joins.

Both functions work by pointer jumping: every round joins the current state
with itself, so the distance covered doubles and a chain of depth d resolves
in about log2(d) rounds.  Each round's result is checkpointed to the shared
checkpoint folder, which cuts the lineage and lets a lost executor's work be
re-read instead of recomputed from the first round.

Input ``nodes``: one row per node with columns ``id`` (non-NULL), ``parent``
(NULL for a root) and ``ambiguous`` (true when the node's parent is not
known uniquely).  A walk stops at a root, at an ambiguous node, at a parent
id that is not a node, or when it would revisit a node (a cycle).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import left_lookup
from salesmart.session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def walk_to_root(nodes: DataFrame) -> DataFrame:
    """Per node: the root its walk reaches and the number of steps, or broken.

    Returns (id, parent, depth, root, broken).  ``broken`` is true when the
    walk meets an ambiguous node, a missing parent id, or a cycle; depth and
    root are then NULL.
    """
    ids = nodes.select(F.col("id").alias("pid"))
    base = nodes.join(ids, nodes["parent"] == ids["pid"], "left")
    status = (
        F.when(F.col("ambiguous"), "bad")
        .when(F.col("parent").isNull(), "root")
        .when(F.col("pid").isNull(), "bad")
        .otherwise("open")
    )
    state = base.select(
        "id",
        F.when(status == "open", F.col("parent")).otherwise(F.col("id")).alias("anc"),
        F.when(status == "open", F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        status.alias("status"),
    )
    state = _cut(state)
    n = state.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    for _ in range(rounds):
        t = state.select(
            F.col("id").alias("t_id"), F.col("anc").alias("t_anc"),
            F.col("dist").alias("t_dist"), F.col("status").alias("t_status"),
        )
        j = state.join(t, state["anc"] == t["t_id"], "left")
        is_open = F.col("status") == "open"
        state = _cut(
            j.select(
                "id",
                F.when(is_open, F.col("t_anc")).otherwise(F.col("anc")).alias("anc"),
                F.when(is_open, F.col("dist") + F.col("t_dist")).otherwise(F.col("dist")).alias(
                    "dist"
                ),
                F.when(is_open, F.col("t_status")).otherwise(F.col("status")).alias("status"),
            )
        )
        if state.where(F.col("status") == "open").limit(1).count() == 0:
            break
    ok = F.col("status") == "root"
    return nodes.select("id", "parent").join(state, "id").select(
        "id",
        "parent",
        F.when(ok, F.col("dist")).cast("int").alias("depth"),
        F.when(ok, F.col("anc")).alias("root"),
        (~ok).alias("broken"),
    )


def _cycles(links: DataFrame) -> DataFrame:
    """The nodes that lie on a cycle of ``links`` (id, up), with their cycle's smallest id.

    After as many steps as there are nodes, a walk that still goes on is on a cycle,
    and every node of a cycle is where some walk has got to.
    """
    state = links.select("id", "up", F.least("id", "up").alias("low"))
    nodes, steps = links.count(), 1
    while steps < nodes and not state.where(F.col("up").isNotNull()).isEmpty():
        further = left_lookup(state, state, "up", "id", {"next_up": "up", "next_low": "low"})
        state = _cut(
            further.select("id", F.col("next_up").alias("up"), F.least("low", "next_low").alias("low"))
        )
        steps *= 2
    reached = state.where(F.col("up").isNotNull()).select(F.col("up").alias("id")).distinct()
    return state.join(reached, "id").select("id", F.col("low").alias("cycle"))


def subtree_totals(nodes: DataFrame, value: str) -> DataFrame:
    """Per node: the number of nodes whose walk passes it, itself included, and their summed value.

    ``nodes`` has the decimal column ``value`` besides the columns named above.  Returns
    (id, value, members, total).  Each round adds the totals of the nodes 1, 2, 4, ...
    steps below, so it stores one row per node, however deep the tree.  The nodes of a
    cycle pass one another: all have the totals of the cycle and of everything below it.
    """
    ids = nodes.select(F.col("id").alias("up"))
    followed = nodes.select("id", F.when(~F.col("ambiguous"), F.col("parent")).alias("parent"), value)
    links = _cut(left_lookup(followed, ids, "parent", "up", {"up": "up"}).select("id", "up", value))
    state = _cut(
        left_lookup(links, _cycles(links), "id", "id", {"cycle": "cycle"}).select(
            "id", F.when(F.col("cycle").isNull(), F.col("up")).alias("up"), "cycle", value,
            F.lit(1).cast("bigint").alias("members"), F.col(value).alias("total"),
        )
    )
    kind = state.schema["total"].dataType
    while not state.where(F.col("up").isNotNull()).isEmpty():
        below = state.where(F.col("up").isNotNull()).groupBy("up").agg(
            F.sum("members").alias("members"), F.sum("total").alias("total")
        )
        grown = left_lookup(state, below, "id", "up", {"more": "members", "added": "total"})
        grown = left_lookup(grown, state, "up", "id", {"next_up": "up"})
        state = _cut(
            grown.select(
                "id", F.col("next_up").alias("up"), "cycle", value,
                (F.col("members") + F.coalesce("more", F.lit(0))).alias("members"),
                (F.col("total") + F.coalesce("added", F.lit(0))).cast(kind).alias("total"),
            )
        )
    whole = state.where(F.col("cycle").isNotNull()).groupBy("cycle").agg(
        F.sum("members").alias("members"), F.sum("total").cast(kind).alias("total")
    )
    out = left_lookup(state, whole, "cycle", "cycle", {"all_members": "members", "all_total": "total"})
    return out.select(
        "id", value, F.coalesce("all_members", "members").alias("members"),
        F.coalesce("all_total", "total").alias("total"),
    )
