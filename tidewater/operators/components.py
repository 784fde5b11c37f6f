"""Connected components of nodes linked through shared keys.

Links are given as memberships ``(node, key)``: every node holding a key is
linked to every other node holding it. Rather than expanding a key's members
into pairs (quadratic in a hot key), labels propagate through the keys:

    key label  = min label of its member nodes
    node label = min of its own label and the labels of its keys

Each round is two aggregations with partial reduction, so a key shared by a
third of all nodes never lands whole in one task, followed by one pointer jump
(a node also takes its label's label), which shortens long chains
geometrically. Rounds repeat until no label changes. Labels are written to the
shared checkpoint folder every round, which cuts the lineage and survives
executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import stage


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str = "node",
                         key: str = "key") -> DataFrame:
    """``(node, component)`` for every node; ``component`` is the smallest node id of it.

    ``nodes`` holds one column ``node`` (distinct ids); ``memberships`` holds
    ``(node, key)`` rows.
    """
    members = stage(memberships.select(F.col(node).alias("node"), F.col(key).alias("key"))
                    .distinct(), "component-members")
    labels = stage(nodes.select(F.col(node).alias("node"), F.col(node).alias("label")),
                   "component-labels")
    while True:
        key_labels = (members.join(labels, "node").groupBy("key")
                      .agg(F.min("label").alias("key_label")))
        reached = (members.join(key_labels, "key").groupBy("node")
                   .agg(F.min("key_label").alias("reached")))
        spread = labels.join(reached, "node", "left").select(
            "node", F.col("label").alias("before"),
            F.least("label", F.coalesce("reached", "label")).alias("label"))
        # pointer jumping: also take the label of one's label, which shortens
        # long chains geometrically instead of one hop per round
        parents = spread.select(F.col("node").alias("parent"), F.col("label").alias("grand"))
        jumped = (spread.join(parents, spread["label"] == parents["parent"], "left")
                  .select("node", F.least("label", F.coalesce("grand", "label")).alias("label"),
                          (F.least("label", F.coalesce("grand", "label")) < F.col("before"))
                          .alias("changed")))
        updated = stage(jumped, "component-labels")
        changed = updated.where("changed").count()
        labels = updated.drop("changed")
        if changed == 0:
            return labels.select(F.col("node").alias(node), F.col("label").alias("component"))
