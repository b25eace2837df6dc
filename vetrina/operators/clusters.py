"""Connected components of nodes linked through shared keys.

Nodes and keys form a bipartite graph.  Labels start as the node's own id.  In each round a node
takes the smallest label among the nodes it shares a key with, passes it on to the node that its
old label names, and then takes the label of the node that its new label names.  Passing labels
on joins whole trees at once, so the number of rounds grows with the logarithm of a chain's
length.  Every round is a few aggregations with map-side partial aggregation, so a key held by a
third of all nodes costs one small row per task, and the labels are stored after each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetrina.session import materialise as store


def connected_components(nodes: DataFrame, edges: DataFrame, node_col: str = "line_id",
                         key_col: str = "key") -> DataFrame:
    """Per node: ``cluster_id`` (smallest node id of its component) and ``cluster_size``.

    ``nodes`` has one row per node; ``edges`` has (node, key) rows linking nodes to keys.
    """
    edges = store(edges.select(node_col, key_col).distinct(), "component_edges")
    labels = store(nodes.select(node_col, F.col(node_col).alias("label")), "component_labels")
    changed = True
    while changed:
        by_key = edges.join(labels, node_col).groupBy(key_col).agg(F.min("label").alias("smallest"))
        by_node = edges.join(by_key, key_col).groupBy(node_col).agg(F.min("smallest").alias("smallest"))
        lowered = labels.join(by_node, node_col, "left").select(
            node_col, F.col("label").alias("old"), F.least("label", F.coalesce("smallest", "label")).alias("label"))
        passed_on = lowered.where("label < old").groupBy(F.col("old").alias(node_col)).agg(F.min("label").alias("offered"))
        hooked = store(lowered.join(passed_on, node_col, "left").select(
            node_col, "old", F.least("label", F.coalesce("offered", "label")).alias("label")), "component_labels")
        above = hooked.select(F.col(node_col).alias("above"), F.col("label").alias("above_label"))
        jumped = store(hooked.join(above, hooked["label"] == above["above"]).select(
            node_col, "old", F.least("label", "above_label").alias("label")), "component_labels")
        changed = jumped.where("label < old").limit(1).count() > 0
        labels = jumped.drop("old")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(node_col, F.col("label").alias("cluster_id"), "cluster_size")
