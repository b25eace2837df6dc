from pyspark.sql import functions as F

from vetrina.operators.clusters import connected_components


def test_long_chain_is_one_cluster(spark):
    # A chain whose two smallest ids lie at opposite ends.
    length = 5000
    node = F.when(F.col("id") == length - 1, 1).when(F.col("id") == 0, 0).otherwise(length + 1 - F.col("id"))
    chain = spark.range(length).select("id", node.alias("line_id"))
    edges = chain.select("line_id", F.explode(F.array("id", F.col("id") + 1)).alias("key"))
    rows = connected_components(chain.select("line_id"), edges).groupBy("cluster_id", "cluster_size").count().collect()
    assert [tuple(r) for r in rows] == [(0, length, length)]
