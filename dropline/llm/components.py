"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropline.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id that occurs in ``links`` (a, b); a component is named by its smallest id.

    Every node joins the least of its neighbours and itself, links are renamed accordingly, and the rest goes on
    until no link is left.  What is least is decided by a hash that changes with each step, so that no order
    of ids makes a long chain shrink by one node at a time: the number of steps grows with the logarithm of
    a component's size.
    """
    edges, steps = links.where("a <> b").select("a", "b"), []
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda node: F.struct(F.xxhash64(node, F.lit(len(steps))).alias("hash"), F.col(node).alias("to"))
        nearest = stored(both.groupBy("a").agg(F.min(rank("b")).alias("least")).select(F.col("a").alias("id"), F.least("least", rank("a"))["to"].alias("to")), "nearest")
        steps.append(nearest)
        step = lambda side: nearest.select(F.col("id").alias(side), F.col("to").alias(f"{side}_to"))
        edges = stored(edges.join(step("a"), "a").join(step("b"), "b").where("a_to <> b_to")
                       .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(), "links")
        if edges.isEmpty():
            break
    names = steps[0].withColumnRenamed("to", "component")
    for nearest in steps[1:]:
        names = names.join(nearest.withColumnRenamed("id", "component"), "component", "left") \
            .select("id", F.coalesce("to", "component").alias("component"))
    names = stored(names, "components")
    return names.join(names.groupBy("component").agg(F.min("id").alias("smallest")), "component").select("id", F.col("smallest").alias("component"))
