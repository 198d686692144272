"""Connected components of a graph given as a DataFrame of edges."""

from pyspark.sql import functions as F


def connected_components(edges, save):
    """Label every node of ``edges`` (a, b) with the smallest node of its component: columns a, label.

    Each round lets every node choose its smallest neighbour and merges it into that one, until no
    edge is left; then the choices are followed back. ``save(frame)`` writes a table to shared
    storage and returns it reread, so that rounds don't repeat one another's work.
    """
    chosen = []
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = save(both.groupBy("a").agg(F.least("a", F.min("b")).alias("parent")))
        chosen.append(parents)
        merged = (edges.join(parents, "a").select("b", F.col("parent").alias("left"))
                  .join(parents.withColumnRenamed("a", "b"), "b").select("left", F.col("parent").alias("right"))
                  .where("left != right")
                  .select(F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b")).distinct())
        edges = save(merged)
        if edges.isEmpty():
            break
    labels = chosen.pop().withColumnRenamed("parent", "label")
    for parents in reversed(chosen):
        above = labels.withColumnRenamed("a", "parent")
        labels = parents.join(above, "parent", "left").select("a", F.coalesce("label", "parent").alias("label"))
    return labels
