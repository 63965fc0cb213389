"""Connected components of a link table, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evflow.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in links (a, b); component is the
    smallest id that can be reached.

    Every id points to the smallest id it knows. In each pass, links are
    redrawn between the ids that their ends point to, so that whole trees
    merge at once; a pass takes the best offer for each tree and then lets
    ids point to where their target points. Grouping keeps one row for each
    id and task, so that an id with very many links stays small.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    parents = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")), "links")
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    while True:
        # Follow pointers to the roots.
        while True:
            up = parents.select(F.col("id").alias("component"), F.col("component").alias("above"))
            moved = stored(parents.join(up, "component").select("id", F.col("above").alias("component"), (F.col("above") != F.col("component")).alias("changed")), "links")
            parents = moved.select("id", "component")
            if moved.where("changed").isEmpty():
                break
        root = lambda end: parents.select(F.col("id").alias(end), F.col("component").alias(f"root_{end}"))
        links = stored(links.join(root("a"), "a").join(root("b"), "b").where("root_a <> root_b")
                       .select(F.greatest("root_a", "root_b").alias("a"), F.least("root_a", "root_b").alias("b")).distinct(), "links")
        if links.isEmpty():
            return parents
        offers = links.groupBy(F.col("a").alias("component")).agg(F.min("b").alias("better"))
        parents = stored(parents.join(offers, "component", "left").select("id", F.coalesce("better", "component").alias("component")), "links")
