"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.sources.tables import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); the component is its smallest id.

    Each round points every vertex at its smallest neighbour, follows those pointers twice
    more, and replaces both ends of each link by what they point at.  Links inside one vertex
    vanish, so the table shrinks by a constant factor or more until none is left.  The
    smallest id of a component always points at itself, so it is the one that remains.
    """
    links = staged(links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    found = None
    while not links.isEmpty():
        ends = links.union(links.select("b", "a"))
        nearest = ends.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("w")).select("v", F.least("v", "w").alias("to"))
        for _ in range(2):
            nearest = staged(nearest, "pointers")
            nearest = (nearest.join(nearest.select(F.col("v").alias("to"), F.col("to").alias("next")), "to")
                       .select("v", F.col("next").alias("to")))
        nearest = staged(nearest, "pointers")
        found = nearest if found is None else staged(
            found.join(nearest.select(F.col("v").alias("to"), F.col("to").alias("next")), "to", "left")
            .select("v", F.coalesce("next", "to").alias("to")), "pointers")
        links = staged(links.join(nearest.select(F.col("v").alias("a"), F.col("to").alias("x")), "a")
                       .join(nearest.select(F.col("v").alias("b"), F.col("to").alias("y")), "b")
                       .filter("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if found is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return found.select(F.col("v").alias("id"), F.col("to").alias("component"))
