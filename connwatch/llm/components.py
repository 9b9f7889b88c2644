"""Connected components of a graph given as links, with the smallest id as each component's name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connwatch.llm.tables import staged


def _to_smallest(links: DataFrame) -> DataFrame:
    """Tie the members of each neighbourhood to its smallest member, first among larger ones, then among smaller."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    large = (
        both.where("b > a").join(least, "a")
        .select(F.col("least").alias("a"), "b").distinct()
    )
    least = large.groupBy("b").agg(F.min("a").alias("least"))
    small = large.join(least, "b").select(F.explode(F.array(
        F.struct(F.col("least").alias("a"), F.col("b")), F.struct(F.col("least").alias("a"), F.col("a").alias("b"))
    )).alias("link"))
    return small.select("link.a", "link.b").where("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` of every id that has a link; ``links`` has long columns ``a`` and ``b``.

    Each round ties neighbours to the smallest id around them until every
    component is a star. Only counts reach the driver. Rows with a null end or
    equal ends link nothing.
    """
    links = staged(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .where("a < b").distinct(), "links")
    last = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last or state[0] == 0:
            break
        last = state
        links = staged(_to_smallest(links), "links")
    return links.select(F.col("b").alias("id"), F.col("a").alias("component_id")).union(
        links.select(F.col("a").alias("id"), F.col("a").alias("component_id")).distinct())
